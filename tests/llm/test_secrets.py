"""Tests for detecting and classifying candidate secrets. All credentials here are synthetic."""

import random
import string
from collections import Counter
from itertools import product

from scoreloom.llm.secrets import SecretFilter, build_word_dictionary, find_candidates
from scoreloom.runtime import create_local_df
from tests.llm.support import collect_multiset, documents, make_random_text
from tests.support import get_physical_plan

FILE_SCHEMA = "doc_id long, text string, path string"
WORDS = [
    "default",
    "server",
    "account",
    "service",
    "primary",
    "manager",
    "storage",
    "network",
]


def make_synthetic_files(seed: int, count: int) -> list[tuple]:
    """Generate labelled files with one candidate each.

    Each negative example differs from a secret in one feature type.
    """
    rng, files = random.Random(seed), []
    for i in range(count):
        password = "".join(rng.choices(string.ascii_lowercase, k=21))
        digest = rng.randbytes(rng.randint(9, 20)).hex()
        text, path, is_secret = [
            (f'token = "{digest}"', "app/main.py", True),
            (f"dbPassword: {password}", "app/main.py", True),
            (f'checksum = "{digest}"', "app/main.py", False),
            (f'token = "{digest}"', "tests/main.py", False),
            (f"dbPassword: {''.join(rng.sample(WORDS, 4))[:21]}", "app/main.py", False),
        ][i % 5]
        files.append(
            (
                i,
                f"{make_random_text(i, 5)} {text} {make_random_text(-i, 5)}",
                path,
                is_secret,
            )
        )
    return files


def test_candidates_include_offset_and_surrounding_context(spark):
    long_text = make_random_text(1, 60_000)
    rows = [
        (1, "🙂 é pwd = 'hunter22' and MADE_UP_ACCESS_KEY=0123abcd", "a.env"),
        (1, "🙂 é pwd = 'hunter22' and MADE_UP_ACCESS_KEY=0123abcd", "a.env"),
        (1, "QUJDREVGR0hJSktMTU5PUA== ends", None),
        (None, f"{long_text} key:{'x9' * 50_000}", "b"),
        (2, "see https://example.org/a or Antidisestablishment: no", "c"),
        (3, None, "d"),
        (4, "", "e"),
    ]
    candidates_df = find_candidates(documents(spark, rows, FILE_SCHEMA))
    assert collect_multiset(
        candidates_df, "doc_id", "path", "start", "value", "after"
    ) == Counter(
        [
            (1, "a.env", 11, "hunter22", "' and "),
            (1, "a.env", 25, "MADE_UP_ACCESS_KEY", ""),
            (1, "a.env", 44, "0123abcd", ""),
            (1, None, 0, "QUJDREVGR0hJSktMTU5PUA==", " ends"),
            (None, "b", len(long_text) + 5, "x9" * 50_000, ""),
        ]
    )
    assert candidates_df.filter("start = 44").first().before == "MADE_UP_ACCESS_KEY="


def test_random_forest_removes_held_out_false_positives(spark, folder):
    train_df = documents(
        spark, make_synthetic_files(1, 600), f"{FILE_SCHEMA}, is_secret boolean"
    )
    findings_df = find_candidates(train_df).join(
        train_df["doc_id", "is_secret"], "doc_id"
    )
    dictionary = build_word_dictionary(
        documents(spark, [(1, " ".join(WORDS * 3) + " rarely"), (2, None)])
    )
    assert sorted(word for (word,) in dictionary.collect()) == sorted(WORDS)
    SecretFilter.train(findings_df, dictionary, folder, max_findings=500)

    held_out = make_synthetic_files(2, 200)
    edge_cases = [(None, "key=" + "server" * 20_000, None), (-1, None, None)]
    docs = documents(spark, [file[:3] for file in held_out] + edge_cases, FILE_SCHEMA)
    scanned_df = SecretFilter(folder).scan(docs)
    assert "Python" not in get_physical_plan(
        scanned_df
    ) and "UDF" not in get_physical_plan(scanned_df)
    predictions = dict(scanned_df["doc_id", "is_secret"].collect())
    assert predictions.keys() == {None, *range(200)}
    assert (
        sum(predictions[doc_id] == is_secret for doc_id, _, _, is_secret in held_out)
        >= 196
    )


def test_dictionary_includes_all_words_meeting_min_frequency(spark):
    words = [
        "".join(letters) for letters in product(string.ascii_lowercase[:16], repeat=4)
    ]
    docs = documents(spark, enumerate([" ".join(words)] * 3 + ["rarely rarely"]))
    assert {word for (word,) in build_word_dictionary(docs).collect()} == set(words)


def test_reports_all_candidates_when_trained_without_labels(spark, folder):
    docs = documents(spark, [(1, "commit=0123456789abcdef", "log")], FILE_SCHEMA)
    unlabelled_df = find_candidates(docs).selectExpr(
        "*", "CAST(NULL AS boolean) AS is_secret"
    )
    model = SecretFilter.train(
        unlabelled_df, create_local_df(spark, [], "word string"), folder
    )
    assert collect_multiset(model.scan(docs), "probability", "is_secret") == {
        (1.0, True): 1
    }
    assert model.scan(docs.limit(0)).count() == 0
