"""Tests for template-based benchmark decontamination. All items and texts here are synthetic."""

from collections import Counter

import pyarrow.parquet as pq

from scoreloom.llm.decontamination import drop_contaminated_docs, find_leaks, flag_leaks
from scoreloom.llm.frames import stage
from scoreloom.llm.queries import benchmark_leaks
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    collect_multiset,
    documents,
    make_random_text,
)
from tests.support import get_physical_plan

ITEM_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = (
    "{} walks {} {} to meet {} at the lake. Then {} rows {} {} with {} before lunch. "
    "How far did {} travel in total?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", 3, "miles", "Ann", "Tom", 2, "miles", "Ann", "Tom"
)
NUMERIC_TEXT = " ".join(map(str, range(100, 120)))
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, ORIGINAL_QUESTION),
    (3, make_random_text(1, 40)),
    (4, make_random_text(2, 9)),
]
BENCHMARK_ITEMS += [
    (5, NUMERIC_TEXT),
    (6, "Yes."),
    (7, None),
    (None, make_random_text(3, 20)),
]


def test_detects_leaks_with_consistent_substitutions_or_case_changes(spark):
    words = make_random_text(1, 40).split()
    substituted_text = QUESTION_TEMPLATE.format(
        "Mia", "1,200.5", "km", "Raj", "Mia", "ten", "km", "Raj", "Mia"
    )
    swapped_text = QUESTION_TEMPLATE.format(
        "Ann", 4, "miles", "Tom", "Ann", 4, "miles", "Tom", "Ann"
    )
    inconsistent_text = QUESTION_TEMPLATE.format(
        "Mia", 5, "km", "Raj", "Eve", 6, "feet", "Bob", "Lea"
    )
    cases = [
        (
            f"{make_random_text(4, 30)} {ORIGINAL_QUESTION} {make_random_text(5, 30)}",
            1,
            False,
        ),
        (ORIGINAL_QUESTION.lower().replace(" ", "\n  "), 1, False),
        (ORIGINAL_QUESTION.upper().replace(".", ";"), 1, False),
        (substituted_text, 1, True),
        (swapped_text, 1, True),
        (inconsistent_text, None, False),
        (" ".join(words[5:18]), 3, False),
        (" ".join(words[5:17]), None, False),
        (" ".join([*words[:10], "inserted", *words[10:20]]), 3, False),
        (f"{make_random_text(6, 100_000)} {make_random_text(2, 9)}", 4, False),
        (NUMERIC_TEXT, 5, False),
        (" ".join(map(str, range(500, 560))), None, False),
        ("Yes.", None, False),
        ("", None, False),
        (None, None, False),
    ]
    docs_df = documents(spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)])
    leaks_df = find_leaks(docs_df, documents(spark, BENCHMARK_ITEMS, ITEM_SCHEMA))
    assert "BroadcastHashJoin" in get_physical_plan(
        leaks_df
    ) and "Python" not in get_physical_plan(leaks_df)
    flags_df = flag_leaks(docs_df, leaks_df)
    assert collect_multiset(
        flags_df, "doc_id", "contaminated", "item_id", "reparameterised"
    ) == Counter(
        (doc_id, item_id is not None, item_id, reparameterised)
        for doc_id, (_, item_id, reparameterised) in enumerate(cases)
    )


def test_detects_reparameterised_short_questions_with_many_placeholders(spark):
    mean_template = "Find the mean of the numbers {}, {}, {}, {}, {}, {} and {}."
    speed_template = (
        "{} drives {} {} in {} {}. {} drives {} {} in {} {}. Who is faster?"
    )
    other_numbers = " ".join(map(str, range(500, 520)))
    items = [
        mean_template.format(4, 8, 15, 16, 23, 42, 7),
        speed_template.format(
            "Tom", 60, "miles", 2, "hours", "Ann", 90, "km", 3, "hours"
        ),
        f"What is the median of {NUMERIC_TEXT}?",
    ]
    texts = [
        mean_template.format(5, 9, 11, 17, 29, 31, 2),
        speed_template.format(
            "Mia", 70, "yards", 4, "minutes", "Raj", 80, "meters", 5, "minutes"
        ),
        f"What is the median of {other_numbers}?",
        speed_template.format(
            "Mia", 70, "yards", 4, "minutes", "Mia", 80, "meters", 5, "days"
        ),
        f"a table of {other_numbers}",
    ]
    leaks_df = find_leaks(
        documents(spark, enumerate(texts)),
        documents(spark, enumerate(items), ITEM_SCHEMA),
    )
    assert collect_multiset(
        leaks_df, "doc.doc_id", "item_id", "matched_tokens", "reparameterised"
    ) == Counter([(0, 0, 14, True), (1, 1, 17, True), (2, 2, 25, True)])


def test_detects_short_items_and_cjk_text(spark):
    chinese_template = "小明有{}个苹果，他给了朋友{}个，请问他现在还剩下多少个苹果？"
    items = ["What is the capital of Burkina Faso?", "Who wrote Hamlet?", "Yes.", "?"]
    items += [
        "What is the square root of 144?",
        chinese_template.format(5, 2),
        "日本の首都はどこ",
        "谁写了红楼梦",
    ]
    cases = [
        (f"{make_random_text(1, 20)} {items[0]} {make_random_text(2, 20)}", 0, False),
        ("Who Wrote Hamlet", 1, False),
        ("so what is the square root of 81", 4, True),
        (f"练习题{chinese_template.format(5, 2)}答案见下页", 5, False),
        (chinese_template.format(9, 4), 5, True),
        ("さて日本の首都はどこですか", 6, False),
        ("你知道谁写了红楼梦吗", 7, False),
    ]
    clean_texts = [
        "What is the capital of",
        "Who wrote Emma?",
        "Yes.",
        "他给了朋友一本书",
    ]
    docs_df = documents(spark, enumerate([text for text, _, _ in cases] + clean_texts))
    leaks_df = find_leaks(docs_df, documents(spark, enumerate(items), ITEM_SCHEMA))
    assert collect_multiset(
        leaks_df, "doc.doc_id", "item_id", "coverage", "reparameterised"
    ) == Counter(
        (doc_id, item_id, 1.0, reparameterised)
        for doc_id, (_, item_id, reparameterised) in enumerate(cases)
    )


def test_rows_with_null_or_duplicate_ids_are_checked_independently(spark):
    clean_rows = [(1, "clean"), (None, "clean"), (2, None), (2, None)]
    docs_df = documents(
        spark,
        [
            *clean_rows,
            (1, ORIGINAL_QUESTION),
            (1, ORIGINAL_QUESTION),
            (None, make_random_text(3, 20)),
        ],
    )
    leaks_df = stage(
        find_leaks(docs_df, documents(spark, BENCHMARK_ITEMS, ITEM_SCHEMA))
    )
    assert collect_multiset(drop_contaminated_docs(docs_df, leaks_df)) == Counter(
        (*row, *CONFLICTING_COLUMN_NAMES) for row in clean_rows
    )
    contaminated_df = flag_leaks(docs_df, leaks_df).filter("contaminated")
    assert collect_multiset(contaminated_df, "doc_id", "n_items", "coverage") == {
        (1, 2, 1.0): 2,
        (None, 1, 1.0): 1,
    }


def test_empty_inputs_produce_no_leaks(spark):
    docs_df = documents(spark, [(1, ORIGINAL_QUESTION)])
    items_df = documents(spark, BENCHMARK_ITEMS, ITEM_SCHEMA)
    assert (
        flag_leaks(docs_df.limit(0), find_leaks(docs_df.limit(0), items_df)).count()
        == 0
    )
    assert (
        drop_contaminated_docs(docs_df, find_leaks(docs_df, items_df.limit(0))).count()
        == 1
    )


def test_benchmark_leaks_flags_documents_containing_an_item(spark, small_dir):
    items = pq.read_table(f"{small_dir}/benchmark.parquet")["text"].to_pylist()
    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    expected = {
        doc["doc_id"]: any(item in doc["text"] for item in items) for doc in docs
    }
    assert any(expected.values())
    assert (
        dict(benchmark_leaks(spark, small_dir)["doc_id", "contaminated"].collect())
        == expected
    )
