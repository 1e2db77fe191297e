"""Tests for language identification based on exact PPM code lengths."""

import math
import pickle
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from scoreloom.llm.frames import stage
from scoreloom.llm.language import (
    count_contexts,
    identify_language,
    filter_known_languages,
)
from scoreloom.llm.queries import document_languages
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    collect_multiset,
    documents,
    make_random_text,
)
from tests.support import sample_dir

LABELLED_SCHEMA = "doc_id long, text string, lang string"
TRAINING_ROWS = [
    (1, "the cat and the dog went to the theatre with their other brother", "en"),
    (2, "der Bär und die Möwe gehen über die Straße zu den Brüdern", "de"),
    (3, "there is nothing that the weather would not do", "en"),
    (4, None, "fr"),
    (5, "qqqq", None),
]


@pytest.fixture(scope="module")
def contexts(spark):
    return stage(
        count_contexts(documents(spark, TRAINING_ROWS, LABELLED_SCHEMA), order=3)
    )


def reference_ppm_code_length(text: str, lang: str, order: int = 3) -> float:
    """Compute the code length in bits, byte by byte, using prediction by partial matching (PPM)."""

    def iter_byte_contexts(raw_text: str):
        data = b"\xff" * order + raw_text.encode()
        for pos in range(order, len(data)):
            yield data[pos], [data[pos - depth : pos] for depth in range(order, -1, -1)]

    context_counts = defaultdict(Counter)
    for sample in (row[1] for row in TRAINING_ROWS if row[2] == lang):
        for byte, backoff_contexts in iter_byte_contexts(sample):
            for ctx in backoff_contexts:
                context_counts[ctx][byte] += 1
    bits = 0.0
    for byte, backoff_contexts in iter_byte_contexts(text):
        excluded = set()
        for counts in (
            context_counts[ctx] for ctx in backoff_contexts if ctx in context_counts
        ):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / (counts[byte] or len(counts)))
            if counts[byte]:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference_ppm(spark, contexts):
    texts = ["the other dog", "die Brüder", "e", "nd", "Zebra 漢字\x00", "the " * 40]
    for row in identify_language(
        documents(spark, enumerate(texts)), contexts
    ).collect():
        bits = {
            lang: reference_ppm_code_length(row.text, lang) for lang in ("de", "en")
        }
        best = min(bits, key=bits.get)
        assert row.lang_pred == best
        assert row.bits_per_byte == pytest.approx(bits[best] / len(row.text.encode()))
        assert row.score == pytest.approx(
            1 / sum(2 ** (bits[best] - n) for n in bits.values())
        )


def test_context_trees_exceeding_max_nodes_are_not_truncated(spark, contexts):
    texts = [
        "the weather",
        "die Möwe",
        "die Möwe",
        "e",
        "Zebra 漢字\x00",
        "brother " * 40,
    ]
    rows = identify_language(
        documents(spark, enumerate(texts)), contexts, max_nodes=20
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        bits, lang = min(
            (reference_ppm_code_length(row.text, lang), lang) for lang in ("de", "en")
        )
        assert row.lang_pred == lang
        assert row.bits_per_byte == pytest.approx(bits / len(row.text.encode()))


def test_model_is_distributed_without_collecting_to_driver(spark, monkeypatch):
    docs = documents(
        spark,
        [(i, make_random_text(i, 5_000), "xx") for i in range(4)],
        LABELLED_SCHEMA,
    )
    to_arrow = type(docs).toArrow
    broadcast = spark.sparkContext.broadcast
    sizes = []

    def spy_to_arrow(df):
        table = to_arrow(df)
        sizes.append(table.nbytes)
        return table

    def spy_broadcast(value):
        sizes.append(len(pickle.dumps(value)))
        return broadcast(value)

    monkeypatch.setattr(type(docs), "toArrow", spy_to_arrow)
    monkeypatch.setattr(spark.sparkContext, "broadcast", spy_broadcast)
    assert collect_multiset(
        identify_language(docs, count_contexts(docs)), "lang_pred"
    ) == {("xx",): 4}
    assert max(sizes) < 50_000


def test_handles_edge_case_rows(spark, contexts):
    # The long text starts in English but is mostly German.
    long_text = "the other brother " * 60_000 + "über die Straße " * 160_000
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3?"),
        (4, long_text),
        (None, "the cat"),
        (5, "漢字漢字"),
    ]
    docs = documents(spark, [*rows, rows[-2]])
    predictions_df = identify_language(docs, contexts).filter(
        "doc_id IS DISTINCT FROM 5"
    )
    expected = [
        (1, "und", 0),
        (2, "und", 0),
        (3, "und", 0),
        (4, "de", 1),
        *[(None, "en", 1)] * 2,
    ]
    assert collect_multiset(
        predictions_df.selectExpr("doc_id", "lang_pred", "round(score, 3)")
    ) == Counter(expected)
    retained_rows = [rows[3], rows[4], rows[4]]
    assert collect_multiset(filter_known_languages(docs, contexts)) == Counter(
        (*row, *CONFLICTING_COLUMN_NAMES) for row in retained_rows
    )


def test_filter_tolerates_a_few_unseen_bytes_with_large_training_counts(
    spark, contexts
):
    docs = documents(spark, [(1, "the other brother QZX7"), (2, "привет мир")])
    scaled_contexts = contexts.withColumn("count", contexts["count"] * 10**12)
    assert identify_language(docs, scaled_contexts).first().bits_per_byte > 8
    assert collect_multiset(
        filter_known_languages(docs, scaled_contexts), "doc_id"
    ) == {(1,): 1}


def test_handles_ties_node_limit_and_empty_inputs(spark, contexts):
    docs = documents(
        spark, [(1, "the same", "nl"), (2, "the same", "af")], LABELLED_SCHEMA
    )
    tied_df = identify_language(docs, count_contexts(docs))
    assert collect_multiset(tied_df, "lang_pred", "score") == {("af", 0.5): 2}
    assert identify_language(docs, contexts, max_nodes=120).first().lang_pred == "en"
    assert (
        identify_language(docs, count_contexts(docs.limit(0))).first().lang_pred
        == "und"
    )
    assert identify_language(docs.limit(0), contexts).count() == 0


def test_accuracy_on_held_out_documents(spark):
    data_dir = sample_dir("sf0.01")
    source = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    labels = {doc["doc_id"]: doc["lang"] for doc in source}
    rows = document_languages(spark, data_dir).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels) and len(is_correct) > len(rows) / 5
    assert sum(is_correct) / len(is_correct) > 0.97
