"""End-to-end tests for the five-stage corpus pipeline."""

import hashlib
import random
import string

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from scoreloom.llm.frames import stage
from tests.llm.support import collect_multiset, documents, make_random_text
from tests.support import sample_dir

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_benchmark(folder, *texts):
    items = {
        "item_id": pa.array(range(len(texts)), pa.int64()),
        "text": pa.array(texts, "string"),
    }
    pq.write_table(pa.table(items), folder / "benchmark.parquet")


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, tmp_path):
    footer = make_random_text(100, 12)
    benchmark_text = make_random_text(101, 30)
    texts = {doc_id: make_random_text(doc_id, 150) for doc_id in range(10)}
    texts |= {10: None, 11: "1234 ...", 12: f"{make_random_text(12, 90)}\n{footer}"}
    texts |= {13: f"{make_random_text(13, 90)}\n{footer}", 14: texts[3] + " again"}
    texts |= {15: f"{make_random_text(15, 50)} {benchmark_text}"}
    rows = [
        (doc_id, text, "xx" if doc_id % 2 else None, None, None)
        for doc_id, text in texts.items()
    ]
    docs = documents(spark, [*rows, rows[0]], DOCUMENT_SCHEMA)
    write_benchmark(tmp_path, benchmark_text)

    input_dtypes = docs.dtypes
    remaining_ids = set(texts)
    removed_ids = {}
    for name, transform in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage(transform(spark, docs, str(tmp_path)))
        result = {row.doc_id: row for row in docs.collect()}
        removed_ids[name], remaining_ids = remaining_ids - result.keys(), set(result)
        if name == "line_dedup":
            assert (
                result[13].n_chars
                == len(result[13].text)
                == len(make_random_text(13, 90))
            )
    assert list(removed_ids.values()) == [{10, 11}, set(), {14}, {15}, set()]
    assert docs.count() == len(remaining_ids)
    for doc_id, text in (
        (0, texts[0]),
        (12, texts[12]),
        (13, make_random_text(13, 90)),
    ):
        assert (
            result[doc_id].decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
        )


def test_language_id_drops_latin_script_gibberish_and_keeps_unseen_clean_documents(
    spark,
):
    data_dir = sample_dir("sf0.01")
    source = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    clean_rows = [
        (doc_id, doc["text"], doc["lang"] if doc_id % 4 else None)
        for doc_id, doc in enumerate(source)
        if any(map(str.isalpha, doc["text"]))
    ]
    # Synthetic test inputs: random letters and a Finnish passage.
    gibberish = "".join(
        random.Random(0).choices(string.ascii_lowercase + " " * 5, k=400)
    )
    finnish = (
        "Eilen illalla kävelimme järven rannalla ja katselimme, kuinka aurinko laski hitaasti "
        "metsän taakse. Huomenna lähdemme junalla pohjoiseen tapaamaan ystäviämme, jotka asuvat "
        "pienessä kylässä tunturin juurella. Syksyllä poimimme yhdessä mustikoita ja sieniä."
    )
    rows = [*clean_rows, (-1, gibberish, None), (-2, finnish, None)]
    docs = documents(spark, rows, "doc_id long, text string, lang string")
    filtered_df = corpus_pipeline.language_id(spark, docs, data_dir)
    assert collect_multiset(filtered_df, "doc_id") == {
        (doc_id,): 1 for doc_id, _, _ in clean_rows
    }


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    documents(spark, [], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    write_benchmark(tmp_path)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
