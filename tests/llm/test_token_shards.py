"""Tests for round-tripping and searching token ids in wavelet matrix files."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scoreloom.llm.frames import resolve_tokenizer_path
from scoreloom.llm.queries import WORD_TOKENIZER, stored_tokens
from scoreloom.llm.token_shards import TokenShards
from scoreloom.llm.tokenizing import TextEncoder
from scoreloom.llm.wavelet import WaveletMatrix, serialize_wavelet_matrix
from tests.llm.support import documents, make_edge_case_texts


def build_reference_encoder(name: str = WORD_TOKENIZER):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=40, deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 7, 255, 256, 70_000]), max_size=50),
    st.integers(0, 50),
)
def test_access_rank_and_select_match_python_list(tokens, prefix_len):
    content = serialize_wavelet_matrix(
        np.array(tokens, np.uint32), pa.table({"doc_id": [1]}), block_bits=8
    )
    matrix = WaveletMatrix(lambda offset, length: content[offset : offset + length])
    assert (
        matrix.tokens().tolist() == matrix.access(range(len(tokens))).tolist() == tokens
    )
    for token in (0, 2, 3, 256, 70_000):
        assert matrix.count(token, end=prefix_len) == tokens[:prefix_len].count(token)
        positions = [pos for pos, value in enumerate(tokens) if value == token]
        assert matrix.occurrences(token).tolist() == positions


def test_file_is_compressed_and_point_lookup_avoids_full_scan():
    tokens = np.minimum(np.random.default_rng(0).zipf(1.3, 4_000_000), 49_000).astype(
        np.uint16
    )
    content = serialize_wavelet_matrix(tokens, pa.table({"doc_id": [1]}))
    read_sizes = []

    def spy_read(offset, length):
        read_sizes.append(length)
        return content[offset : offset + length]

    assert WaveletMatrix(spy_read).access(1_234_567) == tokens[1_234_567]
    assert 10 * sum(read_sizes) < len(content) < 0.7 * tokens.nbytes


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(name):
    texts = [text for _, text in make_edge_case_texts()]
    texts += ["ΟΔΟΣ e\u0301 \u0301e İ's 'S\xa0a\x1cb <|endoftext|>."]
    encoder = TextEncoder(resolve_tokenizer_path(name), memo_bytes=100)
    encode = build_reference_encoder(name)
    for batch in (texts[:6], texts, texts[:2], texts[7:]):
        assert encoder.encode(pa.array(batch, pa.string())).to_pylist() == list(
            map(encode, batch)
        )


def test_edge_case_rows_round_trip_and_are_searchable_across_shards(spark, folder):
    rows = sorted(
        make_edge_case_texts(), key=lambda row: (row[0] is not None, row[0], row[1])
    )
    encode = build_reference_encoder()
    ids = [encode(text) + [1] for _, text in rows]
    stream = [
        (row[0], *indexed_token)
        for row, doc_tokens in zip(rows, ids)
        for indexed_token in enumerate(doc_tokens)
    ]
    docs = documents(spark, make_edge_case_texts())
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
    shards = TokenShards.write(docs, folder, tokenizer_path, end_id=1, shard_tokens=4)

    stored_rows = sorted(shards.read().collect(), key=lambda row: row.start)
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows] == ids
    assert [stream[row.start][:2] for row in stored_rows] == [
        (row[0], 0) for row in rows
    ]
    eos_locations = [
        (pos, doc_id, offset)
        for pos, (doc_id, offset, token) in enumerate(stream)
        if token == 1
    ]
    assert sorted(shards.locate(1).collect()) == eos_locations
    assert dict(shards.count([1, 49_000]).collect()) == {
        1: len(eos_locations),
        49_000: 0,
    }
    range_rows = shards.tokens_between(2, 60).collect()
    assert sorted(range_rows) == [(pos, stream[pos][2]) for pos in range(2, 60)]
    with pytest.raises(FileExistsError):
        TokenShards.write(docs, folder, tokenizer_path, end_id=1)


def test_empty_input_produces_no_shards(spark, folder):
    shards = TokenShards.write(
        documents(spark, []), folder, resolve_tokenizer_path(WORD_TOKENIZER), 1
    )
    assert shards.read().count() == 0


def test_job_matches_reference_tokenizer(spark, small_dir):
    encode = build_reference_encoder()
    expected = []
    start = 0
    for doc in (
        pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array(encode(doc["text"]) + [1], "<u4")
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(stored_tokens(spark, small_dir).collect()) == expected
