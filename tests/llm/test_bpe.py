"""Tests that BPE encoding matches tiktoken and that decoding restores the original text."""

import hashlib
import random
from collections import Counter
from itertools import product

import pyarrow.parquet as pq
import pytest
import tiktoken
from pyspark.errors import PythonException

from scoreloom.llm.bpe import WORD_PATTERN, Vocabulary, decode_ids, encode_texts
from scoreloom.llm.frames import resolve_tokenizer_path
from scoreloom.llm.queries import BYTE_VOCABULARY, byte_pair_tokens
from scoreloom.runtime import create_local_df
from tests.llm.support import collect_multiset, documents, make_edge_case_texts


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(resolve_tokenizer_path(BYTE_VOCABULARY))


def build_reference_encoder(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "own", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def assert_round_trip(spark, rows, vocabulary):
    encode = build_reference_encoder(vocabulary)
    result = decode_ids(
        encode_texts(documents(spark, rows), vocabulary), vocabulary
    ).collect()
    assert Counter(
        (doc_id, tuple(token_ids), bytes(decoded))
        for doc_id, token_ids, decoded in result
    ) == Counter(
        (doc_id, tuple(encode(text or "")), (text or "").encode())
        for doc_id, text in rows
    )


def test_edge_case_texts_match_tiktoken(spark, vocabulary):
    rng = random.Random(0)
    fragments = [
        *"aab1.'  \n\t\xa0\u2003\x1c\x85é漢🙂-",
        "'s",
        "'ll",
        " the",
        "<|endoftext|>",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(4000)
    ]
    repetitive_texts = [
        pattern * count
        for pattern in ("a", "ab", " ", "-", "0", "é")
        for count in (2, 3, 7, 20_001)
    ]
    assert_round_trip(
        spark,
        [*make_edge_case_texts(), *enumerate(random_texts + repetitive_texts, 100)],
        vocabulary,
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_random_merge_ranks_match_tiktoken(spark, seed):
    rng = random.Random(seed)
    multibyte_tokens = [
        bytes(token) for size in (2, 3, 4, 5) for token in product(b"ab", repeat=size)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(multibyte_tokens, 45)
    texts = ["".join(rng.choices("aab", k=rng.randrange(30))) for _ in range(3000)]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    assert_round_trip(spark, list(enumerate(texts)), Vocabulary(ranks))


def test_byte_pair_tokens_digests_match_tiktoken(spark, small_dir, vocabulary):
    encode = build_reference_encoder(vocabulary)
    expected = Counter()
    for doc in pq.read_table(f"{small_dir}/documents.parquet").to_pylist():
        token_ids = encode(doc["text"])
        texts = (" ".join(map(str, token_ids)), doc["text"])
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        expected[doc["doc_id"], len(token_ids), *digests] += 1
    assert collect_multiset(byte_pair_tokens(spark, small_dir)) == expected


def test_decode_handles_empty_input_and_rejects_unknown_ids(spark, vocabulary):
    assert_round_trip(spark, [], vocabulary)
    assert_round_trip(spark, [(1, None), (2, "")], vocabulary)
    encoded_df = create_local_df(
        spark, [(1, None), (2, [60_000])], "doc_id long, ids array<int>"
    )
    assert (
        decode_ids(encoded_df.filter("doc_id = 1"), vocabulary).first().decoded == b""
    )
    with pytest.raises(PythonException):
        decode_ids(encoded_df, vocabulary).collect()
