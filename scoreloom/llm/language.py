"""Identify a text's language as the one whose model compresses it best.

Each language has a tree of byte contexts for prediction by partial matching (PPM; Cleary and
Witten, 1984). A byte is encoded in the longest context in which it was observed, after an escape
from each longer one. Escapes follow method C (Moffat, 1990), with exclusion. The trees are not
updated during scoring, so a text's code length is exact and independent of other texts.

The trees grow with the corpus, so no task loads them in full. N-grams are scored per subtree.
The costs of common n-grams are broadcast, and those of rare n-grams are joined.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    coalesce,
    col,
    count,
    element_at,
    explode,
    expr,
    first,
    lit,
    md5,
    percentile,
    pmod,
    posexplode,
    shiftright,
    sqrt,
    struct,
    unhex,
    when,
    xxhash64,
)

from scoreloom.llm.arrays import (
    byte_view,
    search_sorted_keys,
    build_list_array,
    lengths_to_offsets,
    iter_text_blocks,
)
from scoreloom.llm.frames import (
    stage_lookup,
    approx_top_k,
    share,
    broadcast_columns,
    stage,
)
from scoreloom.llm.skew import skew_join_groups

UNDETERMINED = "und"

# An n-gram packs a byte and its context into one integer, with the last byte least significant.
# The start of each text is padded with a byte that never occurs in UTF-8.
_START_BYTE = 0xFF
_MAX_ORDER = 6
_BLOCK_BYTES = 2 << 20
_NODE_BATCH_SIZE = 500_000
_MAX_BROADCAST_COSTS = 4 << 20
# Contexts are partitioned into subtrees by a suffix of this length. Shorter ones are broadcast.
_BRANCH_DEPTH = 2
# Holdout rate (one text in N), and the minimum holdout texts needed for a language's threshold.
_HOLD_OUT_EVERY, _MIN_HELD_OUT = 5, 20
# A text with n plain bytes may miss its coverage threshold by up to _SLACK * sqrt(n) bytes.
_SLACK = 0.5
# A byte is "plain" if its n-gram contains only these bytes. Uppercase letters, digits and symbols
# are excluded because they are poorly predicted in every language.
_PLAIN_BYTES = list(b" abcdefghijklmnopqrstuvwxyz")
# Byte categories counted for each text.
_COUNT_FIELDS = ("familiar", "plain", "familiar_plain")
_DIGEST = "_text_digest"
_COPIES = "_text_copies"
_FIT = "_text_fit"


@dataclass(frozen=True)
class _TreeLevel:
    """Statistics for contexts of one length. The last four arrays have one entry per context."""

    depth: int
    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    escapes: np.ndarray
    excluded_on_escape: np.ndarray


class ContextTree:
    """A static PPM model for one language, built from its ``count_contexts`` rows."""

    def __init__(self, nodes: pa.Table):
        self.levels: list[_TreeLevel] = []
        for depth in range(pc.max(nodes["depth"]).as_py() + 1):
            level_nodes = nodes.filter(pc.equal(nodes["depth"], depth)).sort_by("gram")
            ngrams, counts = (
                level_nodes["gram"].to_numpy(),
                level_nodes["count"].to_numpy(),
            )
            contexts, starts, escapes = np.unique(
                ngrams >> 8, return_index=True, return_counts=True
            )
            parent_counts = np.ones_like(counts)
            if depth:
                parent = self.levels[-1]
                parent_counts = parent.counts[
                    search_sorted_keys(parent.grams, ngrams & _ngram_mask(depth - 1))[0]
                ]
            totals, excluded = (
                np.add.reduceat(arr, starts) for arr in (counts, parent_counts)
            )
            self.levels.append(
                _TreeLevel(depth, ngrams, counts, contexts, totals, escapes, excluded)
            )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length of each n-gram's last byte, backing off to a uniform model."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded = 0
        for level in reversed(self.levels):
            suffixes = ngrams[pending] & _ngram_mask(level.depth)
            context_idx, has_context = search_sorted_keys(level.contexts, suffixes >> 8)
            ngram_idx, has_ngram = search_sorted_keys(level.grams, suffixes)
            symbol_count = np.where(
                has_ngram, level.counts[ngram_idx], level.escapes[context_idx]
            )
            total_count = (
                level.totals[context_idx] + level.escapes[context_idx] - excluded
            )
            bits[pending] += np.log2(
                np.where(has_context, total_count / symbol_count, 1)
            )
            excluded = np.where(has_context, level.excluded_on_escape[context_idx], 0)[
                ~has_ngram
            ]
            pending = pending[~has_ngram]
        bits[pending] += np.log2(256 - excluded)
        return bits


class _StoredTrees:
    """Context trees for all languages, staged as a table. Only the top levels stay in memory."""

    def __init__(self, contexts: DataFrame, max_nodes: int):
        self.nodes = stage(contexts)
        self.max_nodes = max_nodes
        self.size, self.order = self.nodes.agg(count("*"), F.max("depth")).first()
        top_levels = self.nodes.filter(col("depth") < _BRANCH_DEPTH).toArrow()
        self.languages = sorted(top_levels["lang"].unique().to_pylist())
        self.trunks = share(contexts.sparkSession, top_levels)

    def priced(self, ngrams: DataFrame) -> DataFrame:
        """Add ``costs`` to ``gram`` and ``uses``: bits per language, then ``_COUNT_FIELDS``."""
        ngrams, top_levels, languages, order = (
            stage(ngrams),
            self.trunks,
            self.languages,
            self.order,
        )

        def compute_costs(queries: pa.Table, subtrees: pa.Table) -> pa.Table:
            nodes = [top_levels.value, subtrees.drop_columns("part")]
            nodes = pa.concat_tables(nodes, promote_options="permissive")
            queries = queries.select(["gram", "uses"]).sort_by("gram")
            trees = (
                ContextTree(nodes.filter(pc.equal(nodes["lang"], lang)))
                for lang in languages
            )
            values = queries["gram"].to_numpy()
            bits = np.array([tree.bits(values) for tree in trees])
            is_covered = bits.min(axis=0) < 8
            ngram_bytes = [values >> 8 * i & 0xFF for i in range(order + 1)]
            is_plain = np.isin(ngram_bytes, _PLAIN_BYTES).all(axis=0)
            costs = np.vstack([bits, is_covered, is_plain, is_covered & is_plain])
            offsets = np.arange(len(queries) + 1) * len(costs)
            return queries.append_column(
                "costs", build_list_array(costs.T.ravel(), offsets)
            )

        num_partitions = (self.size + ngrams.count()) // self.max_nodes
        num_partitions += ngrams.sparkSession.sparkContext.defaultParallelism
        subtree_key = shiftright("gram", 8).bitwiseAND(_ngram_mask(_BRANCH_DEPTH - 1))
        queries, subtrees = (
            df.withColumn(
                "part", pmod(xxhash64(subtree_key), lit(num_partitions))
            ).groupBy("part")
            for df in (ngrams, self.nodes.filter(col("depth") >= _BRANCH_DEPTH))
        )
        schema = "gram long, uses long, costs array<double>"
        return stage(queries.cogroup(subtrees).applyInArrow(compute_costs, schema))

    def common_prices(self) -> DataFrame:
        """Return the most frequent n-grams, with one column per element of ``costs``.

        Includes a zero-cost sentinel n-gram that sorts first and never occurs in a text.
        """
        num_costs = len(self.languages) + len(_COUNT_FIELDS)
        max_order_nodes = self.nodes.filter(col("depth") == self.order)
        freqs = stage(max_order_nodes.groupBy("gram").agg(F.sum("count").alias("uses")))
        common = approx_top_k(
            freqs, col("uses"), min(self.max_nodes, _MAX_BROADCAST_COSTS // num_costs)
        )
        cost_exprs = (f"costs[{i}] AS cost_{i}" for i in range(num_costs))
        sentinel = common.sparkSession.range(1).selectExpr("-1L", *["0D"] * num_costs)
        return self.priced(common).selectExpr("gram", *cost_exprs).union(sentinel)


def count_contexts(labelled_docs: DataFrame, order: int = 4) -> DataFrame:
    """Count byte n-grams per ``lang`` over the full ``text``, skipping rows where either is null.

    Returns the context trees as a table that can be persisted: the ``count`` of each ``gram`` for
    each ``lang`` and each ``depth`` (context length in bytes) up to ``order``.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"The order must be between 0 and {_MAX_ORDER}.")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                for _, ngrams in _iter_ngram_blocks(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), order
                ):
                    distinct, counts = pc.value_counts(
                        ngrams[ngrams & 0xFF != _START_BYTE]
                    ).flatten()
                    columns = [pa.repeat(lang, len(counts)), distinct, counts]
                    yield pa.record_batch(columns, ["lang", "gram", "count"])

    total = F.sum("count").alias("count")
    texts = labelled_docs.select("lang", "text").dropna()
    max_order_counts = texts.mapInArrow(
        count_ngrams, "lang string, gram long, count long"
    )
    suffixes = array(
        *(col("gram").bitwiseAND(_ngram_mask(depth)) for depth in range(order + 1))
    )
    return (
        max_order_counts.groupBy("lang", "gram")
        .agg(total)
        .select("lang", posexplode(suffixes).alias("depth", "gram"), "count")
        .groupBy("lang", "depth", "gram")
        .agg(total)
    )


def identify_language(
    docs: DataFrame, contexts: DataFrame, max_nodes: int = _NODE_BATCH_SIZE
) -> DataFrame:
    """Add or replace ``lang_pred``, ``score``, ``bits_per_byte`` and ``familiar_share``.

    ``contexts`` comes from ``count_contexts`` and is used without pruning. ``max_nodes`` is the
    approximate number of n-grams a task holds in memory, and does not affect the result.
    Texts are scored in full. ``score`` is the predicted language's posterior probability, with ties
    broken by language name. ``bits_per_byte`` is the mean code length under that language.
    ``familiar_share`` is the coverage: the fraction of bytes that at least one language encodes in
    under eight bits.

    Every row is kept and classified by its text alone. If the text is null or has no letters, or
    if the model has no languages, the row gets ``und``, a score of 0 and null metrics.
    """
    predictions = _score_texts(docs, contexts, max_nodes)
    prediction = col(_FIT)
    scored_docs = skew_join_groups(
        docs.withColumn(_DIGEST, _text_digest()),
        predictions,
        [_DIGEST],
        _COPIES,
        "left",
    )
    return scored_docs.withColumns(
        {
            "lang_pred": coalesce(prediction.lang, lit(UNDETERMINED)),
            "score": coalesce(prediction.score, lit(0.0)),
            "bits_per_byte": prediction.bits / prediction.bytes,
            "familiar_share": prediction.familiar / prediction.bytes,
        }
    ).drop(_DIGEST, _COPIES, _FIT)


def compute_coverage_thresholds(
    labelled_docs: DataFrame, contexts: DataFrame, quantile: float = 0.001
) -> DataFrame:
    """Estimate the minimum plain-byte coverage (``floor``) of unseen texts for each ``lang``.

    ``contexts`` must be the counts of ``labelled_docs``. A fifth of the texts is held out, keeping
    duplicates together, and scored against the remaining counts. A language's threshold is the
    given length-weighted ``quantile`` of coverage over the holdout texts assigned to it.
    Languages with too few such texts are omitted.
    """
    is_holdout = pmod(xxhash64("text"), lit(_HOLD_OUT_EVERY)) == 0
    holdout_docs = labelled_docs.select("lang", "text").dropna().filter(is_holdout)
    (order,) = contexts.agg(F.max("depth")).first()
    negated_counts = count_contexts(holdout_docs, order or 0).withColumn(
        "count", -col("count")
    )
    train_counts = contexts.unionByName(negated_counts).groupBy("lang", "depth", "gram")
    train_counts = train_counts.agg(F.sum("count").alias("count")).filter("count > 0")
    predictions = (
        _score_texts(holdout_docs, train_counts).select(f"{_FIT}.*").filter("plain > 0")
    )
    # Round to limit the number of distinct values the percentile aggregate keeps in memory.
    coverage = expr("round(familiar_plain / plain, 4)")
    threshold = percentile(coverage, quantile, col("plain").cast("long")).alias("floor")
    thresholds = predictions.groupBy("lang").agg(threshold, count("*").alias("texts"))
    return thresholds.filter(col("texts") >= _MIN_HELD_OUT).drop("texts")


def filter_known_languages(
    docs: DataFrame,
    contexts: DataFrame,
    min_coverage: float = 1 / 3,
    min_score: float = 0.0,
    floors: DataFrame | None = None,
) -> DataFrame:
    """Return the rows whose text is in a language the model was trained on, unchanged.

    A text is rejected if it is ``und`` or its byte coverage is below ``min_coverage``. That check
    only detects other scripts. With ``floors`` from ``compute_coverage_thresholds``, its lowercase
    words must also meet the predicted language's threshold, with more tolerance for short texts.
    Code length would be a poor criterion: escape costs grow with the training data, until a single
    typo dominates a short text. Texts that match several languages are kept unless ``min_score``
    requires a more confident prediction.
    """
    predictions = _score_texts(docs, contexts)
    prediction = col(_FIT)
    is_accepted = (prediction.score >= min_score) & (
        prediction.familiar / prediction.bytes >= min_coverage
    )
    if floors is not None:
        predictions = predictions.join(
            stage_lookup(floors), prediction.lang == col("lang"), "left"
        )
        expected = coalesce("floor", lit(0.0)) * prediction.plain
        is_accepted &= prediction.familiar_plain >= expected - _SLACK * sqrt(
            prediction.plain
        )
    rejected = stage_lookup(
        predictions.filter(~is_accepted.eqNullSafe(True)).select(_DIGEST)
    )
    return (
        docs.withColumn(_DIGEST, _text_digest())
        .join(rejected, _DIGEST, "left_anti")
        .drop(_DIGEST)
    )


def _text_digest() -> Column:
    return unhex(md5(coalesce("text", lit(""))))


def _score_texts(
    docs: DataFrame, contexts: DataFrame, max_nodes: int = _NODE_BATCH_SIZE
) -> DataFrame:
    """Return each distinct text's digest, row count and prediction (null if undetermined)."""
    trees = _StoredTrees(contexts, max_nodes)
    scorable_text = when(col("text").rlike(r"\p{L}"), col("text"))
    texts = docs.select(_text_digest().alias(_DIGEST), scorable_text.alias("text"))
    row_count = count("*").alias(_COPIES)
    num_langs = len(trees.languages)
    if not num_langs:
        count_fields = ", ".join(f"{name} double" for name in _COUNT_FIELDS)
        fields = f"lang string, score double, bits double, {count_fields}, bytes int"
        null_prediction = lit(None).cast(f"struct<{fields}>")
        return stage(texts.groupBy(_DIGEST).agg(row_count, null_prediction.alias(_FIT)))
    costs_broadcast = broadcast_columns(trees.common_prices())
    order = trees.order

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_ngrams, *common_costs = costs_broadcast.value
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            costs, rare_ngrams = _sum_common_ngram_costs(
                common_ngrams, common_costs, block["text"], order
            )
            columns = [
                block[_DIGEST],
                pc.binary_length(block["text"]),
                costs,
                rare_ngrams,
            ]
            yield pa.record_batch(columns, [_DIGEST, "bytes", "costs", "rare"])

    schema = f"{_DIGEST} binary, bytes int, costs array<double>, rare array<long>"
    first_aggs = (first(name).alias(name) for name in ("bytes", "costs", "rare"))
    partial_scores = stage(
        texts.mapInArrow(score_partition, schema)
        .groupBy(_DIGEST)
        .agg(row_count, *first_aggs)
    )
    rare_ngrams = partial_scores.select(_DIGEST, explode("rare").alias("gram"))
    cost_lookup = trees.priced(
        rare_ngrams.groupBy("gram").agg(count("*").alias("uses"))
    )
    rare_costs = skew_join_groups(rare_ngrams, cost_lookup, ["gram"], "uses").select(
        _DIGEST, "costs"
    )
    totals = (
        partial_scores.drop("rare")
        .unionByName(rare_costs, allowMissingColumns=True)
        .groupBy(_DIGEST)
        .agg(
            *(F.max(name).alias(name) for name in (_COPIES, "bytes")),
            array(*(F.sum(col("costs")[i]) for i in range(num_langs))).alias("bits"),
            *(
                F.sum(col("costs")[i]).alias(name)
                for i, name in enumerate(_COUNT_FIELDS, num_langs)
            ),
        )
    )
    min_bits = array_min("bits")
    lang = element_at(
        lit(trees.languages), array_position("bits", min_bits).cast("int")
    )
    normaliser = aggregate(
        "bits", lit(0.0), lambda acc, bits: acc + F.pow(2.0, min_bits - bits)
    )
    prediction = [
        lang.alias("lang"),
        (1 / normaliser).alias("score"),
        min_bits.alias("bits"),
        *_COUNT_FIELDS,
        "bytes",
    ]
    prediction = when(col("bytes") > 0, struct(*prediction))
    return stage(totals.select(_DIGEST, _COPIES, prediction.alias(_FIT)))


def _sum_common_ngram_costs(
    common_ngrams: np.ndarray,
    common_costs: Sequence[np.ndarray],
    texts: pa.Array,
    order: int,
) -> tuple[pa.ListArray, pa.ListArray]:
    """Return each text's summed costs for ``common_ngrams`` and a list of its remaining n-grams.

    Each distinct n-gram is looked up once per block.
    """
    totals = np.zeros((len(common_costs), len(texts)))
    rare_ngrams = [np.empty(0, np.int64)]
    rare_counts = np.zeros(len(texts), np.int64)
    for offsets, ngrams in _iter_ngram_blocks(texts, order):
        encoded = pa.array(ngrams).dictionary_encode()
        distinct = encoded.dictionary.to_numpy()
        dict_idx = encoded.indices.to_numpy()
        sort_idx = np.argsort(distinct)
        cost_idx = np.zeros(len(distinct), np.int64)
        match_idx, is_common = search_sorted_keys(common_ngrams, distinct[sort_idx])
        cost_idx[sort_idx] = np.where(is_common, match_idx, 0)
        text_idx = np.flatnonzero(np.diff(offsets))
        for cost, total in zip(common_costs, totals):
            total[text_idx] += np.add.reduceat(
                cost.take(cost_idx).take(dict_idx), offsets[text_idx]
            )
        rare_idx = np.flatnonzero(
            ((cost_idx == 0) & (distinct & 0xFF != _START_BYTE)).take(dict_idx)
        )
        rare_ngrams.append(ngrams[rare_idx])
        rare_counts += np.diff(rare_idx.searchsorted(offsets))
    costs = build_list_array(
        totals.T.ravel(), np.arange(len(texts) + 1) * len(common_costs)
    )
    return costs, build_list_array(
        np.concatenate(rare_ngrams), lengths_to_offsets(rare_counts)
    )


def _iter_ngram_blocks(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(text offsets, n-grams)`` for all texts, in blocks of bounded size.

    N-grams that end in the start byte are padding between texts and must be ignored.
    """
    pad_len = _MAX_ORDER + 1
    raw = texts.cast(pa.binary()).fill_null(b"")
    data, offsets = byte_view(
        pc.binary_join_element_wise(bytes([_START_BYTE] * pad_len), raw, b"")
    )
    for start in range(pad_len, len(data), _BLOCK_BYTES):
        end = min(start + _BLOCK_BYTES, len(data))
        windows = np.ndarray(end - start, ">i8", data, start - pad_len, strides=1)
        yield offsets.clip(start, end) - start, windows & _ngram_mask(order)


def _ngram_mask(depth: int) -> int:
    """Return a bitmask for an n-gram's last byte and the ``depth`` bytes before it."""
    return (1 << 8 * (depth + 1)) - 1
