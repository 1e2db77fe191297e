"""Incrementally deduplicate lines across documents, using only Spark SQL.

Previously seen lines are stored as hashes in sorted runs. A run is a Parquet table bucketed and
sorted by hash, so a batch can merge-join against it without shuffling or sorting the run. Full
levels are compacted into the next, so the run count is logarithmic in the number of batches.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    char_length,
    coalesce,
    col,
    collect_set,
    expr,
    get,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

from scoreloom.llm.frames import WHITE_SPACE, ascii_lower, stage
from scoreloom.operators.merge import union_all
from scoreloom.sources.folders import Folder, get_work_folder

_HASH_BYTES = 16
_RUN_SCHEMA = "hash binary, doc_id bigint"


class LineIndex:
    """A persistent index from each line's ``hash`` to the ``doc_id`` that owns the line.

    The index is stored in ``folder`` and can be reopened for later batches, by one writer at a
    time. ``fanout`` runs in a level are compacted into one run in the next. ``buckets`` is fixed by
    the first batch, and defaults to the session's number of shuffle partitions.
    """

    def __init__(self, folder: Folder, fanout: int = 3, buckets: int | None = None):
        if fanout < 2:
            raise ValueError("A level must be able to hold at least two runs.")
        self.folder = folder
        self.fanout = fanout
        self._spark = folder.spark
        state_files = folder.glob("state-*.json")
        state = json.loads(folder.read(state_files[-1])) if state_files else {}
        default_buckets = buckets or int(
            self._spark.conf.get("spark.sql.shuffle.partitions")
        )
        self.buckets: int = state.get("buckets", default_buckets)
        self.levels: list[list[str]] = state.get("levels", [])
        self._version: int = state.get("version", 0)

    def unseen(self, lines: DataFrame) -> DataFrame:
        """Return each hash with its smallest ``doc_id``, unless another document owns it."""
        min_doc_id = F.min("doc_id").alias("doc_id")
        bucketed = (
            lines.groupBy("hash").agg(min_doc_id).repartition(self.buckets, "hash")
        )
        # This aggregation adds no shuffle. It stops Spark from pushing the join below the
        # repartition, which would shuffle the runs.
        new_hashes = bucketed.groupBy("hash").agg(min_doc_id)
        is_duplicate = expr("hash = known AND doc_id <> keeper")
        for run in (run for level in reversed(self.levels) for run in level):
            indexed_hashes = self._in_buckets(run).toDF("known", "keeper")
            new_hashes = new_hashes.join(
                indexed_hashes.hint("merge"), is_duplicate, "left_anti"
            )
        return new_hashes

    def add(self, lines: DataFrame) -> DataFrame:
        """Write a batch's unseen hashes as a run and return them. Retries return the same rows."""
        new_run = pending_run = self._write(self.unseen(lines))
        levels = [list(level) for level in self.levels]
        for level in levels:
            level.append(pending_run)
            if len(level) < self.fanout:
                break
            pending_run = self._write(
                self._rows(*level).repartition(self.buckets, "hash").distinct()
            )
            level.clear()
        else:
            levels.append([pending_run])
        state = {
            "version": self._version + 1,
            "buckets": self.buckets,
            "levels": levels,
        }
        self.folder.write(
            f"state-{state['version']:08d}.json", json.dumps(state).encode()
        )
        self.levels, self._version = levels, state["version"]
        return self._rows(new_run)

    def _write(self, df: DataFrame) -> str:
        run = f"run-{uuid.uuid4().hex}"
        with self._table_name() as table:
            writer = (
                df.write.format("parquet").bucketBy(self.buckets, "hash").sortBy("hash")
            )
            writer.saveAsTable(table, path=self.folder.file(run))
        return run

    def _rows(self, *runs: str) -> DataFrame:
        return self._spark.read.schema(_RUN_SCHEMA).parquet(
            *map(self.folder.file, runs)
        )

    def _in_buckets(self, run: str) -> DataFrame:
        with self._table_name() as table:
            self._spark.sql(
                f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet "
                f"CLUSTERED BY (hash) SORTED BY (hash) INTO {self.buckets} BUCKETS "
                "LOCATION {path}",
                path=self.folder.file(run),
            )
            return self._spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name, since Spark supports bucketing only for catalog tables."""
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")


def deduplicate_lines(
    docs: DataFrame,
    index: LineIndex | None = None,
    batches: int = 4,
    min_length: int = 10,
) -> DataFrame:
    """Keep each line only in the document with the smallest ``doc_id`` that contains it.

    Lines are split on line feeds and compared after trimming whitespace and lowercasing ASCII
    letters. Normalised lines shorter than ``min_length`` characters are always kept, as are repeats
    within the owning document. Documents are added to ``index`` (a new one by default) in
    ``batches`` id ranges. Documents indexed by earlier calls take precedence, regardless of id.

    Returns every row with its deduplicated ``text``, ``n_lines`` (the original count) and
    ``n_dropped``, replacing any columns with those names. A null or empty text counts as one empty
    line and is unchanged. Rows that share an id count as one document. Rows with a null id are
    neither indexed nor deduplicated.
    """
    index = index or LineIndex(get_work_folder(docs.sparkSession, "line-index"))
    lines = stage(_hash_lines(docs, min_length))
    line_owners = union_all(
        [index.add(lines.filter(cond)) for cond in _id_range_predicates(lines, batches)]
    )
    duplicate_lines = (
        lines.join(line_owners, ["hash", "doc_id"], "left_anti")
        .groupBy("doc_id", "text_hash")
        .agg(collect_set("line_no").alias("dropped"))
    )

    df = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), struct("*").alias("row")
    )
    df = df.join(duplicate_lines, ["doc_id", "text_hash"], "left")
    df = df.select("row", "dropped", _split_lines("row.text").alias("lines"))
    keep_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    deduped_text = array_join(transform(keep_indices, lambda i: get("lines", i)), "\n")
    row = (
        col("row")
        .withField("text", coalesce(deduped_text, "row.text"))
        .withField("n_lines", size("lines").cast("long"))
        .withField("n_dropped", coalesce(array_size("dropped"), lit(0)).cast("long"))
    )
    return df.select(row.alias("row")).select("row.*")


def _split_lines(text_col: str) -> Column:
    return split(coalesce(text_col, lit("")), "\n")


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the position and hash of each line that is long enough to deduplicate."""
    lines = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("text_hash"),
        _split_lines("text").alias("lines"),
    )
    lines = lines.select(
        "doc_id", "text_hash", posexplode("lines").alias("line_no", "line")
    )
    trimmed_line = btrim("line", lit(WHITE_SPACE))
    digest = substring(unhex(sha2(ascii_lower(trimmed_line), 256)), 1, _HASH_BYTES)
    eligible_lines = lines.filter(char_length(trimmed_line) >= min_length)
    return eligible_lines.select("doc_id", "text_hash", "line_no", digest.alias("hash"))


def _id_range_predicates(lines: DataFrame, batches: int) -> Iterator[Column]:
    """Yield predicates for ascending ``doc_id`` ranges with roughly equal line counts."""
    quantiles = [i / batches for i in range(1, batches)]
    bounds = (
        lines.agg(percentile_approx("doc_id", quantiles)).first()[0]
        if quantiles
        else None
    )
    for low, high in pairwise([None, *sorted(set(bounds or ())), None]):
        is_above = lit(True) if low is None else col("doc_id") > low
        yield is_above if high is None else is_above & (col("doc_id") <= high)
