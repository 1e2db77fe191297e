"""Parquet tables with atomic commits.

Plain Parquet cannot be updated in place. Each change writes a new data folder and then publishes a
small versioned commit file listing the active folders. Readers never see a partial change, and a
job that fails midway leaves the table unchanged. A table supports only one writer at a time.
"""

import json
import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import accumulate, chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from scoreloom.operators.merge import delete_matching, keep_matching
from scoreloom.sources.folders import Folder

_BUCKET_COLUMN = "key_bucket"
# Above this fraction of a table's rows, a delta costs more to compute and read than a full rewrite.
_REWRITE_FRACTION = 0.25


@dataclass(frozen=True)
class Commit:
    """Metadata for one table snapshot. Version 0 means the table does not exist yet.

    ``batch_id`` is the last committed streaming batch. The fields from ``keys`` onward apply to
    ``KeyedTable``; ``newest`` lists the delta folders of its last change, even after compaction.
    """

    version: int = 0
    schema: str = ""
    partition_by: Sequence[str] = ()
    folders: Sequence[str] = ()
    batch_id: int | None = None
    keys: Sequence[str] = ()
    deltas: Sequence[str] = ()
    newest: Sequence[str] | None = None
    bucket_by: str = ""
    buckets: int = 1

    def struct(self) -> StructType:
        return StructType.fromJson(json.loads(self.schema))


class StoredTable:
    """An optionally partitioned table that supports overwrite and append.

    Files are sorted by ``sort_by`` to enable data skipping. When appends leave a partition with
    more than ``max_folders`` folders, the smaller ones are compacted. Set ``is_arranged`` to avoid
    a shuffle if the input is already range-partitioned by ``partition_by``.
    """

    def __init__(
        self,
        folder: Folder,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        max_folders: int = 8,
        is_arranged: bool = False,
    ):
        self.folder = folder
        self.sort_by = sort_by
        self.max_folders = max_folders
        self.is_arranged = is_arranged
        self._commits = folder / "commits"
        names = self._commits.glob("*.json")
        self._latest = (
            self._load(names[-1]) if names else Commit(partition_by=list(partition_by))
        )
        self._own_writes: set[str] = set()
        self.partition_by = self._latest.partition_by

    @property
    def state(self) -> Commit:
        """The latest commit."""
        while self._commits.has(name := _commit_file_name(self._latest.version + 1)):
            self._latest = self._load(name)
        return self._latest

    def exists(self) -> bool:
        return self.state.version > 0

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a streaming batch is already committed and must not be reapplied."""
        last_batch_id = self.state.batch_id
        return last_batch_id is not None and batch_id <= last_batch_id

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        if not self.exists():
            raise FileNotFoundError(f"There is no table at {self.folder.path}")
        return self._rows(self.state)

    def overwrite(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Replace the table's contents with ``df``."""
        self.publish(self._rewritten(self._draft(batch_id), df))

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append ``df`` to the table."""
        pending = replace(self._draft(batch_id), schema=df.schema.json())
        if pending.keys:
            raise TypeError("Rows enter a keyed table through replace().")
        folders = [*pending.folders, *self._write(pending, df)]
        fragmented = (
            group
            for group in _group_by_partition(folders).values()
            if len(group) > self.max_folders
        )
        if to_compact := set(chain.from_iterable(map(self._worth_merging, fragmented))):
            small_files_df = self._scan(sorted(to_compact), pending.struct())
            compacted = self._write(
                pending, small_files_df.hint("rebalance", *self.partition_by)
            )
            folders = [
                *(folder for folder in folders if folder not in to_compact),
                *compacted,
            ]
        self.publish(replace(pending, folders=folders))

    def compact(self) -> None:
        """Rewrite the table to compact the small files left by appends and deltas."""
        self.overwrite(self.read().hint("rebalance", *self.partition_by))

    def publish(self, commit: Commit) -> None:
        """Atomically make a commit's data visible. Fails if the version already exists."""
        self._commits.write(
            _commit_file_name(commit.version), json.dumps(asdict(commit)).encode()
        )

    def superseded(self) -> list[str]:
        """Return the paths of data folders that the latest commit does not reference."""
        commit = self.state
        in_use = {*commit.folders, *commit.deltas, *(commit.newest or ())}
        partly_used = {"/".join(folder.split("/")[:2]) for folder in in_use} - in_use
        write_dirs = set(self.folder.glob("data/write=*")) - partly_used
        partitions = chain.from_iterable(
            self._partitions_of(commit, path) for path in partly_used
        )
        return sorted(
            self.folder.file(name) for name in {*write_dirs, *partitions} - in_use
        )

    def discard_superseded(self) -> list[str]:
        """Delete superseded folders written by this instance and return the remaining ones.

        This invalidates DataFrames read before the last commit. Folders written by earlier runs
        are never deleted here; that cleanup is left to the storage administrator.
        """
        for path in self.superseded():
            name = path.removeprefix(f"{self.folder.path}/")
            if "/".join(name.split("/")[:2]) in self._own_writes:
                self.folder.remove_own(name)
        return self.superseded()

    def _load(self, name: str) -> Commit:
        return Commit(**json.loads(self._commits.read(name)))

    def _draft(self, batch_id: int | None) -> Commit:
        """Return a pending commit for the next version, still referencing the current data."""
        commit = self.state
        batch_id = commit.batch_id if batch_id is None else batch_id
        return replace(commit, version=commit.version + 1, batch_id=batch_id)

    def _rewritten(self, pending: Commit, df: DataFrame) -> Commit:
        folders = self._write(pending, df)
        return replace(
            pending, schema=df.schema.json(), folders=folders, deltas=(), newest=None
        )

    def _write(self, pending: Commit, df: DataFrame) -> list[str]:
        """Write a new data folder and return its partition paths, or its path if unpartitioned."""
        write_dir = f"data/write={uuid.uuid4().hex}"
        partition_cols = _get_partition_columns(pending)
        if pending.buckets > 1:
            df = df.withColumn(_BUCKET_COLUMN, _bucket_expr(pending))
        if partition_cols and not self.is_arranged:
            # Rebalance to coalesce small partitions and split skewed ones across multiple files.
            df = df.hint("rebalance", *partition_cols)
        if self.sort_by:
            df = df.sortWithinPartitions(*partition_cols, *self.sort_by)
        self._own_writes.add(write_dir)
        df.write.partitionBy(*partition_cols).parquet(self.folder.file(write_dir))
        return self._partitions_of(pending, write_dir)

    def _partitions_of(self, commit: Commit, write_dir: str) -> list[str]:
        return self.folder.glob(
            "/".join(
                [write_dir, *(f"{name}=*" for name in _get_partition_columns(commit))]
            )
        )

    def _worth_merging(self, folders: Sequence[str]) -> Sequence[str]:
        """Select the smallest folders for compaction.

        Takes at least two in ascending size order, through the last folder that is no larger than
        all preceding folders combined.
        """
        sizes, names = zip(
            *sorted((self.folder.bytes_in(name), name) for name in folders)
        )
        cutoffs = [
            i for i, total in enumerate(accumulate(sizes)) if 2 * sizes[i] <= total
        ]
        return names[: max([1, *cutoffs]) + 1]

    def _rows(self, commit: Commit) -> DataFrame:
        base_df = self._scan(commit.folders, commit.struct())
        if not commit.deltas:
            return base_df
        deltas_df = latest_df = self._scan_deltas(commit, commit.deltas)
        if any(len(group) > 1 for group in _group_by_partition(commit.deltas).values()):
            max_versions_df = deltas_df.groupBy(*commit.keys).agg(
                F.max("_version").alias("_version")
            )
            latest_df = deltas_df.join(
                max_versions_df, [*commit.keys, "_version"], "left_semi"
            )
        return delete_matching(base_df, deltas_df, commit.keys).unionByName(
            _strip_delta_metadata(latest_df)
        )

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        reader = self.folder.spark.read.schema(schema)
        paths = [self.folder.file(folder) for folder in folders]
        if not paths or not self.partition_by:
            return reader.parquet(*paths)
        reader = reader.option("basePath", self.folder.file("data"))
        return reader.parquet(*paths).select(schema.names)

    def _scan_deltas(self, commit: Commit, deltas: Sequence[str]) -> DataFrame:
        return self._scan(
            deltas, commit.struct().add("_version", "long").add("_is_row", "boolean")
        )


class KeyedTable(StoredTable):
    """A merge-on-read table whose rows are replaced by key. Keys must not be null.

    Rows are hash-bucketed by ``bucket_by``, a SQL expression over the keys that defaults to the
    first key. A replacement writes only the affected keys, as deltas that readers merge with the
    base data. Only buckets with more than ``max_deltas`` deltas are compacted. When the average
    bucket exceeds ``bucket_bytes``, the table is rebucketed to four times the required count.
    """

    def __init__(
        self,
        folder: Folder,
        keys: Sequence[str],
        max_deltas: int = 8,
        bucket_by: str | None = None,
        bucket_bytes: int = 1 << 30,
        sort_by: Sequence[str] = (),
    ):
        super().__init__(folder, sort_by=sort_by)
        self.keys = list(keys)
        self.max_deltas = max_deltas
        self.bucket_by = bucket_by or f"`{keys[0]}`"
        self.bucket_bytes = bucket_bytes

    def replace(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        also_clear: DataFrame | None = None,
    ) -> None:
        """Replace all stored rows for each key in ``df``; with one row per key this is an upsert.

        Stored rows for the keys in ``also_clear`` are deleted even if they have no replacement.
        """
        if not self.exists():
            self.overwrite(df, batch_id)
            return
        pending = self._draft(batch_id)
        delta_df = df.withColumn("_is_row", lit(True))
        if also_clear is not None:
            tombstones_df = also_clear.select(*self.keys, lit(False).alias("_is_row"))
            delta_df = delta_df.unionByName(tombstones_df, allowMissingColumns=True)
        new_deltas = self._write(
            pending, delta_df.withColumn("_version", lit(pending.version).cast("long"))
        )
        pending = self._folded(replace(pending, deltas=[*pending.deltas, *new_deltas]))
        self.publish(replace(pending, newest=new_deltas))

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Update each key in ``df`` by applying ``combine`` to its new and stored rows.

        A large batch is combined with the whole table, which avoids a join and writes no delta.
        ``combine`` must therefore preserve the stored rows of keys that have no new rows.
        """
        if self.worth_rewriting(df):
            self.overwrite(combine(self.with_all_stored(df)), batch_id)
        else:
            self.replace(combine(self.with_stored(df)), batch_id)

    def worth_rewriting(self, df: DataFrame) -> bool:
        """Return whether a batch is large enough that a full rewrite is cheaper than a delta."""
        if not self.exists():
            return True
        commit = self.state
        unmerged_df = self._scan([*commit.folders, *commit.deltas], commit.struct())
        return df.count() > _REWRITE_FRACTION * unmerged_df.count()

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the table, pruned to the buckets that the rows of ``df`` hash to."""
        commit = self.state
        if commit.buckets == 1:
            return self.read()
        bucket_ids = df.select(_bucket_expr(commit)).distinct().collect()
        return self._rows(
            _select_partitions(
                commit, {f"{_BUCKET_COLUMN}={bucket_id}" for (bucket_id,) in bucket_ids}
            )
        )

    def with_stored(self, df: DataFrame) -> DataFrame:
        """Union ``df`` with the stored rows that match its keys, projected to its columns."""
        if not self.exists():
            return df
        stored_df = keep_matching(self.read_near(df), df, self.keys)
        return df.unionByName(stored_df.select(df.columns))

    def with_all_stored(self, df: DataFrame) -> DataFrame:
        """Union ``df`` with all stored rows, projected to its columns."""
        return df.unionByName(self.read().select(df.columns)) if self.exists() else df

    def last_written(self) -> DataFrame:
        """Return the rows written by the last change, or all rows if it was an overwrite."""
        commit = self.state
        if commit.newest is None:
            return self.read()
        return _strip_delta_metadata(self._scan_deltas(commit, commit.newest))

    def _draft(self, batch_id: int | None) -> Commit:
        pending = super()._draft(batch_id)
        return replace(
            pending,
            keys=pending.keys or self.keys,
            bucket_by=pending.bucket_by or self.bucket_by,
        )

    def _rewritten(self, pending: Commit, df: DataFrame) -> Commit:
        commit = super()._rewritten(pending, df)
        return self._regrown(commit, commit.folders)

    def _folded(self, pending: Commit) -> Commit:
        bucket_deltas = _group_by_partition(pending.deltas)
        to_compact = {
            bucket
            for bucket in bucket_deltas
            if len(bucket_deltas[bucket]) > self.max_deltas
        }
        if not to_compact:
            return pending
        compacted = self._write(
            pending,
            self._rows(_select_partitions(pending, to_compact)).hint("rebalance"),
        )
        retained = _select_partitions(
            pending,
            (bucket_deltas.keys() | _group_by_partition(pending.folders).keys())
            - to_compact,
        )
        return self._regrown(
            replace(retained, folders=[*retained.folders, *compacted]), compacted
        )

    def _regrown(self, pending: Commit, new_folders: Sequence[str]) -> Commit:
        """Rebucket if both a new folder and the average bucket exceed ``bucket_bytes``."""
        if all(
            self.folder.bytes_in(folder) <= self.bucket_bytes for folder in new_folders
        ):
            return pending
        min_buckets = (
            sum(map(self.folder.bytes_in, pending.folders)) / self.bucket_bytes
        )
        if min_buckets <= pending.buckets:
            return pending
        return super()._rewritten(
            replace(pending, buckets=4 * math.ceil(min_buckets)), self._rows(pending)
        )


def store(
    df: DataFrame,
    folder: Folder,
    partition_by: Sequence[str] = (),
    is_arranged: bool = False,
) -> DataFrame:
    """Overwrite the table in ``folder`` with ``df`` and read it back."""
    table = StoredTable(folder, partition_by, is_arranged=is_arranged)
    table.overwrite(df)
    return table.read()


def _commit_file_name(version: int) -> str:
    return f"{version:08d}.json"


def _bucket_expr(commit: Commit) -> Column:
    return expr(f"pmod(xxhash64(string({commit.bucket_by})), {commit.buckets})")


def _get_partition_columns(commit: Commit) -> Sequence[str]:
    return [_BUCKET_COLUMN] if commit.buckets > 1 else commit.partition_by


def _get_partition_path(folder: str) -> str:
    return "/".join(folder.split("/")[2:])


def _group_by_partition(folders: Sequence[str]) -> dict[str, list[str]]:
    folders_by_partition = defaultdict(list)
    for folder in folders:
        folders_by_partition[_get_partition_path(folder)].append(folder)
    return folders_by_partition


def _select_partitions(commit: Commit, partitions: Collection[str]) -> Commit:
    """Return a copy of ``commit`` pruned to the given partitions or buckets."""
    return replace(
        commit,
        folders=[
            folder
            for folder in commit.folders
            if _get_partition_path(folder) in partitions
        ],
        deltas=[
            folder
            for folder in commit.deltas
            if _get_partition_path(folder) in partitions
        ],
    )


def _strip_delta_metadata(delta_df: DataFrame) -> DataFrame:
    """Drop tombstone rows and internal metadata columns from a delta."""
    return delta_df.filter("_is_row").drop("_version", "_is_row")
