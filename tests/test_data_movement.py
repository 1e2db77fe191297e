"""Jobs minimize shuffles and rewrites of large tables and bound task size. All data is synthetic."""

import re
from fractions import Fraction

import pytest
from pyspark.sql import DataFrameWriter
from scoreloom.functions.times import HOUR_MS
from scoreloom.operators import similarity
from scoreloom.operators.similarity import _search_block_pairs
from scoreloom.plans.loading import validate_source_rows
from scoreloom.reports.scores import snapshot_changes
from scoreloom.runtime import create_local_df
from scoreloom.sources.tables import SCHEMAS
from scoreloom.streaming.scores import (
    CurrentScoresStream,
    KeySetStream,
    ScoreIngestStream,
)
from scoreloom.streaming.votes import (
    SESSION_GAP_MS,
    VoteToScoreLagStream,
    _merge_sessions,
)
from tests.support import get_physical_plan, to_sorted_rows
from tests.test_streaming import KEY, STATIC_TABLES, write_landing_batch, score


def get_shuffle_partitionings(df) -> list[str]:
    """Return the partitioning of each shuffle in the physical plan."""
    return re.findall(
        r"Arguments: (\w+partitioning\(.*|SinglePartition)", get_physical_plan(df)
    )


def write_scores_dir(folder, rows) -> str:
    scores_df = create_local_df(folder.spark, rows, SCHEMAS["profile_scores"])
    scores_df.write.parquet(folder.file("profile_scores.parquet"))
    return folder.path


@pytest.fixture
def feed(spark, folder):
    """Provide a function that writes a landing batch and returns the job after processing it."""
    tables = {
        name: create_local_df(spark, rows, SCHEMAS[name])
        for name, rows in STATIC_TABLES.items()
    }

    def run_batch(job_class, rows, table=None):
        write_landing_batch(
            folder, table or job_class.inputs[0], len(folder.glob("landing/*/*")), rows
        )
        job = job_class(folder / "landing", folder, tables)
        job.catch_up()
        return job

    return run_batch


def test_only_small_score_batches_write_deltas(feed):
    feed(CurrentScoresStream, [score(name, 1, "demographics", 1.0) for name in "abcd"])
    large_batch = [score("a", 1, "demographics", 0.0), score("b", 2, "tags", 0.25)]
    job = feed(CurrentScoresStream, large_batch)
    assert not job.totals.state.deltas and not job.current.state.deltas

    job = feed(CurrentScoresStream, [score("b", 2, "demographics", None)])
    assert to_sorted_rows(job.current.last_written()) == [("b", "tags:x", 2, 0.25)]
    assert to_sorted_rows(job.current.read()) == [
        ("a", "demographics:x", 1, 0.5),
        ("b", "tags:x", 2, 0.25),
        ("c", "demographics:x", 1, 1.0),
        ("d", "demographics:x", 1, 1.0),
    ]


def test_score_batch_is_deduplicated_and_written_with_one_shuffle(feed, monkeypatch):
    old_row = score("p", 1, "tags", None)
    new_row = score("p", 1, "tags", 0.5)
    feed(ScoreIngestStream, [old_row, old_row])
    original_write = DataFrameWriter.parquet
    shuffle_counts = []

    def counting_write(writer, path):
        shuffle_counts.append(len(get_shuffle_partitionings(writer._df)))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", counting_write)
    job = feed(ScoreIngestStream, [old_row, new_row, new_row])
    assert to_sorted_rows(job.scores.read()) == [old_row, new_row]
    assert sum(shuffle_counts) == 1


def test_source_rows_are_validated_with_one_shuffle(spark):
    valid_row = score("p", 1, "tags", 0.5)
    null_row = score("x", 1, "tags", None)
    orphan_row = score("y", 1, "tags", 0.5)
    source_rows = {
        "profiles": STATIC_TABLES["profiles"],
        "profile_scores": [valid_row, valid_row, null_row, orphan_row],
    }
    raw_tables = {
        name: create_local_df(spark, rows, SCHEMAS[name])
        for name, rows in source_rows.items()
    }
    validated_df = validate_source_rows("profile_scores", raw_tables)
    assert len(get_shuffle_partitionings(validated_df)) == 1
    assert to_sorted_rows(validated_df) == [
        (*valid_row, 2, None),
        (*null_row, 1, "null_field"),
        (*orphan_row, 1, "unknown_profile"),
    ]


def test_snapshot_changes_does_not_shuffle_by_attribute(spark, folder):
    cells = [(1, "a", 0.25), (1, "a", 0.75), (1, "b", 0.5), (1, "c", 0.5)]
    cells += [(2, "a", 0.5), (2, "b", 0.75), (2, "d", 0.5)]
    cells += [(HOUR_MS, "a", None), (9 * HOUR_MS, "a", 0.5)]
    changes_df = snapshot_changes(
        spark, write_scores_dir(folder, [score("p", *cell) for cell in cells])
    )
    assert not any(
        "attribute" in shuffle for shuffle in get_shuffle_partitionings(changes_df)
    )
    assert to_sorted_rows(changes_df) == [
        ("p", 2, 1, 1, 1, 1, 1),
        ("p", HOUR_MS, 2, 0, 3, 0, 0),
        ("p", 9 * HOUR_MS, HOUR_MS, 1, 0, 0, 0),
    ]


def test_only_small_batches_of_lag_updates_write_deltas(feed):
    feed(
        VoteToScoreLagStream,
        [(name, brand, HOUR_MS - 1, 1.0) for name in "abcdefgh" for brand in (1, 2)],
    )
    job = feed(
        VoteToScoreLagStream,
        [score(name, HOUR_MS, "tags", 0.5) for name in "ab"],
        "profile_scores",
    )
    assert not job.moments.state.deltas

    job = feed(
        VoteToScoreLagStream, [score("a", HOUR_MS - 1, "tags", 0.5)], "profile_scores"
    )
    assert to_sorted_rows(
        job.moments.last_written().select("profile_id").distinct()
    ) == [("a",)]
    lags_df = job.moments.read().filter("is_vote").select("profile_id", "lag")
    assert to_sorted_rows(lags_df) == [
        ("a", 0),
        ("b", 1),
        *((name, None) for name in "cdefgh"),
    ]


def test_only_small_batches_of_changed_keys_write_deltas(feed):
    days = [f"2024011{day}" for day in range(5)]
    feed(KeySetStream, [score("p", 5, "demographics", 1.0, day) for day in days])
    job = feed(
        KeySetStream, [score("q", 6, "demographics", 1.0, day) for day in days[:2]]
    )
    assert not job.keys.state.deltas

    job = feed(KeySetStream, [score("q", 6, "demographics", 1.0, days[2])])
    assert job.keys.last_written().count() == 1
    updated_rows = [(day, KEY, "q", 1, 6) for day in days[:3]]
    assert to_sorted_rows(job.keys.read()) == updated_rows + [
        (day, KEY, "p", 1, 5) for day in days[3:]
    ]


def test_chunked_block_search_finds_closest_match(spark, monkeypatch):
    monkeypatch.setattr(similarity, "_SETS_AT_ONCE", 3)
    monkeypatch.setattr(similarity, "_ITEMS_AT_ONCE", 7)
    items_by_owner = {
        f"{i:02}": {*range(i % 5, 14 + i % 7), 100 + i} for i in range(30)
    }
    rows = [(owner, sorted(items)) for owner, items in items_by_owner.items()]
    sets_df = create_local_df(spark, rows, "owner string, items array<long>")
    matches = _search_block_pairs(
        sets_df, sets_df, Fraction(7, 10), block_sets=100
    ).collect()
    for owner, owner_items in items_by_owner.items():
        candidates = (
            (name, items) for name, items in items_by_owner.items() if name != owner
        )
        closest = min(
            (-len(owner_items & items) / len(owner_items | items), name)
            for name, items in candidates
        )
        assert (
            min((-row.jaccard, row.other) for row in matches if row.owner == owner)
            == closest
        )


def test_partial_sessions_are_merged_with_one_shuffle(spark):
    end = 50 * HOUR_MS
    within_gap = end + SESSION_GAP_MS
    beyond_gap = end + 2 * SESSION_GAP_MS + 1
    bounds = [
        (0, end),
        (0, 0),
        (9 * HOUR_MS, 9 * HOUR_MS),
        (within_gap, within_gap),
        (beyond_gap, beyond_gap),
    ]
    partial_sessions_df = create_local_df(
        spark,
        [("p", first, last, 2, 1, [7, 8]) for first, last in bounds],
        "profile_id string, first_update_id long, last_update_id long, "
        "vote_rows long, likes long, brands array<long>",
    )
    sessions_df = _merge_sessions(partial_sessions_df).selectExpr(
        "* EXCEPT (brands)", "size(brands)"
    )
    assert len(get_shuffle_partitionings(sessions_df)) == 1
    assert to_sorted_rows(sessions_df) == [
        ("p", 0, within_gap, 8, 4, 2),
        ("p", beyond_gap, beyond_gap, 2, 1, 2),
    ]
