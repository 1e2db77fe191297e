"""Tests that jobs avoid redundant scans of large inputs and handle edge-case rows correctly."""

from collections import Counter
from dataclasses import replace
from datetime import date

import pytest

from scoreloom.operators.joins import join_lookup
from scoreloom.operators.reshape import WideLayout
from scoreloom.runtime import create_local_df, scratch_under, session_setting
from scoreloom.settings import DEFAULT_SETTINGS
from scoreloom.sources.tables import SCHEMAS
from scoreloom.streaming.scores import ScoreIngestStream

AGE_ATTRIBUTE = ("demographics:age", "75+")
LAYOUT = WideLayout.from_names(
    ["Key", "Profile", "From", "To", ":".join(AGE_ATTRIBUTE), "votes:acme"]
)
SHARED, SINGLE, FOREIGN = (letter * 16 for letter in "abc")


def with_read_counter(df):
    """Return a pass-through DataFrame and an accumulator counting the rows that tasks read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def make_scores_df(spark, rows):
    return create_local_df(spark, rows, SCHEMAS["profile_scores"])


def collect_multiset(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture
def ingest(folder):
    return ScoreIngestStream(folder / "landing", folder, {})


def test_ingest_scans_batch_once_for_stats_and_once_for_write(spark, ingest):
    rows = [("p", time, "20240115", *AGE_ATTRIBUTE, 0.5) for time in range(15)]
    for batch_id, batch_rows in enumerate([rows[:10], rows[5:]]):
        batch_df, rows_read = with_read_counter(make_scores_df(spark, batch_rows))
        ingest.apply(batch_df, batch_id)
        assert rows_read.value == 2 * len(batch_rows)
    assert collect_multiset(ingest.scores.read()) == Counter(rows)


def test_ingest_handles_nulls_duplicates_and_empty_batches(spark, ingest):
    matchable = [
        ("p", 1, "20240115", None, None, None),
        (None, -1, "20240114", "", "", 0.5),
    ]
    # Rows with a null cohort or time never match stored rows, so they are only deduplicated per batch.
    unmatchable = [
        ("p", None, "20240115", *AGE_ATTRIBUTE, 0.5),
        ("p", 1, None, *AGE_ATTRIBUTE, 0.5),
    ]
    for batch_id, rows in enumerate(
        [[], 2 * (matchable + unmatchable), [], matchable + unmatchable]
    ):
        ingest.apply(make_scores_df(spark, rows), batch_id)
    assert collect_multiset(ingest.scores.read()) == Counter(
        matchable + 2 * unmatchable
    )


@pytest.fixture
def sources(spark):
    """Return tables where the shared key resolves to profile p on Jan 13 and 15, and q on Jan 14."""
    rows_by_table = {
        "profile_scores": [
            ("p", 10, "20240113", *AGE_ATTRIBUTE, 0.125),
            ("q", 20, "20240114", *AGE_ATTRIBUTE, 0.25),
            ("p", 30, "20240115", *AGE_ATTRIBUTE, 0.25),
            ("p", 30, "20240115", *AGE_ATTRIBUTE, 0.25),
            ("p", 30, None, *AGE_ATTRIBUTE, 1.0),
            ("p", 30, "20240115", None, None, 1.0),
            ("r", 10, "20240113", *AGE_ATTRIBUTE, 0.75),
            ("r", 30, "20240115", *AGE_ATTRIBUTE, None),
            ("s", 30, "20240115", *AGE_ATTRIBUTE, 1.0),
            (None, None, "20240115", *AGE_ATTRIBUTE, 1.0),
        ],
        "profiles": [
            ("p", 0, "main"),
            ("q", 0, "main"),
            ("r", 0, "main"),
            ("s", 0, "other"),
        ],
        "foreign_keys": [
            (key, profile, "20200101")
            for key, profile in zip(
                [SHARED, SHARED, SHARED, SINGLE, FOREIGN, None], "ppqrsp"
            )
        ],
        "brand_votes": [
            ("p", 1, 5, -1.0),
            ("p", 1, 25, 1.0),
            ("q", 1, 5, 0.0),
            ("r", 1, 15, 1.0),
        ],
        "brands": [(1, "Acme", "main")],
    }
    return {
        name: create_local_df(spark, rows_by_table[name], SCHEMAS[name])
        for name in rows_by_table
    }


def settings_for_day(day, **overrides):
    return replace(DEFAULT_SETTINGS, run_date=date(2024, 1, day + 1), **overrides)


def without_broadcasts(spark):
    return session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1")


def test_hot_key_detection_materializes_only_its_result(spark, folder):
    with without_broadcasts(spark), scratch_under(folder.path):
        assert join_lookup(spark.range(30_000), spark.range(10), ["id"]).count() == 10
    assert len(folder.glob("stage-*")) == 1


@pytest.mark.parametrize(("count", "hot"), [(0, "7"), (30_000, "7"), (30_000, "NULL")])
def test_join_lookup_matches_plain_join_for_empty_input_and_hot_or_null_keys(
    spark, count, hot
):
    df = spark.range(count).selectExpr(f"IF(id % 3 = 0, {hot}, id) AS key", "1 AS part")
    lookup_df = spark.range(20).selectExpr("id AS key", "1 AS part", "-id AS value")
    with without_broadcasts(spark):
        result_df = join_lookup(df, lookup_df, df.columns, "left")
        assert collect_multiset(result_df) == collect_multiset(
            df.join(lookup_df, df.columns, "left")
        )
