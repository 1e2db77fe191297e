"""Streaming jobs produce the same tables after a crash between any two writes of a micro-batch."""

import pytest
from pyspark.errors import StreamingQueryException

from scoreloom.functions.times import DAY_MS
from scoreloom.runtime import create_local_df
from scoreloom.sources.stored import StoredTable
from scoreloom.sources.tables import SCHEMAS
from scoreloom.streaming.scores import (
    CurrentScoresStream,
    KeySetStream,
    ScoreIngestStream,
)
from scoreloom.streaming.votes import (
    SESSION_GAP_MS,
    VoteToScoreLagStream,
    CurrentVotesStream,
    HourlyVotesStream,
    VoteSessionStream,
    stream_current_votes,
)
from tests.support import assert_results_equal, run_reference_query, to_sorted_rows

KEY = "k" * 16
STATIC_TABLES = {
    "brands": [(1, "Acme", "main")],
    "profiles": [("p", 1, "main"), ("q", 2, "main")],
    "foreign_keys": [(KEY, "p", "20200101"), (KEY, "q", "20200101")],
}


def score(profile, version, family, value, cohort="20240115"):
    return profile, version, cohort, family, "x", value


def write_landing_batch(folder, table_name, batch_number, rows):
    df = create_local_df(folder.spark, rows, SCHEMAS[table_name]).coalesce(1)
    df.write.parquet(folder.file(f"landing/{table_name}/{batch_number}"))


@pytest.fixture
def after_crashes(spark, folder, monkeypatch):
    """Run a job on two batches, crashing and restarting it after each commit of the second."""
    tables = {
        name: create_local_df(spark, rows, SCHEMAS[name])
        for name, rows in STATIC_TABLES.items()
    }
    original_publish = StoredTable.publish
    crashed_paths = set()

    def publish_and_crash(table, commit):
        original_publish(table, commit)
        if commit.batch_id == 1 and table.folder.path not in crashed_paths:
            crashed_paths.add(table.folder.path)
            raise OSError("power cut")

    def run(job_class, first_batch, second_batch, commits):
        def create_job():
            return job_class(folder / "landing", folder, tables)

        write_landing_batch(folder, job_class.inputs[0], 1, first_batch)
        create_job().catch_up()
        write_landing_batch(folder, job_class.inputs[-1], 2, second_batch)
        for _ in range(commits):
            with pytest.raises(StreamingQueryException, match="power cut"):
                create_job().catch_up()
        create_job().catch_up()
        return create_job()

    monkeypatch.setattr(StoredTable, "publish", publish_and_crash)
    return run


def test_votes_are_not_double_counted(after_crashes):
    first_batch = [("p", 1, 20, 1.0)]
    second_batch = [("p", 1, 20, 0.0), ("p", 1, 10, -1.0)]
    job = after_crashes(CurrentVotesStream, first_batch, second_batch, commits=1)
    assert to_sorted_rows(job.votes.read()) == [("p", 1, 20, 1.0, 2, 3)]


@pytest.mark.usefixtures("after_crashes")
def test_replay_resumes_after_crash(spark, odd_dir, folder):
    with pytest.raises(StreamingQueryException, match="power cut"):
        stream_current_votes(spark, odd_dir, out_dir=folder.path)
    votes_df = stream_current_votes(spark, odd_dir, out_dir=folder.path)
    assert_results_equal(votes_df, run_reference_query("stream_current_votes", odd_dir))


def test_hourly_counts_include_each_vote_exactly_once(after_crashes):
    first_batch = [("p", 1, 5, None)]
    second_batch = [("p", 1, 5, None), ("q", 1, 6, 1.0)]
    job = after_crashes(HourlyVotesStream, first_batch, second_batch, commits=2)
    assert to_sorted_rows(job.hours.read()) == [(1, 0, 1, 0, 0, 1)]


def test_late_vote_merges_sessions_without_rewriting_other_days(after_crashes):
    first_batch = [
        ("p", 1, -1, 1.0),
        ("p", 1, 2 * SESSION_GAP_MS - 1, 0.0),
        ("q", 1, 0, None),
    ]
    first_batch += [("p", 1, 9 * DAY_MS, None)]
    job = after_crashes(
        VoteSessionStream, first_batch, [("p", 2, SESSION_GAP_MS - 1, 1.0)], commits=1
    )
    assert to_sorted_rows(job.read()) == [
        ("p", -1, 2 * SESSION_GAP_MS - 1, 3, 2, 2),
        ("p", 9 * DAY_MS, 9 * DAY_MS, 1, 0, 1),
        ("q", 0, 0, 1, 0, 1),
    ]
    assert job.sessions.last_written().count() == 1


def test_redelivered_rows_are_deduplicated(after_crashes):
    first_batch = [score("p", 1, "tags", None), score("p", 90 * DAY_MS, "tags", 0.5)]
    new_rows = [score("p", 1, "tags", 0.5), score("p", 1, "tags", None, "20240116")]
    job = after_crashes(
        ScoreIngestStream, first_batch, first_batch + new_rows * 2, commits=1
    )
    assert to_sorted_rows(job.scores.read()) == [
        first_batch[0],
        *new_rows,
        first_batch[1],
    ]


def test_superseded_profile_is_replaced_in_key_set_but_its_age_is_retained(
    after_crashes,
):
    first_batch = [
        score("p", 5, "demographics", 1.0),
        score("p", 5, "demographics", 1.0, "20240114"),
    ]
    job = after_crashes(
        KeySetStream, first_batch, [score("q", 6, "demographics", None)], commits=1
    )
    assert to_sorted_rows(job.keys.read()) == [
        ("20240114", KEY, "p", 1, 5),
        ("20240115", KEY, "q", 1, 6),
    ]


def test_votes_are_matched_to_scores_from_later_batch(after_crashes):
    votes = [
        ("p", 1, 0, 1.0),
        ("p", 1, 1, None),
        ("p", 2, 1, 1.0),
        ("p", 1, 600_002, 1.0),
    ]
    job = after_crashes(
        VoteToScoreLagStream, votes, [score("p", 600_001, "tags", None)], commits=1
    )
    lags_df = job.moments.read().filter("is_vote").select("update_id", "lag")
    assert to_sorted_rows(lags_df) == [(0, None), (1, 600_000), (600_002, None)]


def test_backlog_is_processed_in_bounded_batches_and_missing_checkpoint_raises(folder):
    job = CurrentVotesStream(folder / "landing", folder, {})
    job.batch_bytes = 1
    for batch_number in (1, 2):
        write_landing_batch(
            folder, "brand_votes", batch_number, [("p", batch_number, 20, 1.0)]
        )
    job.catch_up()
    assert (job.votes.state.batch_id, job.votes.read().count()) == (1, 2)

    folder.rename("progress", "lost")
    with pytest.raises(
        StreamingQueryException, match="began with other saved progress"
    ):
        job.catch_up()


def test_version_becomes_current_on_first_demographics_row(after_crashes):
    first_batch = [score("p", 1, "demographics", 1.0), score("p", 2, "tags", 0.25)]
    first_batch += [score("emptied", 1, "demographics", 1.0)]
    second_batch = [score("p", 2, "demographics", None), score("p", 2, "tags", 0.75)]
    second_batch += [
        score("p", 0, "demographics", 1.0),
        score("emptied", 2, "demographics", None),
    ]
    job = after_crashes(CurrentScoresStream, first_batch, second_batch, commits=2)
    assert to_sorted_rows(job.current.read()) == [("p", "tags:x", 2, 0.5)]
