"""Streaming jobs for brand votes: current votes, hourly counts, sessions and vote-to-score lag."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    max_by,
    posexplode,
    sequence,
    when,
)

from scoreloom.functions.arrays import array_count
from scoreloom.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, floor_div, utc_day
from scoreloom.operators.merge import keep_matching, find_new_rows
from scoreloom.operators.partitions import clustered
from scoreloom.operators.snapshots import VERSION_KEYS
from scoreloom.operators.spans import in_spans, time_spans
from scoreloom.operators.votes import VOTE_KEYS, filter_to_tenant_brands
from scoreloom.runtime import materialize
from scoreloom.settings import DEFAULT_SETTINGS, Settings
from scoreloom.sources.stored import KeyedTable, StoredTable
from scoreloom.streaming.jobs import StreamJob

SESSION_GAP_MS = 30 * MINUTE_MS
MAX_SCORE_LAG_MS = 10 * MINUTE_MS

_SLOT_HOUR_EXPR = f"slot div {HOUR_MS // MAX_SCORE_LAG_MS}"


class CurrentVotesStream(StreamJob):
    """Upserts the latest vote per profile and brand into ``votes``.

    The vote is stored as a sum and a count, because rows with the same timestamp may span batches.
    """

    inputs = ("brand_votes",)

    @cached_property
    def votes(self) -> KeyedTable:
        return KeyedTable(self.folder / "votes", VOTE_KEYS)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.votes.has_batch(batch_id):
            return
        updates_df = batch.selectExpr(
            *VOTE_KEYS,
            "update_id",
            "vote AS vote_sum",
            "IF(vote IS NULL, 0, 1) AS vote_count",
            "1 AS row_count",
        )
        latest_votes_df = (
            self.votes.with_stored(updates_df)
            .groupBy(*VOTE_KEYS, "update_id")
            .agg(
                *(
                    F.sum(col_name).alias(col_name)
                    for col_name in ("vote_sum", "vote_count", "row_count")
                )
            )
            .groupBy(*VOTE_KEYS)
            .agg(
                F.max("update_id").alias("update_id"),
                max_by("vote_sum", "update_id").alias("vote_sum"),
                max_by("vote_count", "update_id").alias("vote_count"),
                F.sum("row_count").alias("row_count"),
            )
        )
        self.votes.replace(latest_votes_df, batch_id)


class HourlyVotesStream(StreamJob):
    """Maintains hourly counts of distinct votes for each of the tenant's brands in ``hours``.

    ``seen`` logs counted votes for deduplication. Each batch reads only its own time ranges from it.
    """

    inputs = ("brand_votes",)
    _KINDS = {
        "likes": "vote > 0",
        "neutrals": "vote = 0",
        "dislikes": "vote < 0",
        "blanks": "vote IS NULL",
    }

    @cached_property
    def seen(self) -> StoredTable:
        return StoredTable(self.folder / "seen", sort_by=["update_id"])

    @cached_property
    def hours(self) -> KeyedTable:
        day_expr = f"window_start div {DAY_MS}"
        return KeyedTable(
            self.folder / "hours", ["brand_id", "window_start"], bucket_by=day_expr
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.seen.has_batch(batch_id):
            return
        new_votes_df = filter_to_tenant_brands(
            batch, self.tables["brands"], self.settings.tenant
        ).distinct()
        if self.seen.exists():
            overlaps_batch = in_spans("update_id", time_spans(batch, "update_id"))
            new_votes_df = find_new_rows(
                new_votes_df, self.seen.read().filter(overlaps_batch)
            )
        new_votes_df = materialize(new_votes_df)

        if not self.hours.has_batch(batch_id):
            increments_df = new_votes_df.select(
                "brand_id",
                (floor_div(col("update_id"), HOUR_MS) * HOUR_MS).alias("window_start"),
                *(
                    expr(f"IF({condition}, 1, 0)").alias(kind)
                    for kind, condition in self._KINDS.items()
                ),
            )
            grouped_by_hour = self.hours.with_stored(increments_df).groupBy(
                *self.hours.keys
            )
            counts_df = grouped_by_hour.agg(
                *(F.sum(kind).alias(kind) for kind in self._KINDS)
            )
            self.hours.replace(counts_df, batch_id)
        self.seen.append(new_votes_df, batch_id)


class VoteSessionStream(StreamJob):
    """Sessionizes each profile's votes into ``sessions``. A late vote may merge existing sessions.

    Each session stores its set of brands so that sessions can be merged. A batch is pre-aggregated
    into time slots the length of the session gap, so a slot never contains two sessions. These
    partial sessions are merged only with stored sessions on the same days, unless the batch is
    large enough that a full table rewrite is cheaper.
    """

    inputs = ("brand_votes",)

    @cached_property
    def sessions(self) -> KeyedTable:
        return KeyedTable(self.folder / "sessions", ["profile_id", "first_update_id"])

    def read(self) -> DataFrame:
        """Return the sessions with ``brand_count`` in place of the set of brands."""
        return (
            self.sessions.read()
            .withColumn("brand_count", array_count("brands"))
            .drop("brands")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.sessions.has_batch(batch_id):
            return
        slot = floor_div(col("update_id"), SESSION_GAP_MS).alias("slot")
        partial_sessions_df = batch.groupBy("profile_id", slot).agg(
            F.min("update_id").alias("first_update_id"),
            F.max("update_id").alias("last_update_id"),
            count("*").alias("vote_rows"),
            count_if(col("vote") > 0).alias("likes"),
            collect_set("brand_id").alias("brands"),
        )
        partial_sessions_df = partial_sessions_df.drop("slot")
        if self.sessions.worth_rewriting(batch):
            self.sessions.overwrite(
                _merge_sessions(self.sessions.with_all_stored(partial_sessions_df)),
                batch_id,
            )
            return
        stored_df = _explode_session_days(self.sessions.read_near(batch))
        batch_days_df = batch.select(
            "profile_id", floor_div(col("update_id"), DAY_MS).alias("day")
        )
        affected_df = (
            keep_matching(stored_df, batch_days_df, ["profile_id", "day"])
            .drop("day")
            .distinct()
        )
        affected_df = materialize(affected_df)
        self.sessions.replace(
            _merge_sessions(partial_sessions_df.unionByName(affected_df)),
            batch_id,
            also_clear=affected_df,
        )


class VoteToScoreLagStream(StreamJob):
    """Records the lag between each vote and the profile's next score version in ``moments``.

    Events are bucketed into time slots of ``MAX_SCORE_LAG_MS``. A score version can only match votes
    in its own slot or the previous one, so it is assigned to both. Each profile's slots can then be
    processed independently, regardless of which stream is ahead.
    """

    inputs = ("brand_votes", "profile_scores")

    @cached_property
    def moments(self) -> KeyedTable:
        return KeyedTable(
            self.folder / "moments", ["profile_id", "slot"], bucket_by=_SLOT_HOUR_EXPR
        )

    def source(self) -> DataFrame:
        votes_df = self.arrivals("brand_votes").selectExpr(
            *VERSION_KEYS, "true AS is_vote"
        )
        return votes_df.union(
            self.arrivals("profile_scores").selectExpr(*VERSION_KEYS, "false")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.moments.has_batch(batch_id):
            return
        is_vote = col("is_vote")
        event_slot = floor_div(col("update_id"), MAX_SCORE_LAG_MS)
        slots = when(is_vote, array(event_slot)).otherwise(
            array(event_slot - 1, event_slot)
        )
        # Deduplicate only scores here: each version has many rows, while duplicate votes are rare.
        events_df = batch.filter(is_vote).union(
            materialize(batch.filter(~is_vote).distinct())
        )
        self.moments.merge(
            events_df.withColumn("slot", explode(slots)), _with_score_lags, batch_id
        )


def stream_current_votes(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Stream the vote log and return the latest vote per profile and brand."""
    votes_df = CurrentVotesStream.replayed(
        spark, data_dir, settings, out_dir
    ).votes.read()
    return votes_df.selectExpr(
        *VOTE_KEYS, "update_id", "try_divide(vote_sum, vote_count) AS vote", "row_count"
    )


def stream_brand_vote_windows(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Stream the vote log and return each brand's hourly counts by vote type."""
    return HourlyVotesStream.replayed(spark, data_dir, settings, out_dir).hours.read()


def stream_vote_sessions(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Stream the vote log and return each profile's voting sessions."""
    return VoteSessionStream.replayed(spark, data_dir, settings, out_dir).read()


def stream_vote_to_score_lag(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Stream votes and scores together and return daily vote-to-score lag statistics."""
    events_df = VoteToScoreLagStream.replayed(
        spark, data_dir, settings, out_dir
    ).moments.read()
    return (
        events_df.filter("is_vote")
        .groupBy(utc_day(col("update_id")).alias("day"))
        .agg(
            count("*").alias("moments"),
            count("lag").alias("answered"),
            avg("lag").alias("mean_lag_ms"),
            F.max("lag").alias("max_lag_ms"),
        )
    )


def _with_score_lags(filed: DataFrame) -> DataFrame:
    """Deduplicate events and set ``lag`` on votes with a matching score. Requires complete slots."""
    partition_cols = ["profile_id", "hour"]
    is_vote = col("is_vote")
    events_df = clustered(
        filed.withColumn("hour", expr(_SLOT_HOUR_EXPR)), partition_cols
    ).distinct()
    latest_first_window = Window.partitionBy(*partition_cols, "slot").orderBy(
        desc("update_id")
    )
    next_version = F.min(when(~is_vote, col("update_id"))).over(latest_first_window)
    elapsed_ms = next_version - col("update_id")
    lag = when(is_vote & (elapsed_ms <= MAX_SCORE_LAG_MS), elapsed_ms)
    return events_df.withColumn("lag", lag).drop("hour")


def _explode_session_days(sessions_df: DataFrame) -> DataFrame:
    """Explode each session into one row per ``day`` on which a vote could be merged into it."""
    first_day = floor_div(col("first_update_id") - SESSION_GAP_MS, DAY_MS)
    last_day = floor_div(col("last_update_id") + SESSION_GAP_MS, DAY_MS)
    return sessions_df.withColumn("day", explode(sequence(first_day, last_day)))


def _merge_sessions(partial_sessions_df: DataFrame) -> DataFrame:
    """Merge partial sessions that overlap or are within ``SESSION_GAP_MS`` of each other.

    A new session begins when a partial session starts more than the gap after all earlier ones end.
    However often a profile votes, at most one slot and one stored session begin in each half hour,
    so sorting a profile's partial sessions in a single task is cheap.
    """
    start = col("first_update_id")
    profile_window = Window.partitionBy("profile_id").orderBy(start)
    max_previous_end = F.max("last_update_id").over(
        profile_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_start = when(
        max_previous_end.isNull() | (start > max_previous_end + SESSION_GAP_MS), start
    )
    # After exploding brands, sum only each partial session's first row to avoid double counting.
    return (
        partial_sessions_df.withColumn("opening", session_start)
        .withColumn("session", F.max("opening").over(profile_window))
        .select("*", posexplode("brands").alias("no", "brand_id"))
        .groupBy("profile_id", col("session").alias("first_update_id"))
        .agg(
            F.max("last_update_id").alias("last_update_id"),
            expr("sum(vote_rows) FILTER (WHERE no = 0) AS vote_rows"),
            expr("sum(likes) FILTER (WHERE no = 0) AS likes"),
            collect_set("brand_id").alias("brands"),
        )
    )
