"""Joins stay correct and avoid skew when a hot key has a third of the rows, all identical."""

import pytest
from pyspark.sql.functions import spark_partition_id

from scoreloom.operators.joins import join_lookup
from scoreloom.runtime import session_setting

ROWS, INPUT_TASKS = 60_000, 20


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session that simulates large-table joins: no auto-broadcast, 200 shuffle partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 200)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def test_hot_key_stays_distributed_across_input_partitions(cluster):
    def get_max_partition_size(joined_df) -> int:
        result_pdf = joined_df.select(
            spark_partition_id().alias("task"), "key", "double"
        ).toPandas()
        assert len(result_pdf) == ROWS and result_pdf.double.count() == ROWS - ROWS // 3
        assert (
            result_pdf.double.dropna() == 2 * result_pdf.key[result_pdf.double.notna()]
        ).all()
        return result_pdf.task.value_counts().max()

    skewed_df = cluster.range(0, ROWS, 1, INPUT_TASKS).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = cluster.range(0, ROWS, 2).selectExpr("id AS key", "2 * id AS double")
    balanced_df = join_lookup(skewed_df, lookup_df, ["key"], "left")
    baseline_df = skewed_df.join(lookup_df, "key", "left")
    with session_setting(
        cluster, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        assert get_max_partition_size(balanced_df) <= ROWS / 3 / INPUT_TASKS
        assert get_max_partition_size(baseline_df) >= ROWS / 3
