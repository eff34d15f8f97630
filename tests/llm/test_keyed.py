"""Test joins on skewed data, where one join key accounts for half of the rows."""

import pytest
from pyspark.sql import functions as F

from churnlight.llm import keyed
from tests.support import get_executed_plan, to_sorted_rows

NO_BROADCAST_NO_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def rows(spark, session_settings):
    session_settings(NO_BROADCAST_NO_AQE_CONF)
    return spark.range(8_000).selectExpr(
        "id", "if(id % 2 = 0, 0, nullif(id, 1)) AS key"
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, rows):
    lookup_df = spark.range(4_000).selectExpr("id AS key", "-id AS value")
    joined_df = keyed.salted_join(rows, lookup_df, "key", ["id"])
    assert to_sorted_rows(joined_df) == to_sorted_rows(
        rows.join(lookup_df, "key", "left")
    )
    partition_sizes = [
        n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 2_800


@pytest.mark.parametrize("limit, is_broadcast", [(3, True), (2, False)])
def test_keys_are_broadcast_only_up_to_the_limit(
    spark, rows, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(keyed, "BROADCAST_KEYS", limit)
    filtered_df = keyed.filter_by_keys(rows, F.col("key"), spark.range(3))
    assert ("Broadcast" in get_executed_plan(filtered_df), filtered_df.count()) == (
        is_broadcast,
        4_000,
    )
    assert (
        keyed.filter_by_keys(rows, F.col("key"), spark.range(3), keep=False).count()
        == 4_000
    )
    deduplicated_df = keyed.deduplicate_for_keys(
        rows, "key", spark.range(3).toDF("key")
    ).select("key")
    assert (
        "Broadcast" in get_executed_plan(deduplicated_df),
        to_sorted_rows(deduplicated_df),
    ) == (is_broadcast, [(0,)])
