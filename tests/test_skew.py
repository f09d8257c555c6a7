"""Check that splitting hot keys redistributes work without changing results."""

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tests.comparing import get_physical_plan, collect_row_counts
from tollbook.operators.running import RunningAggregate, with_running_aggregates
from tollbook.operators.skew import HotKeySplits, fits_broadcast, skew_join, measured
from tollbook.session import session_options
from tollbook.sources.scratch import materialize

NUM_ROWS = 12_000


@pytest.fixture
def facts(spark) -> DataFrame:
    """Build skewed rows: a third share a key, a sixth have a null key and most share a `moment`."""
    id = F.col("id")
    return spark.range(NUM_ROWS, numPartitions=16).select(
        id,
        F.when(id % 3 == 0, -1).when(id % 6 != 1, id % 500).alias("key"),
        F.when(id % 7 != 0, id % 4).alias("part"),
        F.when(id % 5 == 0, id % 97).when(id % 101 != 0, 50).alias("moment"),
        F.when(id % 11 != 0, F.hash(id) % 100).cast("bigint").alias("value"),
    )


def largest_group_fraction(df: DataFrame, *group_cols) -> float:
    return df.groupBy(*group_cols).count().agg(F.max("count")).first()[0] / NUM_ROWS


@pytest.mark.parametrize("by", [["key"], []])
def test_running_aggregates_match_plain_window(facts, as_if_large, by):
    order_cols = ["moment", "id"]
    value = F.col("value")
    aggregates = {
        "total": RunningAggregate(F.sum, value),
        "earlier": RunningAggregate(F.sum, value, before=True),
        "part_total": RunningAggregate(F.sum, value, per=("part",), before=True),
        "least": RunningAggregate(F.min, F.struct(value, "id"), per=("part",)),
        "greatest": RunningAggregate(F.max, value * F.col("id")),
    }
    expected_df = facts.withColumns(
        {
            name: aggregate.combine(aggregate.value).over(
                Window.partitionBy(*by, *aggregate.per)
                .orderBy(*order_cols)
                .rowsBetween(Window.unboundedPreceding, -aggregate.before)
            )
            for name, aggregate in aggregates.items()
        }
    )
    assert collect_row_counts(
        with_running_aggregates(facts, by, order_cols, aggregates)
    ) == collect_row_counts(expected_df)
    biased_df = facts.filter(F.col("id") < 600).withColumn("id", F.col("id") * 40)
    assert collect_row_counts(
        with_running_aggregates(facts, by, order_cols, aggregates, like=biased_df)
    ) == collect_row_counts(expected_df)


@pytest.mark.parametrize("by", [["key"], []])
def test_split_sizes_are_bounded(facts, as_if_large, by):
    split_df = HotKeySplits(facts, by, ["moment", "id"]).number(facts, "piece")
    assert largest_group_fraction(split_df, *by, "piece") < 0.1


def test_unskewed_keys_are_not_split(facts, as_if_large):
    assert not HotKeySplits(facts.filter(F.col("key") >= 0), ["key"], ["id"])


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, facts, as_if_large, how):
    lookup_df = spark.range(-2, 600).select(
        F.floor(F.col("id") / 2).alias("key"), F.hex("id")
    )
    assert collect_row_counts(
        skew_join(facts, lookup_df, ["key"], how)
    ) == collect_row_counts(facts.join(lookup_df, "key", how))


def test_salted_join_distributes_hot_key(spark, facts, as_if_large):
    joined_df = skew_join(
        facts, facts.groupBy("key").agg(F.count("*").alias("n")), ["key"]
    )
    assert "Broadcast" not in get_physical_plan(joined_df)
    with session_options(spark, {"spark.sql.adaptive.enabled": "false"}):
        with_partition_id = joined_df.withColumn("task", F.spark_partition_id())
        assert largest_group_fraction(with_partition_id, "task", "key") < 0.2


def test_salted_join_distributes_hot_key_from_single_partition(
    spark, facts, as_if_large
):
    coalesced_df = facts.coalesce(1).withColumnRenamed("id", "odd.`name")
    joined_df = skew_join(
        coalesced_df, facts.groupBy("key").agg(F.count("*").alias("n")), ["key"]
    )
    with session_options(spark, {"spark.sql.adaptive.enabled": "false"}):
        with_partition_id = joined_df.withColumn("task", F.spark_partition_id())
        assert largest_group_fraction(with_partition_id, "task", "key") < 0.2


def test_small_table_is_broadcast_after_measuring_size(spark, facts):
    overestimated_df = (
        facts.join(facts.select("id"), "id").filter("id < 3").select("id", "value")
    )
    assert not fits_broadcast(overestimated_df)
    joined_df = skew_join(spark.range(9), measured(overestimated_df), ["id"])
    assert "BroadcastHashJoin" in get_physical_plan(joined_df)


def test_salted_join_avoids_salt_column_name_collisions(spark, facts, as_if_large):
    conflicting_df = facts.withColumn("_SALT", F.lit("mine"))
    lookup_df = spark.range(-1, 9).select(
        F.col("id").alias("key"), F.lit("too").alias("_salt_")
    )
    assert collect_row_counts(
        skew_join(conflicting_df, lookup_df, ["key"])
    ) == collect_row_counts(conflicting_df.join(lookup_df, "key", "left"))


def test_small_file_with_many_rows_is_not_broadcast(spark):
    lookup_df = materialize(spark.range(600_000), "ids")
    assert not fits_broadcast(lookup_df) and fits_broadcast(
        lookup_df.filter("id < 1000")
    )
    joined_df = skew_join(spark.range(-5, 5), lookup_df, ["id"], "semi")
    assert "Broadcast" not in get_physical_plan(joined_df) and joined_df.count() == 5
