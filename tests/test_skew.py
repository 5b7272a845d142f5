"""Tests for the skew-handling operators and the physical plans of the jobs."""

import re

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, rank, row_number, spark_partition_id

from tablevec.operators.fold import FAN_IN, add_up, tree_aggregate
from tablevec.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    fits_broadcast,
    join_dimension,
    salted_lookup_join,
)
from tablevec.operators.ordered import OrderedGroups
from tablevec.operators.ranking import last_per_key, top_k
from tablevec.plans.features import located_salesreps, located_stores
from tablevec.plans.products.search import cosine_range_search, cosine_top_k
from tablevec.plans.refresh.jobs import JOBS, STORE_LOGISTICS
from tablevec.plans.stores.segments import assign_stores_to_segments
from tablevec.sources.warehouse import open_warehouse
from tests.support import get_physical_plan, collect_sorted_tuples, write_warehouse
from tests.warehouses import BASELINE_TABLES

# Disable broadcast joins and partition coalescing so small inputs shuffle like large ones.
LARGE_TABLE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_LIMIT_SETTING: "0",
}
FULL_PLAN_SETTINGS = {"spark.sql.maxMetadataStringLength": "5000"}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have key 0 and a sixth have a null key."""
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 3 = 0 THEN NULL ELSE id % 50 END AS key"
    )
    return spark.range(3000, numPartitions=4).selectExpr(
        "id", key_expr, "id * 7 % 11 AS value"
    )


def max_partition_fraction(df):
    partition_sizes = [
        count for _, count in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_join_matches_plain_join_and_reduces_skew(
    spark, configured, skewed, how
):
    lookup_df = spark.range(30).selectExpr("id AS key", "-id AS found")
    with configured(LARGE_TABLE_SETTINGS):
        joined_df = salted_lookup_join(skewed, lookup_df, ["key"], ["id"], how)
        assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
            skewed.join(lookup_df, "key", how)
        )
        assert (
            max_partition_fraction(joined_df)
            < 0.35
            < max_partition_fraction(skewed.join(lookup_df, "key", how))
        )


@pytest.mark.parametrize("limit", ["0", "1000000"])
def test_join_dimension_supports_composite_keys(spark, configured, skewed, limit):
    dim_df = spark.range(30).selectExpr(
        "id % 10 AS key", "id % 11 AS value", "-id AS found"
    )
    with configured({BROADCAST_LIMIT_SETTING: limit}):
        joined_df = join_dimension(skewed, dim_df, ["key", "value"], spread_by="id")
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed.join(dim_df, ["key", "value"])
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_dimension_join_replicates_only_hot_keys(spark, configured, how):
    key_expr = (
        "CASE WHEN id < 1500 THEN -1 WHEN id < 1800 THEN NULL ELSE id DIV 6 END AS key"
    )
    fact_df = spark.range(3000).selectExpr("id", key_expr)
    dim_df = spark.range(-1, 450).selectExpr("id AS key", "-id AS found")
    with configured(LARGE_TABLE_SETTINGS):
        joined_df = join_dimension(fact_df, dim_df, "key", how)
        assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
            fact_df.join(dim_df, "key", how)
        )
        assert max_partition_fraction(joined_df) < 0.35
        key_partitions = set(
            collect_sorted_tuples(
                joined_df.withColumn("task", spark_partition_id()), "key", "task"
            )
        )
    unskewed_keys = [key for key, _ in key_partitions if key not in (-1, None)]
    assert len(unskewed_keys) == len(set(unskewed_keys))


def test_dimension_is_broadcast_only_within_size_limit(spark, configured, skewed):
    dim_df = spark.range(30).selectExpr(
        "id AS key", "array(repeat('x', 1000)) AS notes"
    )
    with configured({**LARGE_TABLE_SETTINGS, BROADCAST_LIMIT_SETTING: "40000"}):
        assert "BroadcastHashJoin" in get_physical_plan(
            join_dimension(skewed, dim_df, "key")
        )
    with configured({**LARGE_TABLE_SETTINGS, BROADCAST_LIMIT_SETTING: "20000"}):
        assert not fits_broadcast(dim_df)
        joined_df = join_dimension(skewed, dim_df, "key")
        assert "Broadcast" not in get_physical_plan(joined_df)
        assert joined_df.count() == skewed.filter("key < 30").count()


@pytest.mark.parametrize(
    "value", ["struct(text)", "map(1, text)", "array(struct(1, text))"]
)
def test_nested_values_count_towards_the_broadcast_limit(spark, configured, value):
    df = (
        spark.range(30)
        .selectExpr("repeat('x', 1000) AS text")
        .selectExpr(f"{value} AS nested")
    )
    with configured({BROADCAST_LIMIT_SETTING: "20000"}):
        assert fits_broadcast(df.limit(10)) and not fits_broadcast(df)


@pytest.mark.parametrize("locate", [located_stores, located_salesreps])
def test_skewed_region_is_distributed_across_partitions(
    spark, configured, tmp_path, locate
):
    single_region_tables = {
        "stores": [(n, "Store", "Main", 10) for n in range(500)],
        "sales_personnel": [(n, "Rep", 10) for n in range(500)],
    }
    warehouse = open_warehouse(
        spark, write_warehouse(tmp_path, **BASELINE_TABLES | single_region_tables)
    )
    with configured({**LARGE_TABLE_SETTINGS, "spark.sql.shuffle.partitions": "32"}):
        joined_df = locate(warehouse)
        assert joined_df.count() == 500 and max_partition_fraction(joined_df) < 0.25


def test_ordered_groups_match_window_functions_without_skew(configured, skewed):
    order_by = [col("value"), desc("id")]
    value_col = col("value")
    window = Window.partitionBy("key").orderBy(*order_by)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.select(
        "*",
        row_number().over(window).alias("position"),
        F.sum(value_col).over(preceding_window).alias("sum"),
        F.min("id").over(preceding_window).alias("least"),
    )
    with configured(LARGE_TABLE_SETTINGS):
        groups = OrderedGroups.of(skewed, ["key"], order_by)
        actual = groups.with_position("position").with_earlier("sum", F.sum, value_col)
        actual = actual.with_earlier("least", F.min, col("id")).rows
        assert collect_sorted_tuples(actual) == collect_sorted_tuples(expected_df)
        assert max_partition_fraction(groups.rows) < 0.25
        expected_ranks_df = skewed.withColumn(
            "rank", rank().over(Window.partitionBy("key").orderBy(value_col))
        )
        assert collect_sorted_tuples(
            groups.with_rank("rank", value_col).rows
        ) == collect_sorted_tuples(expected_ranks_df)


def test_last_per_key_uses_partial_aggregation_and_sorts_nulls_last(spark):
    rows = [(1, 5, "a"), (1, None, None), (2, 1, "c"), (2, 2, "d"), (None, 1, "e")]
    df = spark.createDataFrame(rows, "key int, at int, value string")
    latest_df = last_per_key(df, ["key"], ["at"], count_as="rows")
    assert "partial_max_by" in get_physical_plan(latest_df)
    assert collect_sorted_tuples(latest_df) == [
        (1, None, None, 2),
        (2, 2, "d", 2),
        (None, 1, "e", 1),
    ]


def test_salted_top_k_matches_unsalted(skewed):
    order_by = [desc("value"), asc("id")]
    k = col("key") % 3 + 1
    salted_df = top_k(skewed, ["key"], order_by, k, spread_by="id")
    assert collect_sorted_tuples(salted_df) == collect_sorted_tuples(
        top_k(skewed, ["key"], order_by, k)
    )


def test_tree_aggregate_merges_partitions_across_multiple_levels(spark):
    def summarise_batch(batch):
        return batch.num_rows, np.bincount(batch["id"].to_numpy() % 2, minlength=2)

    count, parity_counts = tree_aggregate(
        spark.range(1001, numPartitions=2 * FAN_IN + 1), summarise_batch, add_up
    )
    assert (count, parity_counts.tolist()) == (1001, [501, 500])
    assert tree_aggregate(spark.range(0), summarise_batch, add_up) is None


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.namespace)
def test_vector_jobs_avoid_python_udfs_and_forced_broadcasts(
    spark, configured, sample, job
):
    with configured(LARGE_TABLE_SETTINGS):
        plan = get_physical_plan(job.check(job.fetch(open_warehouse(spark, sample))))
    assert not re.search(
        "Python|Arrow|Broadcast|Cartesian|Window|SinglePartition", plan
    )


def test_logistics_job_prunes_columns_and_aggregates_before_join(
    spark, configured, sample
):
    with configured(FULL_PLAN_SETTINGS):
        plan = get_physical_plan(
            STORE_LOGISTICS.check(STORE_LOGISTICS.fetch(open_warehouse(spark, sample)))
        )
    expected_columns = "transaction_id:bigint,store_id:bigint,total_value:decimal(18,2),quantity:bigint"
    assert f"ReadSchema: struct<{expected_columns}>" in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.index("Join") < plan.index("HashAggregate")


def test_filters_are_pushed_down_and_rules_use_equi_joins(spark, configured, sample):
    with configured(FULL_PLAN_SETTINGS):
        assignment_plan = get_physical_plan(assign_stores_to_segments(spark, sample))
        search_plan = get_physical_plan(cosine_top_k(spark, sample))
    assert "GreaterThanOrEqual(purchase_date,2024-01-01)" in assignment_plan
    assert "NestedLoop" not in assignment_plan
    assert "EqualTo(namespace_name,product_descriptions_2024)" in search_plan


def test_range_search_with_few_queries_avoids_shuffle(spark, sample):
    assert "Exchange" not in get_physical_plan(cosine_range_search(spark, sample))


def test_embeddings_are_validated_without_casting(spark, sample):
    assert "cast(embedding" not in get_physical_plan(cosine_range_search(spark, sample))
