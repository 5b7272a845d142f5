"""Rule-based segmentation of stores by their yearly sales.

Manually defined rules set bounds on five yearly measures: `vac` is total sales, `fc` is the number
of purchase days, `vmc` is the mean transaction value, and `ac` and `ruc` are the days from the
first and last purchase, respectively, to 31 December. Bounds are inclusive, a null bound means
unbounded, and a null measure fails any non-null bound. If a store matches several rules, the one
with the lowest id takes precedence.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    datediff,
    dayofyear,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    make_date,
    min_by,
    sequence,
    when,
    zeroifnull,
)

from tablevec.functions.distinct import count_distinct_bounded
from tablevec.operators.joins import fits_broadcast, salt
from tablevec.operators.ordered import OrderedGroups
from tablevec.plans import features
from tablevec.sources.schemas import THRESHOLDS
from tablevec.sources.warehouse import Source, Warehouse, open_warehouse
from tablevec.storage import materialize

MEASURES = ("vac", "fc", "ac", "vmc", "ruc")

_MOST_DAYS = 366


def compute_yearly_measures(transactions: DataFrame, years: Sequence[int]) -> DataFrame:
    """Compute the five measures for each store id and `year` with purchases."""
    day = col("purchase_date")
    # Date range predicates are pushed down to the scan, whereas a filter on year() is not.
    year_filters = [day.between(date(year, 1, 1), date(year, 12, 31)) for year in years]
    year_end = make_date("year", lit(12), lit(31))
    return (
        transactions.filter(reduce(or_, year_filters))
        .groupBy("store_id", F.year(day).alias("year"))
        .agg(
            *features.transaction_aggregates(),
            count_distinct_bounded(dayofyear(day), _MOST_DAYS).alias("fc"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
        )
        .select(
            "store_id",
            "year",
            col("total_sales").alias("vac"),
            "fc",
            datediff(year_end, "first_day").alias("ac"),
            features.mean_value().alias("vmc"),
            datediff(year_end, "last_day").alias("ruc"),
            "valued_rows",
        )
    )


def compute_segment_assignments(
    warehouse: Warehouse, years: Sequence[int]
) -> DataFrame:
    """Return the measures, match count and assigned rule for each known store and year.

    A store has 1 to 366 purchase days, so each rule is exploded into one row per count it allows.
    This turns the range join into an equi-join that compares a store only with candidate rules.
    """
    min_days = greatest(ceil("fc_min"), lit(1)).cast("long")
    max_days = least(floor("fc_max"), lit(_MOST_DAYS)).cast("long")
    rules = materialize(
        features.flatten_segment_hierarchy(warehouse)
        .filter(isnotnull("criteria_id") & (min_days <= max_days))
        .select(*features.HIERARCHY_ORDER, *THRESHOLDS)
        .withColumn("days", explode(sequence(min_days, max_days)))
    )

    def satisfies_bound(bound_col: str) -> Column:
        measure, side = bound_col.split("_")
        value, limit = col(measure), col(bound_col)
        if measure == "vmc":
            # Compare decimal totals: a floating-point mean can fail a bound it exactly equals.
            value = col("vac")
            limit = limit * col("valued_rows")
        return limit.isNull() | (value >= limit if side == "min" else value <= limit)

    join_condition = reduce(
        and_, map(satisfies_bound, THRESHOLDS), col("fc") == col("days")
    )
    stores = compute_yearly_measures(warehouse.table("store_transactions"), years)
    stores = stores.join(warehouse.table("stores").select("store_id"), "store_id")
    if fits_broadcast(rules):
        rules = broadcast(rules)
    else:
        # The join key has at most 366 values, so salt the stores to avoid skew and replicate the
        # rules for each salt that occurs.
        stores = materialize(stores.withColumn("salt", salt(stores, "store_id")))
        rules = rules.join(
            stores.select("fc", "salt").distinct().toDF("days", "copy"), "days"
        )
        join_condition &= col("salt") == col("copy")
    return (
        stores.join(rules, join_condition, "left")
        .groupBy("store_id", "year", *MEASURES)
        .agg(
            count("criteria_id").cast("int").alias("match_count"),
            F.min("criteria_id").alias("criteria_id"),
            min_by("subsegment_id", "criteria_id").alias("subsegment_id"),
            min_by("segment_id", "criteria_id").alias("segment_id"),
        )
    )


def segment_criteria_rows(spark: SparkSession, source: Source) -> DataFrame:
    """List the full segment hierarchy with its raw bounds, for reviewing the rules.

    Returns one row per rule, plus one for each parent without rules, numbered in hierarchy
    order.
    """
    hierarchy = features.flatten_segment_hierarchy(open_warehouse(spark, source))
    sort_order = [asc_nulls_last(name) for name in features.HIERARCHY_ORDER]
    numbered = OrderedGroups.of(hierarchy, [], sort_order).with_position("row_no").rows
    return numbered.select("row_no", *hierarchy.columns)


def assign_stores_to_segments(
    spark: SparkSession, source: Source, year: int = 2024
) -> DataFrame:
    """Assign a segment to every store with purchases in `year`.

    Returns one row per store: its five measures, the number of matching rules, and the assigned
    rule with its subsegment and segment, which are null if no rule matches.
    """
    return compute_segment_assignments(open_warehouse(spark, source), [year]).drop(
        "year"
    )


def segment_sales_rollup(
    spark: SparkSession, source: Source, year: int = 2024
) -> DataFrame:
    """Report store count, sales and mean purchase days by subsegment, by segment and overall.

    `level_name` identifies the aggregation level. Unmatched stores are grouped under null ids.
    """
    subsegment_totals = materialize(
        compute_segment_assignments(open_warehouse(spark, source), [year])
        .groupBy("segment_id", "subsegment_id")
        .agg(
            count("*").alias("stores"),
            F.sum("vac").alias("vac"),
            F.sum("fc").alias("fc"),
        )
    )

    def aggregate_level(level_name: str, *group_cols: str) -> DataFrame:
        # Unlike a rollup, a plain aggregate returns the grand total row even for empty input.
        totals = subsegment_totals.groupBy(*group_cols).agg(
            zeroifnull(F.sum("stores")).alias("store_count"),
            F.sum("vac").alias("total_sales"),
            (F.sum("fc") / F.sum("stores")).alias("mean_frequency"),
        )
        return totals.select(lit(level_name).alias("level_name"), "*")

    return (
        aggregate_level("subsegment", "segment_id", "subsegment_id")
        .unionByName(aggregate_level("segment", "segment_id"), allowMissingColumns=True)
        .unionByName(aggregate_level("all"), allowMissingColumns=True)
    )


def segment_migration(
    spark: SparkSession, source: Source, year: int = 2024
) -> DataFrame:
    """Report store count and sales change for each segment transition from `year - 1` to `year`.

    A state is a segment id, 'unassigned', or 'inactive' for a year without purchases.
    """
    state = coalesce(col("segment_id").cast("string"), lit("unassigned"))
    is_target_year = col("year") == year

    def state_for_year(year_filter: Column) -> Column:
        return coalesce(F.max(when(year_filter, state)), lit("inactive"))

    return (
        compute_segment_assignments(open_warehouse(spark, source), [year - 1, year])
        .groupBy("store_id")
        .agg(
            state_for_year(~is_target_year).alias("from_state"),
            state_for_year(is_target_year).alias("to_state"),
            F.sum(when(is_target_year, col("vac")).otherwise(-col("vac"))).alias(
                "change"
            ),
        )
        .groupBy("from_state", "to_state")
        .agg(
            count("*").alias("store_count"),
            zeroifnull(F.sum("change")).alias("sales_change"),
        )
    )
