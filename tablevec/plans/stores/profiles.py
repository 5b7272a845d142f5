"""Store feature profiling: distributions, monthly history and outlier detection."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    arrays_zip,
    col,
    count,
    dayofmonth,
    explode,
    inline,
    last_day,
    lit,
    percentile_approx,
    trunc,
)

from tablevec.functions.distinct import count_distinct_in_bitmask
from tablevec.operators.scaling import squared_mahalanobis_distance
from tablevec.plans import features
from tablevec.sinks.keyed_table import KeyedTable
from tablevec.sources.warehouse import Source, open_warehouse
from tablevec.storage import materialize, resolve_output_folder

_FIGURES = (*features.SALES_FEATURES, "total_quantity")
_HISTORY_SCHEMA = (
    "store_id bigint, month_end date, total_sales decimal(28,2), total_transactions bigint, "
    "avg_transaction_value double, purchase_frequency bigint, total_quantity bigint"
)

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def open_feature_history(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the feature history table, which is partitioned by month end, e.g. '2024-02-29'."""
    return KeyedTable(
        spark, folder, _HISTORY_SCHEMA, ["store_id", "month_end"], "month_end"
    )


def backfill_store_feature_history(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    first_month: str = "2023-01",
    last_month: str = "2024-12",
    window_months: int = 3,
) -> DataFrame:
    """Backfill each store's sales features over a trailing window as of each month end.

    Transactions are pre-aggregated by month, so only monthly rows are exploded into their windows.
    Months do not overlap, so even the distinct count of purchase days is additive. Partitions
    outside the requested range are left unchanged.
    """
    warehouse = open_warehouse(spark, source)
    months = np.arange(
        np.datetime64(first_month, "M"), np.datetime64(last_month, "M") + 1
    )
    month_ends = [str(day) for day in (months + 1).astype("datetime64[D]") - 1]
    start_date = f"{months[0] - (window_months - 1)}-01"
    day = col("purchase_date")
    window_ends = [
        last_day(add_months("month", offset)) for offset in range(window_months)
    ]
    snapshots = (
        warehouse.table("store_transactions")
        .filter(day.between(start_date, month_ends[-1]))
        .groupBy("store_id", trunc(day, "month").alias("month"))
        .agg(
            *features.transaction_aggregates(),
            count_distinct_in_bitmask(dayofmonth(day)).alias("days"),
        )
        .join(warehouse.table("stores").select("store_id"), "store_id")
        .withColumn("month_end", explode(array(*window_ends)))
        .filter(col("month_end").between(month_ends[0], month_ends[-1]))
        .groupBy("store_id", "month_end")
        .agg(*features.rollup_aggregates(), F.sum("days").alias("purchase_frequency"))
        .withColumn("avg_transaction_value", features.mean_value())
    )
    history = open_feature_history(
        spark, resolve_output_folder(spark, output, "store-history")
    )
    history.replace(snapshots.hint("rebalance", "month_end"), month_ends)
    return history.read(month_ends)


def approx_store_feature_quantiles(
    spark: SparkSession,
    source: Source,
    percent_levels: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate quantiles of each store sales feature, for choosing thresholds and scaling.

    Returns one row per feature and percentile. Estimates are observed values, not interpolated.
    """
    warehouse = open_warehouse(spark, source)
    totals = features.aggregate_by_store_with_frequency(
        warehouse.table("store_transactions")
    )
    stores = features.store_rows(warehouse, totals)
    probabilities = [level / 100 for level in percent_levels]
    return (
        stores.select(*[col(name).cast("double") for name in _FIGURES])
        .unpivot([], list(_FIGURES), "feature", "value")
        .dropna()
        .groupBy("feature")
        .agg(
            count("*").alias("store_count"),
            percentile_approx("value", probabilities, _QUANTILE_ACCURACY).alias(
                "estimate"
            ),
        )
        .withColumn("percent_level", lit(list(percent_levels)))
        .select(
            "feature", "store_count", inline(arrays_zip("percent_level", "estimate"))
        )
        .select("feature", "percent_level", "store_count", "estimate")
    )


def logistics_outliers(
    spark: SparkSession, source: Source, threshold: float = 16.27
) -> DataFrame:
    """Flag outlier stores by transaction count, average transaction value and total quantity.

    The score is the squared Mahalanobis distance. For normally distributed features, 0.1% of
    stores would exceed the default threshold.
    """
    feature_cols = ["total_transactions", "avg_transaction_value", "total_quantity"]
    store_features = features.store_rows(open_warehouse(spark, source))
    stores = materialize(store_features.select("store_id", *feature_cols).dropna())
    scored = stores.withColumn(
        "outlier_score", squared_mahalanobis_distance(stores, feature_cols)
    )
    return scored.withColumn("is_outlier", col("outlier_score") > threshold)
