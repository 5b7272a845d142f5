"""Skew-resistant selection of the last row or the top k rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, max_by, row_number, struct

from tablevec.operators.joins import salt


def nulls_last_sort_key(order_by: Sequence[str]) -> Column:
    """Build a composite sort key from the given columns, each ascending with nulls last."""
    return struct(
        *[part for name in order_by for part in (col(name).isNull(), col(name))]
    )


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return each key's last row by `order_by` (nulls last), with its row count if `count_as` is set.

    Map-side partial aggregation means that each task shuffles only one row per key.
    """
    sort_key = nulls_last_sort_key(order_by)
    values = [
        max_by(name, sort_key).alias(name) for name in df.columns if name not in keys
    ]
    counts = [count("*").alias(count_as)] if count_as else []
    return df.groupBy(*keys).agg(*values, *counts)


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    k: int | Column,
    spread_by: str | None = None,
) -> DataFrame:
    """Return the first `k` rows per key by `order_by`, with a 1-based `hit_rank`.

    For skewed keys, set `spread_by` to a column that distinguishes rows within a key. Rows are then
    ranked per salt first, and only the top `k` for each salt enter the final ranking.
    """

    def rank_and_filter(input_df: DataFrame, *salts: Column) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*keys, *salts).orderBy(*order_by))
        return input_df.withColumn("hit_rank", rank).filter(col("hit_rank") <= k)

    return rank_and_filter(
        rank_and_filter(df, salt(df, spread_by)) if spread_by else df
    )
