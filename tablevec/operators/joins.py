"""Broadcast size checks and skew-resistant joins."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    col,
    desc,
    explode,
    lit,
    map_keys,
    map_values,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

BROADCAST_LIMIT_SETTING = "spark.tablevec.broadcastLimitBytes"
_BROADCAST_LIMIT = 64 * 2**20


def fits_broadcast(df: DataFrame) -> bool:
    """Scan `df` and return whether its estimated size is within the session's broadcast limit."""
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(_BROADCAST_LIMIT))
    )
    row_bytes = sum(_bytes_of(col(field.name), field.dataType) for field in df.schema)
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= limit


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` fits the limit. For skewed keys, use `join_dimension`."""
    return broadcast(df) if fits_broadcast(df) else df


def collect_if_small(df: DataFrame) -> pa.Table | None:
    """Collect `df` as an Arrow table, or return None if it exceeds the broadcast limit."""
    return df.toArrow() if fits_broadcast(df) else None


def target_partition_count(spark: SparkSession) -> int:
    """Return the number of shuffle partitions needed to fully utilise the cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def salt(df: DataFrame, *columns: Column | str) -> Column:
    """Return a deterministic salt for a skewed key, in the range [0, target partition count)."""
    return pmod(xxhash64(*columns), lit(target_partition_count(df.sparkSession)))


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Ensure a narrow scan has at least one partition per core before expensive per-row work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def salted_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str,
    is_wide: bool = False,
) -> DataFrame:
    """Inner- or left-join `df`, whose keys may be skewed, to a `lookup` of any size.

    Rows are salted by the `spread_by` columns. Each lookup row is replicated only for the salts
    that occur with its key, so a hot key is spread across all tasks while a rare key needs one
    copy. AQE skew handling is unreliable here: it skips joins fed by an aggregate, and it sizes
    tasks by their input even though the lookup columns may be much wider.

    Set `is_wide` for a lookup with wide rows, such as vectors, to prevent broadcasting and
    partition coalescing. Spark would estimate its size from the source files and the compressed
    shuffle data, both of which greatly understate it.
    """

    def repartition_if_wide(input_df: DataFrame, *columns: str) -> DataFrame:
        if not is_wide:
            return input_df
        return input_df.repartition(
            target_partition_count(input_df.sparkSession), *columns
        ).hint("merge")

    salted = df.withColumn("_salt", salt(df, *spread_by))
    replicated = (
        salted.select(*keys, "_salt")
        .distinct()
        .join(repartition_if_wide(lookup, *keys), list(keys))
    )
    return salted.join(
        repartition_if_wide(replicated, *keys, "_salt"), [*keys, "_salt"], how
    ).drop("_salt")


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
    spread_by: str | None = None,
    is_small: bool | None = None,
) -> DataFrame:
    """Inner- or left-join facts to a dimension without sending a hot key to a single task.

    The dimension is broadcast if it fits the limit. Otherwise fact rows with hot keys are salted
    by the id column `spread_by` (all columns by default), and only the dimension rows for those
    keys are replicated. Pass `is_small` to reuse a previous `fits_broadcast` result.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if is_small is None:
        is_small = fits_broadcast(dimension)
    if is_small:
        return facts.join(broadcast(dimension), keys, how)
    salt_columns = [spread_by] if spread_by else facts.columns
    # Hot keys are detected by hash, and equal keys of different types hash differently.
    if facts.select(*keys).dtypes != dimension.select(*keys).dtypes:
        return salted_lookup_join(facts, dimension, keys, salt_columns, how)
    is_hot = _is_hot_key(facts, keys)
    max_salt = target_partition_count(facts.sparkSession) - 1
    salted = facts.withColumn(
        "_salt", when(is_hot, salt(facts, *salt_columns)).otherwise(0)
    )
    salts = sequence(lit(0), when(is_hot, max_salt).otherwise(0).cast("long"))
    replicated = dimension.withColumn("_salt", explode(salts)).hint("merge")
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def flatten_hierarchy(
    df: DataFrame, *levels: tuple[DataFrame, str | list[str]]
) -> DataFrame:
    """Return one row per path from `df` through `levels`, given as (children, parent key) pairs.

    A parent without children appears once, with null child columns. Orphans are dropped.
    """
    for children, parent_key in levels:
        df = df.join(children, parent_key, "left")
    return df


def _is_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Count rows per key and return a predicate that matches the most frequent keys.

    Any other key has few rows, or less than half the average number of rows per partition.
    """
    key_hash = xxhash64(*keys)
    num_partitions = target_partition_count(df.sparkSession)
    counts = (
        df.groupBy(key_hash.alias("key")).count().filter(col("count") > num_partitions)
    )
    hot_keys = counts.orderBy(desc("count"), "key").limit(2 * num_partitions)
    return key_hash.isin([row.key for row in hot_keys.collect()])


def _bytes_of(value: Column, dtype: DataType) -> Column:
    if isinstance(dtype, StructType):
        data_bytes = sum(
            _bytes_of(value[field.name], field.dataType) for field in dtype
        )
    elif isinstance(dtype, MapType):
        key_bytes = _bytes_of(map_keys(value), ArrayType(dtype.keyType))
        data_bytes = key_bytes + _bytes_of(
            map_values(value), ArrayType(dtype.valueType)
        )
    elif isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
        data_bytes = array_size(value).cast("long") * 8
    elif isinstance(dtype, ArrayType):
        zero = lit(0).cast("long")
        data_bytes = aggregate(
            value, zero, lambda acc, x: acc + _bytes_of(x, dtype.elementType)
        )
    elif isinstance(dtype, StringType | BinaryType):
        data_bytes = octet_length(value)
    else:
        return lit(8)
    return zeroifnull(data_bytes) + 8
