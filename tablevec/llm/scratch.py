"""Temporary tables in the shared checkpoint folder, for jobs with large intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tablevec.storage import working_folder

Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that writes a DataFrame to a temporary Parquet table and reads it back.

    The tables are valid until the context exits. Like checkpoints, they survive executor loss.
    Unlike checkpoints, they are compressed, support column pruning and let Spark clean up the
    upstream shuffle files immediately.
    """
    with working_folder(spark, "tables") as folder:
        table_ids = count()

        def store(df: DataFrame) -> DataFrame:
            path = f"{folder}/{next(table_ids)}"
            previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
            try:
                df.write.option("parquet.enable.dictionary", False).parquet(
                    path, compression="zstd"
                )
            finally:
                spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
            return spark.read.schema(df.schema).parquet(path)

        yield store
