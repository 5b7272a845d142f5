"""Read source tables from Parquet or the Spark catalog, enforcing their declared schemas."""

from __future__ import annotations

import os
import re
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tablevec.session import use_small_batches
from tablevec.sources.schemas import SCHEMAS

# Fail on corrupt or missing files, regardless of the session config.
STRICT_READ_OPTIONS = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}


class Warehouse(ABC):
    """Reads source tables by name. A missing table or column raises instead of reading as empty."""

    def __init__(self, spark: SparkSession):
        use_small_batches(spark)
        self.spark = spark
        self._opened: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Return a table with its declared schema applied, or unchanged if it has none."""
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Return a streaming DataFrame of the table's existing and newly arriving rows."""
        raise NotImplementedError(f"{type(self).__name__} cannot be read as a stream")

    @abstractmethod
    def _open(self, name: str) -> DataFrame: ...


class ParquetWarehouse(Warehouse):
    """Reads each table from `<folder>/<table>.parquet`, which may be a file or a directory."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark)
        self.folder = folder

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        reader = self.spark.readStream.schema(self.table(name).schema)
        # A file stream requires a directory or a glob. This glob matches a file or a directory.
        escaped_folder = re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", self.folder)
        return reader.options(
            maxFilesPerTrigger=files_per_batch, **STRICT_READ_OPTIONS
        ).parquet(f"{escaped_folder}/{{{name}.parquet}}")

    def _open(self, name: str) -> DataFrame:
        path = f"{self.folder}/{name}.parquet"
        reader = self.spark.read.options(**STRICT_READ_OPTIONS)
        if name in SCHEMAS:
            # Validate first: with an explicit schema, Spark reads missing columns as all null.
            _require_columns(name, declared_schema(name), reader.parquet(path).columns)
            reader = reader.schema(SCHEMAS[name])
        return reader.parquet(path)


class CatalogWarehouse(Warehouse):
    """Reads tables from the Spark catalog. `names` optionally maps them to qualified names."""

    def __init__(self, spark: SparkSession, names: Mapping[str, str] | None = None):
        super().__init__(spark)
        self.names = dict(names or {})

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        return apply_declared_schema(name, reader.table(self.names.get(name, name)))

    def _open(self, name: str) -> DataFrame:
        return apply_declared_schema(name, self.spark.table(self.names.get(name, name)))


Source = str | os.PathLike | Warehouse


def open_warehouse(spark: SparkSession, source: Source) -> Warehouse:
    """Return `source` if it is a `Warehouse`, otherwise open the path as a `ParquetWarehouse`."""
    return (
        source
        if isinstance(source, Warehouse)
        else ParquetWarehouse(spark, os.fspath(source))
    )


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a source table by name."""
    return open_warehouse(spark, source).table(name)


def declared_schema(name: str) -> StructType:
    """Return the declared schema of a source table."""
    if name not in SCHEMAS:
        raise ValueError(f"unknown table {name!r}; the tables are {', '.join(SCHEMAS)}")
    return StructType.fromDDL(SCHEMAS[name])


def apply_declared_schema(name: str, df: DataFrame) -> DataFrame:
    """Conform `df` to the table's declared schema, or return it unchanged if there is none."""
    return conform_to_schema(name, df, declared_schema(name)) if name in SCHEMAS else df


def conform_to_schema(name: str, df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns in `schema`, using its data types and column name casing."""
    _require_columns(name, schema, df.columns)
    return df.select(*[col(f.name).cast(f.dataType).alias(f.name) for f in schema])


def _require_columns(
    name: str, schema: StructType, actual_columns: Sequence[str]
) -> None:
    present = {column.lower() for column in actual_columns}
    missing = [column for column in schema.names if column.lower() not in present]
    if missing:
        raise ValueError(f"{name} lacks the columns {', '.join(missing)}")
