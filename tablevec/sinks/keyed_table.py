"""Keyed upserts and deletes on plain Parquet, using staged writes and an atomic manifest commit.

Rows are written to a new folder, then a manifest (the commit marker) lists the table's folders.
Interrupted writes are never visible, and a DataFrame read before a commit stays valid. A table
supports one writer at a time. Files are never deleted; see `KeyedTable.folders_in_use`.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    isnotnull,
    lit,
    md5,
    sha2,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from tablevec.operators.joins import fits_broadcast
from tablevec.session import unsorted_writes
from tablevec.sources.warehouse import STRICT_READ_OPTIONS
from tablevec.storage import Journal, list_partition_values

# Optional columns of a change. A row with a `reason` is quarantined instead of applied.
# `source_rows` is the number of input rows that the row represents.
_CHANGE_COLUMNS = (
    "is_deleted boolean, source_rows bigint, stage string, reason string, detail string"
)
_DEFAULTS = {"is_deleted": "false", "source_rows": "1"}

# The `reason` for a valid row that was superseded by a newer one. The table does not retain it.
SUPERSEDED = "superseded"

_PLAIN_NAME = "[a-z0-9][a-z0-9_-]{0,63}"
_WHOLE_TABLE = "all"
_ASIDE = "_aside"
_LOST = "_superseded"
_DELETED = "_deleted_"

# A partition is compacted once its number of appends exceeds this limit.
MAX_APPENDS = 16

Marks = Mapping[str, int | float | str]

# How a change is merged into the table. 'rewrite' is copy-on-write: it copies unchanged rows so
# reads stay plain scans. 'append' is merge-on-read, for small, frequent upserts: reads filter out
# replaced rows until the next rewrite or compaction. 'insert' is for rows known to be new.
WriteMode = Literal["rewrite", "append", "insert"]


def partition_folder_name(value: Column) -> Column:
    """Convert an arbitrary partition value to a folder name that is safe on any file system."""
    text = coalesce(value.cast("string"), lit(""))
    hashed = concat(lit("_"), sha2(text, 256))
    return when(text.rlike(rf"\A{_PLAIN_NAME}\z"), text).otherwise(hashed)


def with_hash_join_hint(keys: DataFrame) -> DataFrame:
    """Hint that `keys` is the build side of a hash join, so the wide side streams without a sort."""
    return keys.hint("broadcast" if fits_broadcast(keys) else "shuffle_hash")


def _hash_partition_value(value: str) -> str:
    if re.fullmatch(_PLAIN_NAME, value):
        return value
    return "_" + hashlib.sha256(value.encode()).hexdigest()


@dataclass(frozen=True)
class Change:
    """Rows staged for a table. They become visible once committed."""

    table: KeyedTable
    folder: str
    parts: Sequence[str]
    # Metrics for this change, recorded in the table's `history`.
    summary: Mapping[str, int] | None = None

    @property
    def partitions(self) -> list[str]:
        """The partitions that receive upserts."""
        return [p for p in self.parts if not p.startswith((_ASIDE, _LOST, _DELETED))]

    @property
    def has_aside(self) -> bool:
        """Whether any row was rejected."""
        return _ASIDE in self.parts

    def rows(self) -> DataFrame:
        """Read back the staged upserts."""
        return self.table._scan(self._paths(self.partitions))

    def set_aside(self) -> DataFrame:
        """Read back the rejected and superseded rows."""
        return self.table._scan(self._paths([_ASIDE, _LOST]))

    def _paths(self, parts: Collection[str]) -> list[str]:
        return [f"{self.folder}/part={part}" for part in parts if part in self.parts]


class KeyedTable:
    """A table with one row per `key`. The key must determine the `partition_by` column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.partition_by = partition_by
        self.columns = StructType.fromDDL(schema).names
        self._schema = StructType.fromDDL(f"{schema}, {_CHANGE_COLUMNS}")
        self._journal = Journal(spark, f"{path}/journal")

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return the current rows. If `partitions` is given, no others are listed or scanned."""
        manifest = self._marker()
        return self._rows(manifest, _select_partitions(manifest, partitions)).select(
            *self.columns
        )

    def apply(
        self,
        changes: DataFrame,
        marks: Marks | None = None,
        mode: WriteMode = "rewrite",
    ) -> Change:
        """Upsert, delete and quarantine rows atomically. Each key may change only once per call."""
        return self.commit(self.stage(changes), marks, mode)

    def delete(self, keys: DataFrame) -> Change:
        """Delete the rows with the given keys."""
        return self.apply(keys.withColumn("is_deleted", lit(True)))

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        marks: Marks | None = None,
    ) -> Change:
        """Overwrite the given partitions, or the whole table, with `rows`."""
        manifest = self._marker()
        change = self.stage(rows)
        _replace_partitions(
            manifest,
            {*_select_partitions(manifest, partitions), *change.partitions},
            [change],
        )
        manifest["aside"] += self._new_rejects(manifest, change)
        self._publish(manifest, marks, None)
        return change

    def compact(self, partitions: Collection[str] | None = None) -> None:
        """Rewrite each partition into a single folder so that reading it needs no join."""
        manifest = self._marker()
        fragmented = [
            p
            for p in _select_partitions(manifest, partitions)
            if len(_partition_folders(manifest, p)) > 1
        ]
        self._compact(manifest, fragmented)
        self._publish(manifest, None, None)

    def stage(self, changes: DataFrame) -> Change:
        """Write a change without making it visible to readers. Missing table columns are null."""
        part = (
            partition_folder_name(col(self.partition_by))
            if self.partition_by
            else lit(_WHOLE_TABLE)
        )
        folder = uuid.uuid4().hex
        staging_path = f"{self.path}/data/{folder}"
        part = (
            when(col("reason") == SUPERSEDED, _LOST)
            .when(isnotnull("reason"), _ASIDE)
            .when(col("is_deleted"), concat(lit(_DELETED), part))
            .otherwise(part)
        )
        rows = self._conformed(changes).withColumn("part", part)
        with unsorted_writes(rows.sparkSession):
            rows.write.partitionBy("part").parquet(staging_path)
        return Change(
            self, folder, list_partition_values(self.spark, staging_path, "part")
        )

    def commit(
        self, change: Change, marks: Marks | None = None, mode: WriteMode = "rewrite"
    ) -> Change:
        """Make a staged change visible, recording the progress `marks` in the same atomic commit.

        Partitions with deletes are always rewritten. A no-op change, such as one containing only
        already recorded rejects, does not create a new version.
        """
        manifest = self._marker()
        delete_parts = [part for part in change.parts if part.startswith(_DELETED)]
        to_rewrite = {part.removeprefix(_DELETED) for part in delete_parts}
        to_rewrite.update(change.partitions if mode == "rewrite" else [])
        if to_rewrite := to_rewrite & manifest["base"].keys():
            changed_keys = self._scan(
                change._paths([*to_rewrite, *delete_parts])
            ).select(self._key("changed"))
            is_changed = struct(*self.key) == col("changed")
            existing = self._rows(manifest, to_rewrite)
            unchanged = existing.join(
                with_hash_join_hint(changed_keys), is_changed, "left_anti"
            )
            _replace_partitions(manifest, to_rewrite, [self.stage(unchanged), change])
        for partition in set(change.partitions) - to_rewrite:
            section = (
                "appended"
                if mode == "append" and partition in manifest["base"]
                else "base"
            )
            manifest[section].setdefault(partition, []).extend(
                change._paths([partition])
            )
        self._compact(
            manifest,
            [p for p, f in manifest["appended"].items() if len(f) > MAX_APPENDS],
        )
        is_insert = mode == "insert"
        manifest["aside"] += (
            change._paths([_ASIDE])
            if is_insert
            else self._new_rejects(manifest, change)
        )
        self._publish(manifest, marks, change.summary)
        return change

    def version(self) -> int:
        """Return the number of commits so far."""
        return self._journal.version()

    def history(self, limit: int = 100) -> dict[int, dict[str, int]]:
        """Return the summaries recorded by the last `limit` commits, keyed by version."""
        entries = {
            n: self._journal.read(n) for n in range(1, self.version() + 1)[-limit:]
        }
        return {n: entry["summary"] for n, entry in entries.items() if entry["summary"]}

    def marks(self) -> dict[str, int | float | str]:
        """Return the latest value of every progress mark."""
        return self._marker()["marks"]

    def has_reached(self, marks: Marks) -> bool:
        """Return whether every given mark has been committed with the same or a later value."""
        committed = self.marks()
        return all(
            name in committed and committed[name] >= value
            for name, value in marks.items()
        )

    def set_aside(self) -> DataFrame:
        """Return the rejected rows from all commits, with their stage and reason."""
        return self._scan(self._marker()["aside"]).drop("is_deleted")

    def folders_in_use(self) -> list[str]:
        """Return the data folders still referenced. A retention policy may expire the others."""
        manifest = self._marker()
        referenced = [
            folder
            for partition in manifest["base"]
            for folder in _partition_folders(manifest, partition)
        ]
        return [
            f"{self.path}/data/{folder}" for folder in [*referenced, *manifest["aside"]]
        ]

    def _conformed(self, changes: DataFrame) -> DataFrame:
        column_exprs = {**_DEFAULTS, **{name: f"`{name}`" for name in changes.columns}}
        return changes.selectExpr(
            *[
                f"CAST({column_exprs.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS `{f.name}`"
                for f in self._schema
            ]
        )

    def _marker(self) -> dict:
        if version := self.version():
            return self._journal.read(version)
        return {"version": 0, "base": {}, "appended": {}, "aside": [], "marks": {}}

    def _publish(
        self, manifest: dict, marks: Marks | None, summary: Mapping | None
    ) -> None:
        manifest["marks"].update(marks or {})
        if manifest != self._marker():
            version = manifest["version"] + 1
            self._journal.append(
                manifest | {"version": version, "summary": summary}, version
            )

    def _compact(self, manifest: dict, partitions: Sequence[str]) -> None:
        if partitions:
            _replace_partitions(
                manifest, partitions, [self.stage(self._rows(manifest, partitions))]
            )

    def _new_rejects(self, manifest: dict, change: Change) -> list[str]:
        """Deduplicate a change's rejects against the table and return the new rejects' folders."""
        if manifest["aside"] and change.has_aside:
            row_hash = md5(to_json(struct(*self.columns, "stage", "reason", "detail")))
            known_hashes = (
                self._scan(manifest["aside"]).select(row_hash.alias("known")).distinct()
            )
            rejects = self._scan(change._paths([_ASIDE]))
            is_known = row_hash == col("known")
            if not rejects.join(known_hashes, is_known, "left_semi").isEmpty():
                change = self.stage(rejects.join(known_hashes, is_known, "left_anti"))
        return change._paths([_ASIDE])

    def _rows(self, manifest: dict, partitions: Collection[str]) -> DataFrame:
        """Return the current rows of `partitions`. Only partitions with appends need a join."""
        base = manifest["base"]
        appended = manifest["appended"]
        rows = self._scan([f for p in partitions if p not in appended for f in base[p]])
        partition_layers = [
            [base[p], *([f] for f in appended[p])] for p in partitions if p in appended
        ]
        if not partition_layers:
            return rows

        def read_layer(index: int) -> DataFrame:
            folders = [
                folder
                for layers in partition_layers
                if index < len(layers)
                for folder in layers[index]
            ]
            return self._scan(folders).withColumn("load", lit(index))

        layer_dfs = [
            read_layer(index) for index in range(max(map(len, partition_layers)))
        ]
        appended_keys = reduce(DataFrame.union, layer_dfs[1:]).select(
            self._key("key"), "load"
        )
        appended_keys = with_hash_join_hint(
            appended_keys.toDF("later_key", "later_load")
        )
        is_replaced = (struct(*self.key) == col("later_key")) & expr(
            "load < later_load"
        )
        latest = reduce(DataFrame.union, layer_dfs).join(
            appended_keys, is_replaced, "left_anti"
        )
        return rows.union(latest.drop("load"))

    def _key(self, name: str) -> Column:
        """Return the key columns as a single struct, for null-safe comparison."""
        return struct(*self.key).alias(name)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        paths = [f"{self.path}/data/{folder}" for folder in folders]
        rows = (
            self.spark.read.schema(self._schema)
            .options(**STRICT_READ_OPTIONS)
            .parquet(*paths)
        )
        # The constant filter lets the optimizer recognize an empty relation.
        return rows if paths else rows.filter(lit(False))


def _select_partitions(manifest: dict, values: Collection[str] | None) -> list[str]:
    """Return the existing partitions matching `values`, or all partitions if it is None."""
    names = (
        manifest["base"]
        if values is None
        else dict.fromkeys(map(_hash_partition_value, values))
    )
    return [name for name in names if name in manifest["base"]]


def _partition_folders(manifest: dict, partition: str) -> list[str]:
    return manifest["base"][partition] + manifest["appended"].get(partition, [])


def _replace_partitions(
    manifest: dict, partitions: Collection[str], changes: Sequence[Change]
) -> None:
    """Update the manifest in place so that `partitions` contain only the rows from `changes`."""
    for partition in partitions:
        manifest["base"].pop(partition, None)
        manifest["appended"].pop(partition, None)
        if folders := [
            folder for change in changes for folder in change._paths([partition])
        ]:
            manifest["base"][partition] = folders
