"""A persisted approximate nearest neighbor index that supports upserts and deletes."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_count

from tablevec.operators.cells import (
    SPLIT_SCHEMA,
    CellTree,
    find_oversized_cells,
    root_cell,
)
from tablevec.operators.joins import broadcast_if_small, join_dimension
from tablevec.operators.search import TRIAL_QUERIES, CellIndex
from tablevec.operators.tiles import schema_ddl
from tablevec.sinks.keyed_table import KeyedTable, Marks
from tablevec.storage import Journal, materialize

# Queries are few relative to items, so small cells work best: each query scans less data.
_ROWS_PER_CELL = 64


class SearchIndex:
    """Opens the latest index built at `path`. See `operators.search` for item and query schemas.

    The members, the cell tree and the search margin (`reach`) are updated in a single commit.
    """

    def __init__(self, spark: SparkSession, path: str, settings: dict | None = None):
        self._settings = settings or Journal(spark, f"{path}/settings").read()
        self._folder = f"{path}/{self._settings['folder']}"
        self.members = KeyedTable(
            spark, f"{self._folder}/members", self._settings["schema"], ["item_id"]
        )

    @classmethod
    def build(
        cls,
        items: DataFrame,
        path: str,
        k: int,
        recall: float,
        cell_rows: int = _ROWS_PER_CELL,
        trial_queries: int = TRIAL_QUERIES,
    ) -> SearchIndex:
        """Index all packed items, tuning on `trial_queries` of them for the target `recall` at `k`."""
        tree, members = CellTree.grow(
            items.withColumn("cell", root_cell()), cell_rows, True
        )
        tuning = {"k": k, "recall": recall, "trials": trial_queries}
        settings = {
            "folder": uuid.uuid4().hex,
            "schema": schema_ddl(members),
            "cell_rows": cell_rows,
            "tuning": tuning,
        }
        index = cls(items.sparkSession, path, settings)
        index.members.apply(
            _cluster_by_cell(members), index._tuned(tree.levels, members)
        )
        Journal(items.sparkSession, f"{path}/settings").append(settings)
        return index

    @property
    def tree(self) -> CellTree:
        """The current cell tree."""
        marks = self.members.marks()
        reader = self.members.spark.read.schema(SPLIT_SCHEMA)
        folder = f"{self._folder}/trees/{marks['tree']}"
        return CellTree(
            [reader.parquet(f"{folder}/depth={n}") for n in range(marks["depth"])]
        )

    @property
    def reach(self) -> float:
        """The margin within which a search probes cells."""
        return self.members.marks()["reach"]

    def update(self, items: DataFrame, removed: DataFrame | None = None) -> None:
        """Upsert packed `items` and delete the ids in `removed`, in a single commit.

        Oversized cells are split and the search margin is retuned. Members of all other cells keep
        their cell assignment.
        """
        tree = self.tree
        upserts = tree.place(items.withColumn("cell", root_cell()))
        removed_ids = (items.limit(0) if removed is None else removed).select("item_id")
        members = _exclude_items(
            self.members.read(), removed_ids.union(upserts.select("item_id"))
        )
        members = members.unionByName(upserts)
        oversized_cells = materialize(
            find_oversized_cells(members, self._settings["cell_rows"]).select("cell")
        )
        levels = tree.levels
        if not oversized_cells.isEmpty():
            to_reassign = join_dimension(
                members, oversized_cells, "cell", spread_by="item_id"
            )
            subtree, reassigned = CellTree.grow(
                to_reassign, self._settings["cell_rows"]
            )
            members = _exclude_items(members, reassigned).unionByName(reassigned)
            upserts = _exclude_items(upserts, reassigned).unionByName(reassigned)
            levels = [*levels, *subtree.levels]
        deletes = removed_ids.withColumn("is_deleted", lit(True))
        changes = _cluster_by_cell(upserts).unionByName(
            deletes, allowMissingColumns=True
        )
        self.members.apply(changes, self._tuned(levels, members), "append")

    def search(self, queries: DataFrame) -> DataFrame:
        """Return each query's top `k` items from nearby cells, with exact scores."""
        root_queries = queries.withColumn("cell", root_cell())
        return CellIndex(self.tree, self.members.read()).search(
            root_queries, self.reach, True
        )

    def _tuned(self, levels: Sequence[DataFrame], members: DataFrame) -> Marks:
        """Persist a tree and return marks holding its id, depth and tuned search margin."""
        tree_id, depth = uuid.uuid4().hex, 0
        if levels:
            splits = reduce(DataFrame.union, levels)
            splits = splits.withColumn("depth", regexp_count("cell", lit("/")))
            splits.write.partitionBy("depth").parquet(f"{self._folder}/trees/{tree_id}")
            depth = splits.agg(F.max("depth")).first()[0] + 1
        margin = CellIndex(CellTree(levels), members).reach_for(
            **self._settings["tuning"]
        )
        return {"tree": tree_id, "depth": depth, "reach": margin}


def _exclude_items(members: DataFrame, excluded: DataFrame) -> DataFrame:
    return members.join(
        broadcast_if_small(excluded.select("item_id")), "item_id", "left_anti"
    )


def _cluster_by_cell(members: DataFrame) -> DataFrame:
    """Cluster rows by cell so that searches can use Parquet statistics to skip unprobed cells."""
    return members.repartitionByRange("cell", "item_id").sortWithinPartitions("cell")
