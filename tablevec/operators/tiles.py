"""Broadcast and shuffle strategies for cogrouping rows by `cell` and applying a matrix kernel.

A kernel receives one non-empty block from each side, both from the same cell, and returns only the
results it selects. Across all calls it sees every left-right row pair within a cell exactly once,
but the pairs are never materialized as Spark rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablevec.operators.joins import collect_if_small, fits_broadcast, join_dimension
from tablevec.storage import materialize

Kernel = Callable[[pa.Table, pa.Table], pa.Table]

# Approximate maximum rows per side in one kernel call. Two full blocks produce 32 MB of scores.
TILE_ROWS_SETTING = "spark.tablevec.tileRows"
_TILE_ROWS = 2048


def cross_apply(
    left: DataFrame,
    left_id: str,
    right: DataFrame,
    right_id: str,
    kernel: Kernel,
    schema: str,
) -> DataFrame:
    """Run `kernel(left, right)` with all rows in one cell, broadcasting `right` if it is small."""
    left, right = (df.withColumn("cell", lit("")) for df in (left, right))
    if (small_table := collect_if_small(right)) is None:
        return cogroup_by_shuffle(left, left_id, right, right_id, kernel, schema)
    return cogroup_by_broadcast(left, small_table, kernel, schema)


def cogroup_by_broadcast(
    df: DataFrame,
    small_table: pa.Table,
    kernel: Kernel,
    schema: str,
    prune: Callable[[pa.Table], pa.Table] | None = None,
) -> DataFrame:
    """Run `kernel(df, small_table)` without a shuffle.

    `small_table` comes from `collect_if_small`. If `prune` is given, each task accumulates its
    results, prunes them after every batch and emits the remaining rows at the end.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)
    tile_rows = _get_tile_rows(df)
    blocks_by_cell: dict[str, list[pa.Table]] = {}
    for cell, block in _iter_blocks(small_table, tile_rows):
        blocks_by_cell.setdefault(cell, []).append(block.combine_chunks())
    broadcast_blocks = df.sparkSession.sparkContext.broadcast(blocks_by_cell)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accumulated = arrow_schema.empty_table()
        for batch in batches:
            results = (
                _conformed(kernel(left_block, right_block), arrow_schema)
                for cell, left_block in _iter_blocks(pa.table(batch), tile_rows)
                for right_block in broadcast_blocks.value.get(cell, [])
            )
            if prune:
                accumulated = prune(pa.concat_tables([accumulated, *results]))
            else:
                yield from (
                    out_batch for result in results for out_batch in result.to_batches()
                )
        yield from accumulated.to_batches()

    return df.mapInArrow(apply_kernel, output_schema)


def cogroup_by_shuffle(
    left: DataFrame,
    left_id: str,
    right: DataFrame,
    right_id: str,
    kernel: Kernel,
    schema: str,
) -> DataFrame:
    """Run `kernel(left, right)` on inputs of any size. Each input is read twice.

    A cell with too many rows on either side is split into a grid of tiles by hashing the ids, so
    a skewed cell becomes many groups of bounded size.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)
    tile_rows = _get_tile_rows(left)

    def count_blocks(is_side: Column) -> Column:
        return ceil(count_if(is_side) / tile_rows)

    grid = materialize(
        left.select("cell", lit(True).alias("is_left"))
        .union(right.select("cell", lit(False)))
        .groupBy("cell")
        .agg(
            count_blocks(col("is_left")).alias("_rows"),
            count_blocks(~col("is_left")).alias("_columns"),
        )
        .where((col("_rows") > 0) & (col("_columns") > 0))
    )
    is_small = fits_broadcast(grid)

    def group_by_tile(df: DataFrame, id_col: str, hash_axis: str, replicate_axis: str):
        tiled_df = (
            join_dimension(df, grid, "cell", spread_by=id_col, is_small=is_small)
            .withColumn(
                hash_axis, pmod(xxhash64(id_col, lit(hash_axis)), col(hash_axis))
            )
            .withColumn(
                replicate_axis, explode(sequence(lit(0), col(replicate_axis) - 1))
            )
        )
        # Re-alias the columns to avoid ambiguity when both sides derive from the same DataFrame.
        return tiled_df.toDF(*tiled_df.columns).groupBy("cell", "_rows", "_columns")

    def apply_kernel(left_block: pa.Table, right_block: pa.Table) -> pa.Table:
        if not left_block.num_rows or not right_block.num_rows:
            return arrow_schema.empty_table()
        blocks = [
            block.drop_columns(["_rows", "_columns"])
            for block in (left_block, right_block)
        ]
        return _conformed(kernel(*blocks), arrow_schema)

    return (
        group_by_tile(left, left_id, "_rows", "_columns")
        .cogroup(group_by_tile(right, right_id, "_columns", "_rows"))
        .applyInArrow(apply_kernel, output_schema)
    )


def schema_ddl(df: DataFrame, *columns: str) -> str:
    """Return the DDL of the given columns (default: all), for use in a kernel's output schema."""
    types = dict(df.dtypes)
    return ", ".join(f"`{name}` {types[name]}" for name in columns or df.columns)


def rows_by_cell(table: pa.Table) -> Iterator[tuple[str, np.ndarray]]:
    """Return a `(cell, row indices)` pair for each cell in the table."""
    cells = table["cell"].combine_chunks().dictionary_encode()
    codes = cells.indices.to_numpy()
    row_indices = np.split(
        np.argsort(codes, kind="stable"), np.bincount(codes).cumsum()
    )
    return zip(cells.dictionary.to_pylist(), row_indices)


def _get_tile_rows(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(TILE_ROWS_SETTING, str(_TILE_ROWS)))


def _iter_blocks(table: pa.Table, tile_rows: int) -> Iterator[tuple[str, pa.Table]]:
    for cell, row_indices in rows_by_cell(table):
        for start in range(0, len(row_indices), tile_rows):
            block_indices = row_indices[start : start + tile_rows]
            yield cell, (
                table
                if len(block_indices) == table.num_rows
                else table.take(block_indices)
            )


def _conformed(table: pa.Table, schema: pa.Schema) -> pa.Table:
    return table.select(schema.names).cast(schema)
