"""Partition vectors with hierarchical k-means, so that similarity joins compare only nearby rows.

Rows start in a single root cell, or one per group. Oversized cells are split recursively among up
to 256 centres until all are small enough. A cell is identified by its path, such as `/17/3`, which
serves as a regular shuffle key. Dense regions get more cells, and four levels hold a trillion rows.

The boundary between two sibling cells is a hyperplane. A unit vector's *margin* to a cell is its
largest distance to such a boundary along the cell's path, and is a lower bound on its distance to
any member of the cell. Probing all cells within a margin of r therefore finds every vector within
distance r.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc,
    ceil,
    coalesce,
    col,
    greatest,
    inline,
    isnull,
    least,
    lit,
    sqrt,
    struct,
    substring_index,
    url_encode,
    xxhash64,
)

from tablevec.functions import matrices
from tablevec.functions.numbers import hash_fraction
from tablevec.operators.joins import collect_if_small, join_dimension
from tablevec.operators.ranking import top_k
from tablevec.operators.tiles import schema_ddl, cogroup_by_shuffle, rows_by_cell
from tablevec.storage import materialize

# Target row counts per cell. Shuffling an embedding to a cell costs about as much as scoring it
# against a thousand members, so high-dimensional vectors work best with larger cells.
CELL_ROWS = 256
WIDE_CELL_ROWS = 1024

# A cell is split when its row count exceeds the target by this factor.
_SLACK_FACTOR = 4
_FAN_OUT = 256

# Centres are fitted on a sample of this many rows each, and dropped if assigned too few of them.
# Sampling only affects cell boundaries: every row is still assigned to a cell afterwards.
_ROWS_PER_CENTRE = 32
_MIN_ROWS_PER_CENTRE = 4
_KMEANS_ITERATIONS = 8

# A search radius that covers all cells, since unit vectors are at most 2 apart.
UNBOUNDED_RADIUS = 4.0

SPLIT_SCHEMA = "cell string, centres array<binary>"

_ROUTE_SCHEMA = "array<struct<cell: string, margin: double>>"
_ROUTE_INPUTS = ("vector", "cell", "margin", "_reach", "_home")


def root_cell(group_col: str | None = None) -> Column:
    """Return each row's root cell. Groups are never compared, and null forms its own group."""
    if group_col is None:
        return lit("")
    return coalesce(url_encode(col(group_col).cast("string")), lit("?"))


def score_to_chord_distance(score: Column | float) -> Column:
    """Return the maximum distance between unit vectors whose rounded cosine is at least `score`."""
    return sqrt(greatest(2 - 2 * (lit(score) - matrices.SCORE_STEP), lit(0.0)))


def find_oversized_cells(members: DataFrame, cell_rows: int) -> DataFrame:
    """Return the cells that exceed the split threshold, with their row `count`."""
    return (
        members.groupBy("cell").count().filter(col("count") > _SLACK_FACTOR * cell_rows)
    )


@dataclass(frozen=True)
class _RoutingStrategy:
    """Selects the child cells that a row is routed to.

    `nearest` selects that many of the closest children, and `to_home` selects the child on the path
    to the row's home leaf. By default, all children within the search radius are selected.
    """

    nearest: int = 0
    to_home: bool = False


@dataclass(frozen=True)
class CellTree:
    """A k-means tree that routes rows with a `vector` and a root `cell` to leaf cells.

    Each of the `levels` has one row of centres per cell that is split at that depth. Routed rows
    are checkpointed before being replicated to their cells, so they are cheap to read again.
    """

    levels: Sequence[DataFrame]

    @classmethod
    def grow(
        cls, items: DataFrame, cell_rows: int = CELL_ROWS, split_root: bool = False
    ) -> tuple[CellTree, DataFrame]:
        """Build a tree under the cells of `items`; return it and the items assigned to its leaves.

        `item_id` must be unique. Identical vectors cannot be separated, so a leaf may stay
        oversized; tiling handles that skew. `split_root` splits even a small root cell, so that
        small and large tables are searched the same way.
        """
        levels, members = [], materialize(items)
        for depth in itertools.count():
            level = _split_oversized_cells(
                members, cell_rows, depth, every=split_root and not depth
            )
            if level is None:
                return cls(levels), members
            levels.append(level)
            members = cls([level]).place(members)

    def place(self, items: DataFrame) -> DataFrame:
        """Assign each row to exactly one leaf."""
        return self.nearest(items, 1)

    def nearest(
        self, rows: DataFrame, count: int, row_id: str | None = None
    ) -> DataFrame:
        """Route each row to the `count` leaves with the nearest centres.

        `row_id` is required when `count` is greater than 1.
        """
        return self._send(
            rows, lit(0), lit(None), _RoutingStrategy(nearest=count), row_id
        ).drop("margin")

    def margin_to(self, rows: DataFrame, leaf: Column) -> DataFrame:
        """Add each row's `margin` to `leaf`, traversing only the path to that leaf."""
        return self._send(rows, lit(0), leaf, _RoutingStrategy(to_home=True))

    def visit(self, queries: DataFrame, radius: Column) -> DataFrame:
        """Return one row per query and leaf within `radius`, with the `margin` to that leaf."""
        return self._send(queries, radius, lit(None))

    def visit_from_home(self, members: DataFrame, distance: Column) -> DataFrame:
        """Route members so that, in any pair within `distance`, at least one probes the other's leaf.

        Where their paths diverge, their margins to the boundary between them sum to at most
        `distance`. Branching off a member's own path therefore needs only half the radius, which
        eliminates most probes.
        """
        root = substring_index("cell", "/", 1)
        rows = members.withColumns({"home": col("cell"), "cell": root})
        return self._send(rows, distance, col("home"))

    def _send(
        self,
        rows: DataFrame,
        radius: Column,
        home_leaf: Column,
        strategy: _RoutingStrategy = _RoutingStrategy(),
        row_id: str | None = None,
    ) -> DataFrame:
        rows = rows.withColumn("margin", lit(0.0))
        if not self.levels:
            return materialize(rows)
        rows = rows.withColumns(
            {"_reach": radius.cast("double"), "_home": home_leaf.cast("string")}
        )
        broadcast_depth, centres = self._top
        if broadcast_depth:
            rows = _explode_routes(_route_by_broadcast(rows, centres, strategy))
        for level in self.levels[broadcast_depth:]:
            rows = _explode_routes(_route_by_shuffle(rows, level, strategy))
            if strategy.nearest > 1:
                order = [asc("margin"), asc("cell")]
                rows = materialize(
                    top_k(rows, [row_id], order, strategy.nearest).drop("hit_rank")
                )
        return rows.drop("_reach", "_home")

    @cached_property
    def _top(self) -> tuple[int, Broadcast | None]:
        """The number of top levels small enough to broadcast together, and their centres."""
        for depth in range(len(self.levels), 0, -1):
            splits = collect_if_small(reduce(DataFrame.union, self.levels[:depth]))
            if splits is not None:
                return depth, self.levels[0].sparkSession.sparkContext.broadcast(
                    _centres_by_cell(splits)
                )
        return 0, None


def _route_by_broadcast(
    rows: DataFrame, centres: Broadcast, strategy: _RoutingStrategy
) -> DataFrame:
    """Add `_route` for several levels at once. Only the routes are serialized back from Python."""

    @arrow_udf(_ROUTE_SCHEMA)
    def route(inputs: pa.Array) -> pa.Array:
        return _compute_routes(
            pa.Table.from_struct_array(inputs), centres.value, strategy
        )

    return rows.withColumn("_route", route(struct(*_ROUTE_INPUTS)))


def _route_by_shuffle(
    rows: DataFrame, level: DataFrame, strategy: _RoutingStrategy
) -> DataFrame:
    """Add `_route` for one level of any size. It is null for rows whose cell is not split there."""

    def route(block: pa.Table, splits: pa.Table) -> pa.Table:
        return block.append_column(
            "_route", _compute_routes(block, _centres_by_cell(splits), strategy)
        )

    keyed = rows.withColumn("_row", xxhash64(*rows.drop("vector").columns))
    schema = f"{schema_ddl(rows)}, _route {_ROUTE_SCHEMA}"
    routed = cogroup_by_shuffle(keyed, "_row", level, "cell", route, schema)
    split_cells = level.select("cell", lit(True).alias("_is_split"))
    flagged = join_dimension(keyed, split_cells, "cell", "left", spread_by="_row")
    unsplit = flagged.filter(isnull("_is_split")).select(*rows.columns)
    return routed.unionByName(unsplit, allowMissingColumns=True)


def _explode_routes(routed: DataFrame) -> DataFrame:
    """Explode `_route` into one row per destination cell. A null route keeps the current cell."""
    destinations = coalesce("_route", array(struct("cell", "margin")))
    other_cols = routed.drop("cell", "margin", "_route").columns
    return materialize(routed).select(*other_cols, inline(destinations))


def _split_oversized_cells(
    members: DataFrame, cell_rows: int, depth: int, every: bool
) -> DataFrame | None:
    """Fit centres for each oversized cell in its own task. Return None if no cell can be split."""
    sizes = find_oversized_cells(members, 0 if every else cell_rows)
    target_count = ceil(col("count") / cell_rows)
    child_count = least(greatest(target_count, lit(_SLACK_FACTOR + 1)), lit(_FAN_OUT))
    oversized = materialize(sizes.withColumn("children", child_count))
    if oversized.isEmpty():
        return None
    hashed = members.select(
        "cell", "vector", hash_fraction("item_id", lit(depth)).alias("draw")
    )
    splits = materialize(
        join_dimension(hashed, oversized, "cell", spread_by="draw")
        .filter(col("draw") * col("count") <= col("children") * _ROWS_PER_CENTRE)
        .groupBy("cell")
        .applyInArrow(_fit_centres, SPLIT_SCHEMA)
    )
    return None if splits.isEmpty() else splits


def _fit_centres(rows: pa.Table) -> pa.Table:
    """Run a few k-means iterations seeded with random rows, placing centres in dense regions."""
    points = matrices.directions(rows.sort_by("draw")["vector"]).astype(np.float32)
    first_indices = {
        point.tobytes(): idx for idx, point in reversed(list(enumerate(points)))
    }
    centres = points[sorted(first_indices.values())[: rows["children"][0].as_py()]]
    for _ in range(_KMEANS_ITERATIONS):
        labels = (points @ centres.T).argmax(axis=1)
        sums = matrices.sum_by_label(points, labels, len(centres))
        counts = np.bincount(labels, minlength=len(centres))
        has_enough_rows = counts >= min(_MIN_ROWS_PER_CENTRE, counts.max())
        centres = matrices.normalize_rows(sums[has_enough_rows]).astype(np.float32)
    # Keep only centres strictly nearest to some row, so splits separate rows and recursion ends.
    scores = matrices.directions(rows["vector"]) @ centres.T
    is_nearest = scores > scores.max(axis=1, keepdims=True) - 1e-9
    centres = centres[is_nearest[is_nearest.sum(axis=1) == 1].any(axis=0)]
    packed_centres = pa.ListArray.from_arrays(
        [0, len(centres)], matrices.to_packed(centres)
    )
    split = pa.table({"cell": rows["cell"].slice(0, 1), "centres": packed_centres})
    return split if len(centres) > 1 else split.schema.empty_table()


def _centres_by_cell(splits: pa.Table) -> dict[str, np.ndarray]:
    pairs = zip(splits["cell"].to_pylist(), splits["centres"])
    return {
        cell: matrices.to_matrix(centres.values, np.float32) for cell, centres in pairs
    }


def _compute_routes(
    rows: pa.Table, centres: Mapping[str, np.ndarray], strategy: _RoutingStrategy
) -> pa.Array:
    """Traverse the tree in `centres` and return each row's destination cells with their margins."""
    points = matrices.directions(rows["vector"])
    radii = rows["_reach"].to_numpy()

    def traverse(cell: str, idx: np.ndarray, margin: np.ndarray) -> Iterator[pa.Table]:
        if cell not in centres:
            yield pa.table(
                {"at": idx, "cell": pa.repeat(cell, len(idx)), "margin": margin}
            )
            return
        children = centres[cell].astype(np.float64)
        home_child = _next_children(rows["_home"].take(idx), cell)
        if strategy.nearest:
            margins = 1 - points[idx] @ children.T
            probe_mask = (
                margins.argsort(axis=1, kind="stable").argsort(axis=1)
                < strategy.nearest
            )
        elif strategy.to_home:
            margins = _compute_margins(points[idx], children, np.full(len(idx), -1))[1]
            probe_mask = home_child[:, None] == np.arange(len(children))
        else:
            assigned, margins = _compute_margins(points[idx], children, home_child)
            probe_mask = (
                margins
                <= np.where(home_child >= 0, radii[idx] / 2, radii[idx])[:, None]
            )
            probe_mask[np.arange(len(idx)), assigned] = True
        path_margins = (
            margins if strategy.nearest else np.maximum(margin[:, None], margins)
        )
        for child in np.flatnonzero(probe_mask.any(axis=0)):
            row_mask = probe_mask[:, child]
            yield from traverse(
                f"{cell}/{child}", idx[row_mask], path_margins[row_mask, child]
            )

    start_margins = rows["margin"].to_numpy()
    routes = pa.concat_tables(
        part
        for cell, idx in rows_by_cell(rows)
        for part in traverse(cell, idx, start_margins[idx])
    ).sort_by([("at", "ascending"), ("margin", "ascending")])
    if strategy.nearest:
        row_idx = routes["at"].to_numpy()
        routes = routes.filter(
            np.arange(len(row_idx)) - row_idx.searchsorted(row_idx) < strategy.nearest
        )
    offsets = np.searchsorted(routes["at"].to_numpy(), np.arange(rows.num_rows + 1))
    entries = routes.drop_columns("at").to_struct_array().combine_chunks()
    return pa.ListArray.from_arrays(offsets.astype(np.int32), entries)


def _next_children(home_leaves: pa.ChunkedArray, cell: str) -> np.ndarray:
    """Return the child index of `cell` on the path to each home leaf, or -1 if there is none."""
    descendants = pc.if_else(pc.starts_with(home_leaves, f"{cell}/"), home_leaves, None)
    segments = pc.split_pattern(
        pc.utf8_slice_codeunits(descendants, len(cell) + 1), "/"
    )
    return pc.list_element(segments, 0).cast(pa.int32()).fill_null(-1).to_numpy()


def _compute_margins(
    points: np.ndarray, centres: np.ndarray, home_child: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's assigned child (`home_child`, else the nearest) and margin per child."""
    scores = points @ centres.T
    assigned = np.where(home_child >= 0, home_child, scores.argmax(axis=1))
    # The epsilon exceeds any rounding error, so margins are never overestimated.
    distances = np.sqrt(matrices.squared_distances(centres, centres)) + 1e-7
    return (
        assigned,
        (scores[np.arange(len(points)), assigned][:, None] - scores)
        / distances[assigned],
    )
