"""Compute the centroid of each group of normalized vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct

from tablevec.functions import matrices
from tablevec.operators.tiles import schema_ddl


def compute_group_centroids(points: DataFrame, group_col: str) -> DataFrame:
    """Return each non-null group's mean unit vector as `vector` and its row count as `members`.

    Tasks pre-aggregate their rows and the partial sums are combined per dimension, so this scales
    to any group size or group count. Each collected list has only one entry per dimension.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch[group_col].dictionary_encode()
            labels = groups.indices.to_numpy()
            group_count = len(groups.dictionary)
            sums = matrices.sum_by_label(
                matrices.directions(batch["vector"]), labels, group_count
            )
            columns = [
                groups.dictionary,
                matrices.to_list_array(sums),
                np.bincount(labels),
            ]
            yield pa.record_batch(columns, names=[group_col, "sums", "members"])

    mean = F.sum("total") / F.sum("members")
    return (
        points.filter(col(group_col).isNotNull())
        .select(group_col, "vector")
        .mapInArrow(
            compute_partial_sums,
            f"{schema_ddl(points, group_col)}, sums array<double>, members bigint",
        )
        .select(group_col, "members", posexplode("sums").alias("slot", "total"))
        .groupBy(group_col, "slot")
        .agg(mean.alias("mean"), F.sum("members").alias("members"))
        .groupBy(group_col, "members")
        .agg(sort_array(collect_list(struct("slot", "mean")))["mean"].alias("vector"))
    )
