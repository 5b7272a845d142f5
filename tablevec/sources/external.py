"""Reads an external vector store through a caller-supplied client, as digests for reconciliation."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import lead, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablevec.operators.joins import target_partition_count
from tablevec.operators.records import RECORD_KEY
from tablevec.sinks.store_client import ClientFactory, Metadata, connected
from tablevec.storage import materialize

_DIGESTS = (
    "namespace_name string, record_id string, vector_digest binary, metadata_digest binary, "
    "norm double"
)
# Approximate number of page requests that a task makes for one id range.
_PAGES_PER_RANGE = 50


def read_store(
    connect: ClientFactory, expected_keys: DataFrame, batch_size: int = 100
) -> DataFrame:
    """Return digests and the `norm` of every record in the store. A failed request fails the read.

    `expected_keys` is only used to split the ids into ranges that are read in parallel.
    """
    spark = expected_keys.sparkSession
    arrow_schema = to_arrow_schema(StructType.fromDDL(_DIGESTS))
    with connected(connect) as client:
        namespaces = spark.createDataFrame(
            pa.table([pa.array(client.namespaces(), "string")], ["name"])
        )
    is_boundary = pmod(xxhash64(*RECORD_KEY), lit(batch_size * _PAGES_PER_RANGE)) == 0
    namespaces = namespaces.toDF("namespace_name")
    boundaries = (
        expected_keys.select(*RECORD_KEY)
        .where(is_boundary)
        .join(namespaces, "namespace_name", "left_semi")
    )
    upper_bound = lead("record_id").over(
        Window.partitionBy("namespace_name").orderBy("record_id")
    )
    ranges = boundaries.unionByName(namespaces, allowMissingColumns=True).withColumn(
        "until", upper_bound
    )

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with connected(connect) as task_client:
            for namespace, cursor, end_id in (
                row.values() for b in batches for row in b.to_pylist()
            ):
                while page := task_client.list_ids(
                    namespace=namespace, after=cursor, limit=batch_size
                ):
                    if ids := [
                        record_id
                        for record_id in page
                        if end_id is None or record_id <= end_id
                    ]:
                        records = task_client.fetch(ids=ids, namespace=namespace)
                        rows = [
                            _digest_record(
                                namespace, r["id"], r["values"], r["metadata"]
                            )
                            for r in records
                        ]
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    if len(ids) < len(page):
                        break
                    cursor = page[-1]

    return materialize(
        ranges.repartition(target_partition_count(spark)).mapInArrow(
            read_ranges, _DIGESTS
        )
    )


def compute_record_digests(records: DataFrame, dimension: int) -> DataFrame:
    """Compute the `read_store` columns for table records, whose vectors may omit trailing zeros."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(_DIGESTS))

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = zip(*(column.to_pylist() for column in batch.columns[:3]))
            padded = (
                np.pad(v.values.to_numpy(), (0, dimension - len(v)))
                for v in batch.column(3)
            )
            rows = [
                _digest_record(*key, v, Metadata(text))
                for (*key, text), v in zip(fields, padded)
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return records.select(*RECORD_KEY, "metadata_json", "vector_values").mapInArrow(
        digest_batches, _DIGESTS
    )


def _digest_record(
    namespace: str, record_id: str, values: Sequence[float], metadata: dict | None
) -> dict:
    """Hash a record, ignoring JSON key order, escapes and number format. Adding 0 turns -0 into 0."""

    def parse_double(number: str) -> float:
        return float(number) + 0.0

    vector = np.asarray(values, np.float64) + 0.0
    normalized = json.loads(
        json.dumps(metadata or {}), parse_int=parse_double, parse_float=parse_double
    )
    return {
        "namespace_name": namespace,
        "record_id": record_id,
        "vector_digest": hashlib.sha256(vector).digest(),
        "metadata_digest": hashlib.sha256(
            json.dumps(normalized, sort_keys=True).encode()
        ).digest(),
        "norm": np.linalg.norm(vector),
    }
