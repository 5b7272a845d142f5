"""Streaming jobs over store transactions.

Data may arrive arbitrarily late, so these jobs use no watermark. The store, sales rep and region
tables are snapshots taken when the stream starts; restart it to pick up changes to them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    to_date,
    when,
)

from tablevec.plans import features
from tablevec.plans.refresh import jobs
from tablevec.plans.refresh.audits import SALE_COLUMNS
from tablevec.sinks.keyed_table import KeyedTable, Marks
from tablevec.sinks.vector_table import VectorTable
from tablevec.sources.schemas import SCHEMAS
from tablevec.sources.warehouse import Source, Warehouse, open_warehouse
from tablevec.storage import materialize, resolve_output_folder
from tablevec.streaming.runner import Pace, run_stream

_SALES_SCHEMA = f"{SCHEMAS['store_transactions']}, batch string, sale_count bigint"
_DAILY_SCHEMA = (
    "region_id bigint, purchase_date date, sale_count bigint, total_sales decimal(28,2), "
    "total_quantity bigint"
)


def running_totals(
    rows: DataFrame, key: str, distinct_count: tuple[str, str] | None = None
) -> DataFrame:
    """Compute running `transaction_aggregates` per key, with an optional exact distinct count.

    `distinct_count` is a (column, output alias) pair. Streaming does not support distinct
    aggregations, so (key, value) pairs are deduplicated and then counted. This keeps one small
    state row per pair instead of a growing set per key.
    """
    rows = rows.filter(isnotnull(key))
    if distinct_count is None:
        return rows.groupBy(key).agg(*features.transaction_aggregates())
    column, count_alias = distinct_count
    pairs_df = rows.select(key, column).filter(isnotnull(column))
    distinct_df = pairs_df.mapInArrow(
        _deduplicate_per_batch, pairs_df.schema
    ).dropDuplicates()
    return (
        rows.unionByName(
            distinct_df.withColumn("is_new", lit(True)), allowMissingColumns=True
        )
        .groupBy(key)
        .agg(*features.transaction_aggregates(), count("is_new").alias(count_alias))
    )


def stream_store_logistics_vectors(
    spark: SparkSession, source: Source, index: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Incrementally update the logistics namespace as transactions arrive.

    Each micro-batch upserts only the affected stores. After all input is processed, returns the
    stored records, which match those of `store_logistics_vectors`.
    """
    records_df = _upsert_running_totals(
        open_warehouse(spark, source), index, pace, jobs.STORE_LOGISTICS
    )
    return records_df.select("record_id", "slots.*", "dimension", "metadata.*")


def stream_store_segmentation_vectors(
    spark: SparkSession, source: Source, index: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Incrementally update the store segmentation namespace as transactions arrive.

    The distinct count of purchase dates is exact across micro-batches. After all input is
    processed, returns the stored records, which match those of `store_segmentation_vectors`.
    """
    warehouse = open_warehouse(spark, source)
    distinct_count = ("purchase_date", "purchase_frequency")
    records_df = _upsert_running_totals(
        warehouse, index, pace, jobs.STORE_SEGMENTATION, distinct_count
    )
    return records_df.select("record_id", "slots.*", "dimension")


def stream_salesrep_vectors(
    spark: SparkSession, source: Source, index: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Incrementally update the sales rep namespace as transactions arrive.

    The distinct count of stores served is exact across micro-batches. After all input is
    processed, returns the stored records, which match those of `salesrep_vectors`.
    """
    warehouse = open_warehouse(spark, source)
    distinct_count = ("store_id", "unique_stores")
    records_df = _upsert_running_totals(
        warehouse, index, pace, jobs.SALESREPS, distinct_count
    )
    return records_df.select("record_id", "slots.*", "dimension", "metadata.*")


def open_sales_ledger(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the ledger of deduplicated, timely sales that backs a daily volume table.

    Untimely rows are quarantined and available through `set_aside`.
    """
    key = [*SALE_COLUMNS, "batch"]
    return KeyedTable(spark, f"{folder}/sales", _SALES_SCHEMA, key, "purchase_date")


def stream_daily_region_volume(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    max_delay_days: int = 7,
    pace: Pace = Pace(),
) -> DataFrame:
    """Aggregate daily sales per region, deduplicating reloads and quarantining untimely rows.

    A duplicate can arrive in any later micro-batch, so streaming state would grow without bound.
    Sales are stored in a ledger partitioned by date instead. Each batch reads only the partitions
    for its own dates and adds previously unseen sales to the stored totals.
    """
    warehouse = open_warehouse(spark, source)
    folder = resolve_output_folder(spark, output, "region-volume")
    ledger = open_sales_ledger(spark, folder)
    daily_table = KeyedTable(
        spark, f"{folder}/daily", _DAILY_SCHEMA, ["region_id", "purchase_date"]
    )
    sale_count = col("sale_count")
    metrics = {
        "sale_count": sale_count,
        "total_sales": sale_count * col("total_value"),
        "total_quantity": sale_count * col("quantity"),
    }

    def apply_batch(batch_df: DataFrame, marks: Marks) -> None:
        incoming_df = _nullify_timely_load_times(batch_df, max_delay_days)
        new_rows_df = materialize(
            _to_ledger_rows(_exclude_ledger_duplicates(incoming_df, ledger), str(marks))
        )
        if not daily_table.has_reached(marks):
            # The stores table grows with the data, so use a shuffle hash join: each task hashes
            # only its own partition, and the totals need no sort.
            increments_df = (
                new_rows_df.filter(_is_timely())
                .groupBy("store_id", "purchase_date")
                .agg(*[F.sum(value).alias(name) for name, value in metrics.items()])
                .join(
                    warehouse.table("stores").hint("shuffle_hash"), "store_id", "left"
                )
                .select(*daily_table.columns)
            )
            grouped = daily_table.read().union(increments_df).groupBy(*daily_table.key)
            daily_table.replace(
                grouped.agg(*[F.sum(name).alias(name) for name in metrics]), marks=marks
            )
        ledger.apply(new_rows_df, marks, "insert")

    transactions_df = warehouse.stream("store_transactions", pace.files_per_batch)
    run_stream(transactions_df, "region-volume", ledger, apply_batch, pace)
    return daily_table.read()


def _deduplicate_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle.

    Streaming deduplication has no map-side step, so a hot key would otherwise skew the shuffle.
    """
    for batch in batches:
        groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
        yield from groups.aggregate([]).to_batches()


def _nullify_timely_load_times(rows: DataFrame, max_delay_days: int) -> DataFrame:
    """Set `loaded_at` to null on timely rows, so only timely reloads deduplicate to one sale."""
    delay_days = datediff(to_date("loaded_at"), "purchase_date")
    is_timely = delay_days.between(0, max_delay_days).eqNullSafe(True)
    return rows.select(
        *SALE_COLUMNS, when(~is_timely, col("loaded_at")).alias("loaded_at")
    )


def _is_timely() -> Column:
    """Return a predicate for timely sales in the output of `_nullify_timely_load_times`."""
    return isnull("loaded_at") & isnotnull("purchase_date")


def _exclude_ledger_duplicates(rows: DataFrame, ledger: KeyedTable) -> DataFrame:
    """Drop sales that are already in the ledger, reading only the matching date partitions."""
    if not ledger.version():
        return rows
    dates_df = (
        rows.filter(_is_timely()).select(col("purchase_date").cast("string")).distinct()
    )
    existing_df = ledger.read([day for (day,) in dates_df.collect()]).filter(
        isnotnull("transaction_id")
    )
    join_key = struct(*SALE_COLUMNS, "loaded_at")
    return rows.join(
        existing_df.select(join_key.alias("known")),
        join_key == col("known"),
        "left_anti",
    )


def _to_ledger_rows(rows: DataFrame, batch_name: str) -> DataFrame:
    """Deduplicate a micro-batch and convert it to ledger rows.

    Rows without a transaction ID never count as duplicates, so their key includes the batch name.

    A single range shuffle co-locates identical rows and orders them by date and store, as the
    ledger files and the aggregation require. A skewed date or store spans several partitions.
    """
    leading_columns = ["loaded_at", "purchase_date", "store_id"]
    sort_columns = [
        *leading_columns,
        *[name for name in SALE_COLUMNS if name not in leading_columns],
    ]
    # Use a window, because an aggregate after this shuffle would build two hash tables in one task.
    dedup_window = Window.partitionBy(*sort_columns).orderBy("transaction_id")
    count_window = dedup_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_id = isnotnull("transaction_id")
    return (
        rows.repartitionByRange(*sort_columns)
        .withColumn("copy", row_number().over(dedup_window))
        .withColumn("source_rows", count("*").over(count_window))
        .filter(col("copy") == 1)
        .drop("copy")
        .withColumns(
            {
                "batch": when(~has_id, batch_name),
                "sale_count": when(has_id, 1).otherwise(col("source_rows")),
                "stage": when(~_is_timely(), "timeliness"),
                "reason": when(~_is_timely(), "untimely"),
            }
        )
    )


def _upsert_running_totals(
    warehouse: Warehouse,
    index: str | None,
    pace: Pace,
    job: jobs.VectorJob,
    distinct_count: tuple[str, str] | None = None,
) -> DataFrame:
    """Maintain a job's totals in streaming state and upsert the entities changed by each batch."""
    table = VectorTable(warehouse.spark, index)

    def apply_batch(changed_df: DataFrame, marks: Marks) -> None:
        # Materialize first: a join with an empty table could skip the state update.
        table.load(
            job.check(job.fetch(warehouse, materialize(changed_df))),
            marks,
            mode="append",
        )

    transactions_df = warehouse.stream("store_transactions", pace.files_per_batch)
    totals_df = running_totals(transactions_df, job.layout.id_column, distinct_count)
    run_stream(totals_df, job.namespace, table, apply_batch, pace)
    return job.read_back(table)
