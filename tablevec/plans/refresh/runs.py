"""Orchestrate multiple vector jobs against a shared vector table."""

from __future__ import annotations

import contextlib
import itertools
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    map_from_arrays,
    when,
)

from tablevec.operators.embedding import Embedder
from tablevec.operators.records import RECORD_KEY
from tablevec.plans import namespaces
from tablevec.plans.features import aggregate_by_store_with_frequency
from tablevec.plans.index.transfer import create_delivery, with_full_dimension
from tablevec.plans.index.uploads import open_index
from tablevec.plans.refresh.jobs import JOBS, VectorJob
from tablevec.sinks.keyed_table import Change
from tablevec.sinks.store_client import ClientFactory
from tablevec.sinks.vector_table import (
    AuditCallback,
    RunCounts,
    VectorTable,
    compute_run_counts,
)
from tablevec.sources.warehouse import Source, Warehouse, open_warehouse
from tablevec.storage import Journal, materialize, resolve_output_folder


def select_jobs(only: Sequence[str] = ()) -> list[VectorJob]:
    """Return the jobs for the namespaces in `only`, or all five jobs if it is empty."""
    known = [job.namespace for job in JOBS]
    if unknown := sorted(set(only) - set(known)):
        raise ValueError(
            f"no job writes {', '.join(unknown)}; choose from {', '.join(known)}"
        )
    return [job for job in JOBS if not only or job.namespace in only]


def build_checked_records(
    warehouse: Warehouse,
    jobs: Sequence[VectorJob] = JOBS,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Build, validate and union the jobs' records. Store jobs share one transaction aggregate."""
    store_jobs = [job for job in jobs if job.layout.id_column == "store_id"]
    store_totals = None
    if len(store_jobs) > 1:
        store_totals = materialize(
            aggregate_by_store_with_frequency(warehouse.table("store_transactions"))
        )

    def fetch_and_validate(job: VectorJob) -> DataFrame:
        rows = (
            job.fetch(warehouse, store_totals)
            if job in store_jobs
            else job.fetch(warehouse)
        )
        return job.check(rows, embedder)

    return reduce(DataFrame.unionByName, map(fetch_and_validate, jobs))


def refresh_atomically(
    warehouse: Warehouse,
    table: VectorTable,
    jobs: Sequence[VectorJob] = JOBS,
    embedder: Embedder | None = None,
) -> Change:
    """Run the jobs in a single atomic write, so readers see all of their records or none."""
    return table.load(build_checked_records(warehouse, jobs, embedder))


def refresh_sequentially(
    warehouse: Warehouse,
    table: VectorTable,
    run_name: str,
    jobs: Sequence[VectorJob] = JOBS,
    embedder: Embedder | None = None,
    audit: AuditCallback | None = None,
) -> dict[str, int]:
    """Run the jobs sequentially, skipping those completed by an earlier attempt of `run_name`.

    Each job's completion marker is committed with its records, so an interruption cannot cause a
    job to be lost or applied twice. Returns the attempt number that completed each namespace.
    """
    attempt_log = Journal(
        table.spark, f"{table.path}/attempts/{quote(run_name, safe='')}"
    )
    attempt_log.append({"namespaces": [job.namespace for job in jobs]})
    attempt = attempt_log.version()
    attempt_by_namespace = {}
    for job in jobs:
        marker_key = f"{run_name}/{job.namespace}"
        if marker_key not in table.marks():
            table.load(
                job.check(job.fetch(warehouse), embedder), {marker_key: attempt}, audit
            )
        attempt_by_namespace[job.namespace] = table.marks()[marker_key]
    return attempt_by_namespace


def refresh_all_namespaces(
    spark: SparkSession,
    source: Source,
    index: str | None = None,
    only: Sequence[str] = (),
    embedder: Embedder | None = None,
) -> DataFrame:
    """Run all five vector jobs, or the subset in `only`, and write to one vector table.

    Returns one row of counts per namespace. Every fetched row is counted as rejected, superseded
    by another row with the same id, or written.
    """
    jobs = select_jobs(only)
    warehouse = open_warehouse(spark, source)
    change = refresh_atomically(warehouse, VectorTable(spark, index), jobs, embedder)
    return _counts_per_job(change, jobs)


def refresh_external_store(
    spark: SparkSession,
    source: Source,
    connect: ClientFactory,
    index: str | None = None,
    only: Sequence[str] = (),
    embedder: Embedder | None = None,
    output: str | None = None,
    batch_size: int = 100,
    on_error: str = "raise",
    namespace: str | None = None,
) -> DataFrame:
    """Run the vector jobs and send their records to the external store opened by `connect`.

    The vector table retains a copy, so `sync_external_store` can resume a failed delivery without
    recomputing embeddings. Returns counts per namespace, with written records split into
    `delivered` and `undelivered`. If `only` selects one job, `namespace` overrides its namespace.
    """
    jobs = select_jobs(only)
    warehouse = open_warehouse(spark, source)
    if namespace is not None:
        if len(jobs) > 1:
            raise ValueError(
                "several jobs would clash in one namespace; choose only one"
            )
        jobs = [replace(jobs[0], namespace=namespace)]
    change = refresh_atomically(warehouse, VectorTable(spark, index), jobs, embedder)
    delivery = create_delivery(
        spark, resolve_output_folder(spark, output, "delivery"), connect, batch_size
    )
    is_delivered = col("delivery") == "delivered"
    delivery_counts = (
        delivery.send(with_full_dimension(change.rows()), on_error)
        .groupBy("namespace_name")
        .agg(
            count_if(is_delivered).alias("delivered"),
            count_if(~is_delivered).alias("undelivered"),
        )
    )
    return (
        _counts_per_job(change, jobs)
        .join(delivery_counts, "namespace_name", "left")
        .fillna(0)
    )


def refresh_existing_index(
    spark: SparkSession,
    source: Source,
    index: str | None = None,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Upsert the output of all five jobs into an existing index and report each record's outcome.

    Records are 'inserted', 'replaced' or 'kept'; nothing is deleted. `slot_0` is null for newly
    written product records because its value there depends on the embedder.
    """
    warehouse = open_warehouse(spark, source)
    table = open_index(warehouse, index)
    existing_keys = table.read().select(*RECORD_KEY, lit(True).alias("was_live"))
    written_keys = (
        refresh_atomically(warehouse, table, embedder=embedder)
        .rows()
        .select(*RECORD_KEY)
    )
    outcomes = written_keys.join(existing_keys, list(RECORD_KEY), "left").select(
        *RECORD_KEY,
        when(col("was_live"), "replaced").otherwise("inserted").alias("outcome"),
    )
    refreshed = table.read().withColumn("slot_0", col("vector_values")[0])
    is_kept = col("outcome").isNull()
    include_slot_0 = is_kept | (col("namespace_name") != namespaces.PRODUCTS)
    return refreshed.join(outcomes, list(RECORD_KEY), "left").select(
        *RECORD_KEY,
        coalesce("outcome", lit("kept")).alias("outcome"),
        when(include_slot_0, col("slot_0")).alias("slot_0"),
        when(is_kept, col("metadata_json")).alias("kept_metadata"),
    )


def resumable_refresh(
    spark: SparkSession,
    source: Source,
    run_name: str,
    index: str | None = None,
    only: Sequence[str] = (),
    embedder: Embedder | None = None,
) -> DataFrame:
    """Start or resume the refresh named `run_name`, skipping its completed jobs.

    Returns one row per namespace with the attempt that completed it, its counts and its id range.
    """
    table = VectorTable(spark, index)
    warehouse = open_warehouse(spark, source)
    attempt_by_namespace = refresh_sequentially(
        warehouse, table, run_name, select_jobs(only), embedder
    )
    namespace_stats = (
        table.read(attempt_by_namespace)
        .groupBy("namespace_name")
        .agg(
            count("*").alias("record_count"),
            count_distinct("record_id").alias("distinct_ids"),
            F.min("record_id").alias("first_id"),
            F.max("record_id").alias("last_id"),
        )
    )
    attempt_map = map_from_arrays(
        lit(list(attempt_by_namespace)), lit(list(attempt_by_namespace.values()))
    )
    attempts = spark.tvf.explode(attempt_map).toDF(
        "namespace_name", "finished_in_attempt"
    )
    return attempts.join(namespace_stats, "namespace_name", "left").fillna(0)


class _SimulatedFailure(Exception):
    """Raised to abort the first attempt of a recovery test."""


def resume_stopped_refresh(
    spark: SparkSession, source: Source, index: str | None = None, stop_in_job: int = 3
) -> DataFrame:
    """Test recovery by injecting a failure into one job, then resume and report the outcome.

    The failure occurs at the worst-case point, after the job's files are written but before they
    are committed. The second attempt recovers its state from only the table path and run name.
    """
    table = VectorTable(spark, index)
    job_counter = itertools.count(1)
    run_name = f"drill-{table.version()}"

    def inject_failure(_: RunCounts) -> None:
        if next(job_counter) == stop_in_job:
            raise _SimulatedFailure

    warehouse = open_warehouse(spark, source)
    with contextlib.suppress(_SimulatedFailure):
        refresh_sequentially(warehouse, table, run_name, audit=inject_failure)
    return resumable_refresh(spark, warehouse, run_name, table.path)


def quarantine_rejected_rows(
    spark: SparkSession,
    source: Source,
    index: str | None = None,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Run all five jobs and report every rejected row, so that none is dropped silently.

    Null ids are also rejected here. Returns each rejected row with the first `reason` that
    applies. The vector table stores these rows in `rejects`, with the stage that rejected them.
    """
    jobs = [
        replace(job, layout=replace(job.layout, reject_null_ids=True)) for job in JOBS
    ]
    warehouse = open_warehouse(spark, source)
    change = refresh_atomically(warehouse, VectorTable(spark, index), jobs, embedder)
    return change.set_aside().select(*RECORD_KEY, "reason")


def _counts_per_job(change: Change, jobs: Sequence[VectorJob]) -> DataFrame:
    """Return a load's row counts per job, with zeros for jobs that fetched no rows."""
    namespace_names = lit([job.namespace for job in jobs])
    namespaces_df = change.table.spark.tvf.explode(namespace_names).toDF(
        "namespace_name"
    )
    return namespaces_df.join(
        compute_run_counts(change, "namespace_name"), "namespace_name", "left"
    ).fillna(0)
