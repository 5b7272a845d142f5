"""Tests that streams match batch results regardless of arrival order, batch boundaries and crashes."""

import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import input_file_name

from tablevec.sinks.keyed_table import KeyedTable
from tablevec.sinks.vector_table import VectorTable
from tablevec.sources.warehouse import CatalogWarehouse, read_table
from tablevec.streaming import sql, transactions, vectors
from tablevec.streaming.runner import Pace
from tests.support import (
    append_table_file,
    assert_same_rows,
    get_physical_plan,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
    write_warehouse,
)
from tests.warehouses import EDGE_CASE_TABLES, BASELINE_TABLES, make_sale

STREAMED_TABLES = {
    transactions.stream_store_logistics_vectors: ["store_transactions"],
    transactions.stream_store_segmentation_vectors: ["store_transactions"],
    transactions.stream_salesrep_vectors: ["store_transactions"],
    transactions.stream_daily_region_volume: ["store_transactions"],
    vectors.stream_product_vectors: ["products", "embedding_responses"],
    vectors.stream_upsert_uploads: ["vector_uploads"],
    vectors.stream_standing_searches: ["embedding_responses"],
}


@pytest.fixture
def run_roughly(spark, tmp_path, monkeypatch, configured):
    """Return a function that runs a streaming job over three micro-batches of randomly ordered rows.

    It injects a crash just after the second batch's first commit, restarts the job, and
    compares the result with the reference SQL.
    """

    def run(job):
        table_names = STREAMED_TABLES[job]
        target = f"{tmp_path}/target"
        shuffled_tables = {
            n: random.Random(n).sample(EDGE_CASE_TABLES[n], len(EDGE_CASE_TABLES[n]))
            for n in table_names
        }
        first_batch = {name: rows[0::3] for name, rows in shuffled_tables.items()}
        source_dir = write_warehouse(
            tmp_path / "tables", **EDGE_CASE_TABLES | first_batch
        )
        original_publish = KeyedTable._publish

        def crash_in_second_batch(table, marker, marks, summary):
            original_publish(table, marker, marks, summary)
            if 1 in (marks or {}).values():
                raise OSError("power cut")

        with configured({"spark.sql.shuffle.partitions": "2"}):
            job(spark, source_dir, target)
            for start in (1, 2):
                for name, rows in shuffled_tables.items():
                    append_table_file(source_dir, name, rows[start::3])
            with monkeypatch.context() as patch, pytest.raises(
                Exception, match="power cut"
            ):
                patch.setattr(KeyedTable, "_publish", crash_in_second_batch)
                job(spark, source_dir, target, pace=Pace(files_per_batch=1))
            result_df = job(spark, source_dir, target, pace=Pace(files_per_batch=1))
        assert_same_rows(
            collect_dicts(result_df),
            run_sql(source_dir, getattr(sql, job.__name__.upper())),
        )
        return target

    return run


@pytest.mark.parametrize(
    "job",
    [
        transactions.stream_store_logistics_vectors,
        transactions.stream_store_segmentation_vectors,
        transactions.stream_salesrep_vectors,
        vectors.stream_standing_searches,
    ],
)
def test_state_is_recovered_after_crash(run_roughly, job):
    run_roughly(job)


def test_late_or_undated_rows_are_quarantined_once(spark, run_roughly):
    target = run_roughly(transactions.stream_daily_region_volume)
    quarantined_df = transactions.open_sales_ledger(spark, target).set_aside()
    counts_df = quarantined_df.groupBy("transaction_id").sum("source_rows")
    assert dict(collect_sorted_tuples(counts_df)) == {1: 1, 7: 2, 21: 1, 22: 1, None: 2}


def test_micro_batch_reads_only_affected_ledger_partitions(
    spark, tmp_path, monkeypatch
):
    days = [f"2024-01-0{n}" for n in range(1, 6)]
    sales = [make_sale(n, 1, 7, 10, 1, day, day) for n, day in enumerate(days)]
    source_dir = write_warehouse(tmp_path / "tables", store_transactions=sales)
    transactions.stream_daily_region_volume(spark, source_dir, f"{tmp_path}/target")
    append_table_file(
        source_dir,
        "store_transactions",
        [sales[2], make_sale(9, 1, 7, 10, 1, days[2], days[2])],
    )
    original_read, files_read = KeyedTable.read, []

    def spy_read(table, partitions=None):
        files_read.extend(original_read(table, partitions).inputFiles())
        return original_read(table, partitions)

    monkeypatch.setattr(KeyedTable, "read", spy_read)
    daily_df = transactions.stream_daily_region_volume(
        spark, source_dir, f"{tmp_path}/target"
    )
    assert [
        row[1] for row in collect_sorted_tuples(daily_df, "purchase_date", "sale_count")
    ] == [1, 1, 2, 1, 1]
    assert [days[2] in file for file in files_read if "/sales/" in file] == [True]


def test_ledger_write_partitions_by_day_in_one_shuffle(
    spark, tmp_path, monkeypatch, configured
):
    uniform_sales = [
        make_sale(n, n, 7, 10, 1, f"2024-01-{n % 20 + 1:02}") for n in range(400)
    ]
    skewed_sales = [make_sale(n, 1, 7, 10, 1, "2024-02-01") for n in range(400)]
    source_dir = write_warehouse(
        tmp_path / "tables", store_transactions=uniform_sales + skewed_sales
    )
    original_materialize = transactions.materialize
    original_apply = KeyedTable.apply
    plans = []

    def capture_plan(df):
        plans.append(get_physical_plan(df))
        return df

    monkeypatch.setattr(
        transactions, "materialize", lambda df: original_materialize(capture_plan(df))
    )
    monkeypatch.setattr(
        KeyedTable,
        "apply",
        lambda table, df, *args: original_apply(table, capture_plan(df), *args),
    )
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        transactions.stream_daily_region_volume(spark, source_dir, f"{tmp_path}/target")
    assert [plan.count("Exchange") for plan in plans] == [1, 0]
    ledger_df = transactions.open_sales_ledger(spark, f"{tmp_path}/target").read()
    rows_per_file = [
        count
        for _, count in collect_sorted_tuples(
            ledger_df.groupBy(input_file_name()).count()
        )
    ]
    num_days = 21
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(rows_per_file) < num_days + num_partitions
    assert sum(rows_per_file) == 800 and max(rows_per_file) < len(skewed_sales) / 2


def test_duplicates_and_nulls_are_counted_consistently_within_and_across_batches(
    spark, tmp_path
):
    day, target = "2024-01-01", f"{tmp_path}/target"
    sales = [
        make_sale(1, 1, 7, 10, 1, day),
        make_sale(1, 1, 7, 10, 1, day, "2024-01-08"),
        (1, 1, 7, 10, 1, day, None),
        make_sale(1, 1, 7, 20, 1, day),
        make_sale(2, None, None, None, None, day),
        make_sale(None, 1, 7, 5, 1, day),
        make_sale(1, 1, 7, 10, 1, day, "2024-01-09"),
        make_sale(3, 1, 7, 10, 1, None, day),
    ]
    source_dir = write_warehouse(tmp_path / "tables", stores=[(1, "a", "b", 4)])
    for _ in range(2):
        append_table_file(source_dir, "store_transactions", sales * 2)
        daily_df = transactions.stream_daily_region_volume(spark, source_dir, target)
    totals = collect_sorted_tuples(
        daily_df, "region_id", "sale_count", "total_sales", "total_quantity"
    )
    assert totals == [(4, 6, 50, 6), (None, 1, None, None)]
    ledger = transactions.open_sales_ledger(spark, target)
    accepted_rows = collect_sorted_tuples(ledger.read(), "transaction_id", "sale_count")
    assert accepted_rows == [(1, 1), (1, 1), (2, 1), (None, 2), (None, 2)]
    quarantined_rows = collect_sorted_tuples(
        ledger.set_aside(), "transaction_id", "source_rows"
    )
    assert quarantined_rows == [(1, 2), (1, 2), (3, 2), (3, 2)]


def test_invalid_uploads_are_quarantined_once(spark, run_roughly):
    rejects_df = VectorTable(
        spark, run_roughly(vectors.stream_upsert_uploads)
    ).rejects()
    assert collect_sorted_tuples(rejects_df, "upload_id") == [
        (n,) for n in (3, 10, 11, 12, 13, 14, 15, 16)
    ]


def test_only_unmatched_rows_stay_pending_and_rejects_record_reason(spark, run_roughly):
    table = VectorTable(spark, run_roughly(vectors.stream_product_vectors))
    pending_df = vectors.get_pending_products_table(table).read()
    assert collect_sorted_tuples(pending_df, "product_id") == [
        (12,),
        (96,),
        (97,),
        (98,),
    ]
    assert dict(collect_sorted_tuples(table.rejects().groupBy("reason").count())) == {
        "null_text": 2,
        "null_price": 1,
        "embed_failed": 5,
        "outdated_text": 2,
    }


def test_running_stream_upserts_only_stores_in_new_file(spark, tmp_path):
    source_dir = write_warehouse(tmp_path, **BASELINE_TABLES)
    table = VectorTable(spark)
    job = transactions.stream_store_logistics_vectors
    trigger = Pace(interval="1 second")

    def wait_for_version(version):
        deadline = time.monotonic() + 120
        while (
            table.version() < version
            and not future.done()
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, spark, source_dir, table.path, trigger)
        try:
            wait_for_version(1)
            append_table_file(
                source_dir,
                "store_transactions",
                [make_sale(1, 2, 7, 10, 1, "2023-01-01")],
            )
            wait_for_version(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    records = collect_sorted_tuples(future.result(), "record_id", "total_transactions")
    assert records == [("1", 3), ("2", 2)]
    assert [counts["written"] for counts in table.history().values()] == [2, 1]


def test_streams_from_catalog_table(spark, awkward):
    read_table(spark, awkward, "vector_uploads").write.saveAsTable("upload_log")
    catalog = CatalogWarehouse(spark, {"vector_uploads": "default.upload_log"})
    records = collect_dicts(vectors.stream_upsert_uploads(spark, catalog))
    assert_same_rows(records, run_sql(awkward, sql.STREAM_UPSERT_UPLOADS))
