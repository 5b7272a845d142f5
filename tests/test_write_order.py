"""Tests that jobs and uploads sharing an index are last-write-wins, even across log replays."""

import json

import pytest

from tablevec.plans.index import maintenance, reports, uploads
from tablevec.plans.refresh import jobs
from tablevec.plans.refresh.cycle import maintain_shared_index
from tablevec.plans.stages.loading import catch_up_uploads
from tablevec.sinks.vector_table import VectorTable
from tablevec.streaming.vectors import stream_upsert_uploads
from tests.support import (
    append_table_file,
    get_physical_plan,
    collect_sorted_tuples,
    vector,
    write_warehouse,
)
from tests.warehouses import BASELINE_TABLES

UPLOAD_LOG = [
    (1, "logistics", "1", vector(101), "{}", "2024-01-01"),
    (2, "logistics", "99", vector(102), "{}", "2024-01-01"),
    (3, "default", "7", vector(103), "{}", "2024-01-01"),
    (4, "logistics", "1", vector(104), "{}", "2024-08-01"),
]


@pytest.fixture
def folder(tmp_path):
    return write_warehouse(
        tmp_path / "tables", **BASELINE_TABLES | {"vector_uploads": UPLOAD_LOG}
    )


@pytest.fixture
def table(spark, folder):
    table = VectorTable(spark)
    uploads.upsert_vector_uploads(spark, folder, table.path)
    return table


def read_first_vector_elements(table, namespace="logistics"):
    return dict(
        collect_sorted_tuples(
            table.read([namespace]).selectExpr("record_id", "vector_values[0] AS x")
        )
    )


def test_replay_does_not_undo_refresh_or_pruning(spark, folder, table):
    jobs.store_logistics_vectors(spark, folder, table.path)
    maintenance.prune_stale_records(spark, folder, table.path)
    uploads.upsert_vector_uploads(spark, folder, table.path)
    stream_upsert_uploads(spark, folder, table.path)
    assert read_first_vector_elements(table) == {"1": 3, "2": 1}

    newer_uploads = [
        (n, "logistics", key, vector(n), "{}", "2999-01-01")
        for n, key in [(5, "1"), (6, "99")]
    ]
    append_table_file(folder, "vector_uploads", newer_uploads)
    for pending_count in (2, 0):
        version = table.version()
        summary_rows = collect_sorted_tuples(
            catch_up_uploads(spark, folder, table.path)
        )
        assert summary_rows[1] == ("logistics", 5, pending_count, pending_count > 0)
        assert table.version() == version + (pending_count > 0)
    assert read_first_vector_elements(table) == {"1": 5, "2": 1, "99": 6}


def test_merge_keeps_refreshed_record_over_older_default_namespace_record(
    spark, folder, table
):
    jobs.salesrep_vectors(spark, folder, table.path)
    refreshed = read_first_vector_elements(table, "salespersonnel-data")
    maintenance.merge_default_namespaces(spark, folder, table.path)
    uploads.upsert_vector_uploads(spark, folder, table.path)
    assert (
        "7" in refreshed
        and read_first_vector_elements(table, "salespersonnel-data") == refreshed
    )
    assert read_first_vector_elements(table, "default") == {}


def test_replay_does_not_undo_rollback(spark, folder, table):
    maintenance.roll_back_index(spark, folder, table.path)
    uploads.upsert_vector_uploads(spark, folder, table.path)
    assert read_first_vector_elements(table) == {"1": 101, "99": 102}


def test_repeated_maintenance_preserves_uploads_at_or_after_run_time(spark, folder):
    table = VectorTable(spark)
    for _ in range(2):
        maintain_shared_index(spark, folder, table.path, run_time="2024-08-01")
        assert read_first_vector_elements(table) == {"1": 104, "2": 1}


def test_repeated_refreshes_keep_single_scan_reads_and_do_not_duplicate_rejects(
    spark, folder, table
):
    for _ in range(5):
        jobs.store_logistics_vectors(spark, folder, table.path)
    plan = get_physical_plan(table.read(["logistics"]))
    assert "Join" not in plan and plan.count("FileScan") == 1
    assert read_first_vector_elements(table) == {"1": 3, "2": 1, "99": 102}
    assert table.rejects().count() == 1


def test_unusual_but_valid_metadata_is_parsed_and_preserved_verbatim(spark, tmp_path):
    extra_fields = '"x":{"a":1,"a":2},"big":' + "1234567" * 6 + ',"huge":1e999'
    upload = (
        1,
        "product_descriptions_2024",
        "1",
        vector(1),
        f'{{"price":2,{extra_fields}}}',
        "2024-01-01",
    )
    folder = write_warehouse(tmp_path, **BASELINE_TABLES | {"vector_uploads": [upload]})
    assert collect_sorted_tuples(
        uploads.validate_vector_uploads(spark, folder), "verdict"
    ) == [("ok",)]
    assert collect_sorted_tuples(reports.coerce_metadata_numbers(spark, folder)) == [
        (1, "price", 2, False)
    ]
    table = VectorTable(spark)
    maintenance.refresh_product_metadata(spark, folder, table.path)
    stored_json = table.read().first().metadata_json
    assert stored_json.endswith(f",{extra_fields}}}") and "product_name" in json.loads(
        stored_json
    )
