"""Tests for keeping an external store in sync with the index."""

import json

import pytest

from tablevec.operators.joins import BROADCAST_LIMIT_SETTING
from tablevec.plans.index import maintenance, transfer
from tablevec.plans.index.reconciliation import (
    reconcile_external_store,
    get_findings_table,
)
from tablevec.plans.refresh import jobs, runs
from tablevec.sinks.delivery import Delivery, DeliveryError
from tablevec.sinks.store_client import Metadata
from tablevec.sinks.vector_table import VectorTable
from tablevec.sources import external
from tests.fakes import FakeStore
from tests.support import (
    get_physical_plan,
    collect_dicts,
    collect_sorted_tuples,
    vector,
)


@pytest.fixture
def store(tmp_path):
    return FakeStore(tmp_path / "store")


@pytest.fixture
def places(tmp_path, store):
    return {
        "index": f"{tmp_path}/index",
        "output": f"{tmp_path}/sent",
        "connect": store.connect,
    }


def assert_store_matches_index(spark, store, index_path):
    assert store.records() == {
        (row["namespace_name"], row["record_id"]): {
            "id": row["record_id"],
            "values": row["vector_values"],
            "metadata": json.loads(row["metadata_json"]),
        }
        for row in collect_dicts(VectorTable(spark, index_path).records())
    }


def test_store_matches_index_after_initial_refresh_prune_and_sync(
    spark, hand_worked, store, places
):
    class DeleteDeniedStore(FakeStore):
        def delete(self, ids, namespace):
            raise PermissionError("read-only key")

    runs.refresh_external_store(spark, hand_worked, **places)
    assert store.settings() == {"dimension": 1536, "metric": "cosine"}
    assert len(store.records()) == 9

    jobs.salesrep_vectors(spark, hand_worked, places["index"], fanout=False)
    calls_df = transfer.sync_external_store(spark, hand_worked, **places)
    assert collect_sorted_tuples(calls_df, "namespace_name", "batch_size") == [
        ("salespersonnel-data", 1)
    ]

    maintenance.prune_stale_records(spark, hand_worked, places["index"])
    with pytest.raises(DeliveryError, match="read-only key"):
        delete_denied_kwargs = places | {
            "connect": DeleteDeniedStore(store.folder).connect
        }
        transfer.sync_external_store(spark, hand_worked, **delete_denied_kwargs)
    calls_df = transfer.sync_external_store(spark, hand_worked, **places)
    assert collect_sorted_tuples(calls_df, "namespace_name", "status") == [
        ("segmentcriteria", "deleted")
    ]
    assert transfer.sync_external_store(spark, hand_worked, **places).isEmpty()
    assert_store_matches_index(spark, store, places["index"])


def test_upload_rejects_index_with_mismatched_settings(spark, hand_worked, store):
    store.create(768, "cosine")
    with pytest.raises(ValueError, match="768"):
        transfer.upload_in_batches(spark, hand_worked, store.connect)
    assert store.upsert_count() == 0


def test_single_job_can_write_to_custom_namespace(spark, hand_worked, store, places):
    with pytest.raises(ValueError, match="only one"):
        runs.refresh_external_store(spark, hand_worked, namespace="trial", **places)
    runs.refresh_external_store(
        spark, hand_worked, only=["logistics"], namespace="trial", **places
    )
    assert sorted(store.records()) == [("trial", "1"), ("trial", "2")]


def test_reconcile_detects_and_repairs_only_drifted_records(
    spark, hand_worked, store, places, monkeypatch
):
    class UnreadableStore(FakeStore):
        def fetch(self, ids, namespace):
            raise ConnectionError("no route")

    monkeypatch.setattr(external, "_PAGES_PER_RANGE", 1)
    runs.refresh_external_store(spark, hand_worked, **places)
    stored_records = store.records()
    product_namespace = "product_descriptions_2024"
    logistics_1 = stored_records["logistics", "1"]
    logistics_2 = stored_records["logistics", "2"]
    product = stored_records[product_namespace, "1"]
    equivalent_metadata = dict(reversed(logistics_1["metadata"].items())) | {
        "region_id": 10.0
    }
    store.upsert(
        [
            logistics_1 | {"metadata": equivalent_metadata},
            logistics_2 | {"metadata": {"region_id": "10"}},
        ],
        "logistics",
    )
    store.upsert([product | {"values": vector(3, 4)}], product_namespace)
    store.delete(["4"], product_namespace)
    store.upsert([logistics_1], "stray")
    calls_before = len(store.log())
    with pytest.raises(Exception, match="no route"):
        reconcile_external_store(
            spark, hand_worked, UnreadableStore(store.folder).connect, places["index"]
        )
    assert len(store.log()) == calls_before

    upserts_before = store.upsert_count()
    reconcile_external_store(spark, hand_worked, batch_size=2, **places)
    findings_df = get_findings_table(spark, places["output"]).read()
    assert [
        row[:3]
        for row in collect_sorted_tuples(findings_df.filter("finding != 'equal'"))
    ] == [
        ("logistics", "2", "metadata_differs"),
        (product_namespace, "1", "vector_differs"),
        (product_namespace, "4", "missing"),
        ("stray", "1", "extra"),
    ]
    assert (findings_df.count(), store.upsert_count()) == (10, upserts_before + 3)
    assert_store_matches_index(spark, store, places["index"])
    rerun_df = reconcile_external_store(spark, hand_worked, **places)
    assert collect_sorted_tuples(rerun_df, "finding") == [("equal",)] * 9


def test_large_repair_selects_records_without_sorting_index(
    spark, hand_worked, store, places, configured, monkeypatch
):
    jobs.product_vectors(spark, hand_worked, places["index"])
    original_send, plans = Delivery.send, []

    def spy_send(delivery, records):
        plans.append(get_physical_plan(records))
        return original_send(delivery, records)

    monkeypatch.setattr(Delivery, "send", spy_send)
    with configured(
        {BROADCAST_LIMIT_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        reconcile_external_store(spark, hand_worked, **places)
    assert ["Sort" in plan for plan in plans] == [False]
    assert store.upsert_count() == 2
    assert_store_matches_index(spark, store, places["index"])


@pytest.mark.parametrize("text", [None, "", "{", "[1]", '{"a": NaN}', "{} {}"])
def test_invalid_metadata_is_sent_as_empty_object(text):
    assert (Metadata(text), Metadata(text).text) == ({}, text)
