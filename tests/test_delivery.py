"""Tests for delivering records to an external store."""

import os
from collections import Counter, defaultdict
from operator import itemgetter

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tablevec.plans import sql
from tablevec.plans.index import transfer
from tablevec.plans.index.sql import UPSERT_VECTOR_UPLOADS
from tablevec.plans.stages.loading import list_upload_calls
from tablevec.sinks.delivery import Delivery, DeliveryError, summarize_calls
from tests.fakes import FakeStore
from tests.support import (
    assert_same_rows,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)

UNVALIDATED_RECORDS_SQL = f"""
SELECT namespace_name, record_id, upload_id, NOT {sql.is_storable("vector_values")} AS is_bad,
       if(is_bad, 'dead_letter', 'delivered') AS delivery,
       CASE WHEN NOT is_bad THEN {sql.norm("vector_values")} END AS norm
FROM {sql.latest_per_record(sql.UPLOADS_WITH_KEYS)}
"""


@pytest.fixture
def records(spark):
    """Return 250 records, of which the 121st has a vector that is too long."""
    return spark.range(250).selectExpr(
        "'a' AS namespace_name",
        "lpad(id, 3, '0') AS record_id",
        "id AS upload_id",
        "array_repeat(double(id), if(id = 120, 3, 2)) AS vector_values",
        "string(NULL) AS metadata_json",
    )


@pytest.fixture
def store(tmp_path):
    return FakeStore(tmp_path / "the store", dimension=2)


@pytest.fixture
def connect(tmp_path):
    return FakeStore(tmp_path / "full-sized store").connect


@pytest.fixture
def delivery(spark, tmp_path, store):
    return Delivery(spark, str(tmp_path), store.connect, senders=1)


def count_delivery_outcomes(delivery):
    return dict(
        collect_sorted_tuples(delivery.report.read().groupBy("delivery").count())
    )


def test_continue_policy_skips_only_rejected_batch(spark, delivery, store, records):
    calls = collect_sorted_tuples(
        summarize_calls(delivery.send(records, "continue")),
        "batch_size",
        "status",
        "error",
    )
    error = "ValueError: record '120' needs 2 finite values"
    assert calls == [
        (50, "delivered", None),
        (100, "delivered", None),
        (100, "failed", error),
    ]
    stored_records = store.records()
    delivery.send(records, "continue")
    assert len(stored_records) == 150 and store.records() == stored_records


def test_raise_policy_propagates_store_error_and_persists_report(
    spark, delivery, store, records
):
    with pytest.raises(DeliveryError, match="record '120' needs 2 finite values"):
        delivery.send(records)
    assert count_delivery_outcomes(delivery) == {
        "delivered": 100,
        "failed": 100,
        "unsent": 50,
    }
    assert len(store.records()) == 100


def test_resume_sends_only_undelivered_records(
    spark, tmp_path, delivery, store, records
):
    delivery.send(records, "stop")
    assert count_delivery_outcomes(delivery) == {
        "delivered": 100,
        "failed": 100,
        "unsent": 50,
    }
    restarted = Delivery(spark, str(tmp_path), store.connect)
    assert restarted.resume(records).count() == 150
    assert count_delivery_outcomes(restarted) == {"delivered": 249, "dead_letter": 1}
    assert store.upsert_count() == 249
    assert collect_sorted_tuples(
        restarted.dead_letters.read(), "record_id", "vector_values", "error"
    ) == [("120", [120] * 3, "ValueError: record '120' needs 2 finite values")]


def test_resume_resends_repaired_or_changed_records(delivery, records):
    delivery.resume(records)
    changed_df = records.withColumns(
        {
            "vector_values": F.slice("vector_values", 1, 2),
            "metadata_json": when(col("upload_id") == 7, ""),
        }
    )
    assert collect_sorted_tuples(delivery.resume(changed_df), "record_id") == [
        ("007",),
        ("120",),
    ]
    assert count_delivery_outcomes(delivery) == {"delivered": 250}
    assert delivery.dead_letters.read().isEmpty()


def test_outage_does_not_create_dead_letters(spark, tmp_path, records):
    class UnreachableClient:
        def upsert(self, vectors, namespace):
            raise ConnectionRefusedError("no route")

    delivery = Delivery(spark, str(tmp_path), UnreachableClient, senders=1)
    with pytest.raises(DeliveryError, match="no route"):
        delivery.resume(records)
    assert count_delivery_outcomes(delivery) == {"failed": 100, "unsent": 150}


def test_crashed_task_is_retried_without_data_loss_or_duplicates(
    spark, tmp_path, store, records
):
    class CrashingClient:
        def upsert(self, vectors, namespace):
            store.upsert(vectors, namespace)
            if TaskContext.get().attemptNumber() == 0:
                os._exit(1)

    delivery = Delivery(spark, str(tmp_path), CrashingClient, senders=1)
    delivery.send(records.filter("upload_id != 120"))
    assert count_delivery_outcomes(delivery) == {"delivered": 249}
    assert store.upsert_count() == 100 + 249
    assert len(store.records()) == 249


def test_client_receives_padded_vectors_and_is_closed(spark, tmp_path, records):
    class RecordingClient:
        def upsert(self, vectors, namespace):
            self.seen = (namespace, vectors)

        def close(self):
            (tmp_path / "seen").write_text(repr(self.seen))

    single_record_df = records.filter("upload_id = 1").selectExpr(
        "*", "3 AS slot_count"
    )
    Delivery(spark, str(tmp_path), RecordingClient, senders=1).send(single_record_df)
    expected = ("a", [{"id": "001", "values": [1.0, 1.0, 0.0], "metadata": {}}])
    assert (tmp_path / "seen").read_text() == repr(expected)


def test_live_records_are_delivered_once_in_full_batches(spark, sample, connect):
    received = collect_dicts(
        transfer.upload_in_batches(spark, sample, connect, batch_size=4)
    )
    expected = run_sql(
        sample, f"SELECT * EXCLUDE slot_0 FROM ({UPSERT_VECTOR_UPLOADS})"
    )
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in received], expected
    )
    batch_sizes = Counter(row["batch_id"] for row in received)
    assert all(
        batch_sizes[row["batch_id"]] == row["batch_size"] <= 4 for row in received
    )
    batches = {
        (row["sender_id"], row["namespace_name"], row["batch_id"]) for row in received
    }
    partial_batches = [
        (sender, namespace)
        for sender, namespace, batch_id in batches
        if batch_sizes[batch_id] < 4
    ]
    assert len(batches) == len(batch_sizes) and len(partial_batches) == len(
        set(partial_batches)
    )


def test_batch_fails_iff_it_contains_invalid_record(spark, awkward, connect):
    rows = collect_dicts(
        transfer.upload_error_policies(spark, awkward, connect, batch_size=2)
    )
    record_key = itemgetter("namespace_name", "record_id", "is_bad")
    expected_keys = set(map(record_key, run_sql(awkward, UNVALIDATED_RECORDS_SQL)))
    assert Counter(map(record_key, rows)) == dict.fromkeys(expected_keys, 3)
    has_invalid_record = defaultdict(
        bool, {row["batch_id"]: True for row in rows if row["is_bad"]}
    )
    for row in rows:
        assert row["run_failed"] == (row["error_policy"] == "raise")
        if row["batch_id"] is None:
            assert row["delivery"] == "unsent" and row["error_policy"] != "continue"
        else:
            assert row["delivery"] == (
                "failed" if has_invalid_record[row["batch_id"]] else "delivered"
            )
    calls = collect_dicts(list_upload_calls(spark, awkward, connect))
    assert sum(call["batch_size"] for call in calls) == len(expected_keys)
    assert all((call["status"] == "failed") == bool(call["error"]) for call in calls)


def test_dead_letters_match_invalid_records(spark, awkward, connect):
    rows = collect_dicts(transfer.resume_failed_upload(spark, awkward, connect))
    assert all((row.pop("delivered_in_run") in (1, 2)) != row["is_bad"] for row in rows)
    assert_same_rows(rows, run_sql(awkward, UNVALIDATED_RECORDS_SQL))
