"""Tests for KeyedTable, VectorTable, and backup and restore."""

import json
import struct
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from tablevec.operators.records import RECORD_KEY
from tablevec.plans.index.sql import EXPORT_RESTORE_INDEX
from tablevec.plans.index.transfer import export_restore_index
from tablevec.plans.index.uploads import get_live_records
from tablevec.sinks import keyed_table
from tablevec.sinks.backup import export_records, restore_records
from tablevec.sinks.keyed_table import KeyedTable
from tablevec.sinks.vector_table import VectorTable, compute_run_counts
from tablevec.sources.warehouse import ParquetWarehouse, read_table
from tablevec.storage import (
    create_document,
    resolve_output_folder,
    read_document,
    get_shared_root,
)
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)
from tests.warehouses import EDGE_CASE_TABLES

SCHEMA = "area string, id int, value string"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), SCHEMA, ["area", "id"], partition_by="area")


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA).coalesce(1)


def test_upsert_updates_inserts_and_preserves_unmatched_rows(table, rows):
    table.apply(
        rows(("a", 1, "old"), ("a", 2, "old"), ("a", None, "old"), ("b", 1, "old"))
    )
    snapshot_df = table.read()
    table.apply(rows(("a", 2, None), ("a", 3, "new"), ("a", None, "new")))
    assert collect_sorted_tuples(table.read(["a"]), "id", "value") == [
        (1, "old"),
        (2, None),
        (3, "new"),
        (None, "new"),
    ]
    assert collect_sorted_tuples(table.read(["b", "unknown"])) == [("b", 1, "old")]
    assert collect_sorted_tuples(snapshot_df, "value") == [("old",)] * 4


def test_deleted_keys_can_be_reinserted_and_partitions_overwritten(table, rows):
    table.apply(
        rows(("a", 1, "old"), ("b", 1, "old"), ("c", 1, "old"), ("d", 1, "old"))
    )
    table.delete(rows(("a", 1, None), ("b", 1, None)))
    table.apply(rows(("a", 1, "back")))
    table.replace(rows(("c", 2, "only")), ["c", "d"])
    assert collect_sorted_tuples(table.read()) == [("a", 1, "back"), ("c", 2, "only")]


def test_partition_pruning_handles_arbitrary_partition_values(table, rows):
    partitions = [
        "2024",
        "02024",
        "a",
        "A",
        "a\n",
        "trial/run 1",
        "..",
        "_aside",
        "é*" * 300,
    ]
    table.apply(rows(*[(partition, 1, "x") for partition in partitions]))
    for partition in partitions:
        assert len(table.read([partition]).inputFiles()) == 1
        assert collect_sorted_tuples(table.read([partition])) == [(partition, 1, "x")]


def test_failed_and_uncommitted_writes_are_not_visible(table, rows):
    table.apply(rows(("a", 1, "old")), {"run": 1})
    table.stage(rows(("a", 1, "staged")))
    failing_df = rows(("a", 1, "")).withColumn("value", raise_error("disk on fire"))
    with pytest.raises(Exception, match="disk on fire"):
        table.apply(failing_df, {"run": 2})
    assert collect_sorted_tuples(table.read()) == [("a", 1, "old")]
    assert table.has_reached({"run": 1}) and not table.has_reached({"run": 2})
    assert len(table.folders_in_use()) == 1


def test_appends_do_not_rewrite_files_until_compaction(table, rows, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_APPENDS", 2)
    table.apply(rows(("a", 1, "old"), ("a", None, "old"), ("b", 1, "old")))
    initial_files = table.read().inputFiles()
    unmodified_files = table.read(["b"]).inputFiles()
    for i, value in enumerate(["first", "second", "third", "fourth"]):
        table.apply(rows(("a", None, value)), mode="append")
        assert collect_sorted_tuples(table.read()) == [
            ("a", 1, "old"),
            ("a", None, value),
            ("b", 1, "old"),
        ]
        assert (set(initial_files) <= set(table.read().inputFiles())) == (i < 2)
        assert ("Join" in get_physical_plan(table.read())) == (i != 2)
    table.compact()
    assert (
        "Join" not in get_physical_plan(table.read())
        and len(table.folders_in_use()) == 2
    )
    assert table.read(["b"]).inputFiles() == unmodified_files


def test_concurrent_write_raises_without_data_loss(spark, table, rows, monkeypatch):
    table.apply(rows(("a", 1, "first")))
    table.apply(rows(("a", 2, "first")))
    other_writer = KeyedTable(spark, table.path, SCHEMA, table.key, "area")
    original_stage = table.stage

    def stage_with_concurrent_write(changes):
        other_writer.apply(rows(("a", 1, "second")))
        return original_stage(changes)

    monkeypatch.setattr(table, "stage", stage_with_concurrent_write)
    with pytest.raises(RuntimeError, match="another writer"):
        table.compact()
    assert collect_sorted_tuples(table.read()) == [
        ("a", 1, "second"),
        ("a", 2, "first"),
    ]


def test_create_document_does_not_overwrite(spark, tmp_path):
    path = f"{tmp_path}/a b/note.json"
    assert [create_document(spark, path, {"é": n}) for n in (1, 2)] == [True, False]
    assert read_document(spark, path) == {"é": 1}


def test_working_directories_require_shared_storage(spark, configured, tmp_path):
    get_shared_root(spark)
    with configured({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with configured({"spark.checkpoint.dir": str(tmp_path)}):
            assert resolve_output_folder(spark, None, "index").startswith(
                f"file:{tmp_path}/"
            )
    yarn_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=yarn_context, conf={}))


@pytest.mark.parametrize("settings", [{"dimension": 8}, {"metric": "euclidean"}])
def test_vector_table_rejects_mismatched_settings(spark, tmp_path, settings):
    VectorTable(spark, str(tmp_path))
    with pytest.raises(ValueError, match="1536"):
        VectorTable(spark, str(tmp_path), **settings)


def test_merge_is_order_independent_and_idempotent(spark, awkward):
    uploads_df = read_table(spark, awkward, "vector_uploads")
    table = VectorTable(spark)
    table.merge(uploads_df.filter("upload_id % 2 = 0"))
    table.merge(uploads_df.filter("upload_id % 2 = 1"))
    files = sorted(table.read().inputFiles())
    version = table.version()
    fetched, rejected, superseded, written = compute_run_counts(
        table.merge(uploads_df)
    ).first()
    assert (fetched, rejected, superseded, written) == (
        uploads_df.count(),
        8,
        fetched - 8,
        0,
    )
    assert (sorted(table.read().inputFiles()), table.version()) == (files, version)
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(
        get_live_records(uploads_df), *table.read().columns
    )
    assert dict(collect_sorted_tuples(table.rejects(), "upload_id", "reason")) == {
        3: "non_finite",
        10: "no_namespace",
        11: "no_namespace",
        12: "no_id",
        13: "no_vector",
        14: "bad_dimension",
        15: "non_finite",
        16: "no_vector",
    }


@pytest.fixture
def export(spark, awkward, tmp_path):
    records_df = get_live_records(read_table(spark, awkward, "vector_uploads"))
    export_records(records_df, f"{tmp_path}/export", 1536, "cosine")
    return records_df, Path(tmp_path, "export")


def test_backup_round_trip_is_bit_exact(spark, export):
    records_df, export_dir = export
    uploads_by_id = {upload[0]: upload for upload in EDGE_CASE_TABLES["vector_uploads"]}
    expected = [
        uploads_by_id[upload_id][1:5]
        for (upload_id,) in collect_sorted_tuples(records_df, "upload_id")
    ]
    table = restore_records(spark, str(export_dir))
    restored = collect_sorted_tuples(
        table.records(), *RECORD_KEY, "vector_values", "metadata_json"
    )

    def pack_vectors(rows):
        return {
            (namespace, key): (struct.pack("1536d", *v), metadata)
            for namespace, key, v, metadata in rows
        }

    assert pack_vectors(restored) == pack_vectors(expected)
    lines = [
        line for file in export_dir.glob("records/*/*.json") for line in file.open("rb")
    ]
    assert {tuple(json.loads(line)) for line in lines} == {("id", "values", "metadata")}


@pytest.mark.parametrize(
    "line, complaint",
    [
        (
            json.dumps({"id": "1", "values": [1] * 1536, "metadata": None}),
            "should have 2 records",
        ),
        (json.dumps({"id": "5", "values": [1], "metadata": None}), "bad_dimension"),
        ('{"id": "5", "val', "Malformed|FAILED_READ_FILE"),
    ],
    ids=["surplus", "short", "cut"],
)
def test_restore_of_corrupt_backup_commits_nothing(
    spark, export, tmp_path, line, complaint
):
    # Add a synthetic line to simulate a corrupt backup.
    Path(export[1], "records/folder=logistics/extra.json").write_text(line)
    with pytest.raises(Exception, match=complaint):
        restore_records(spark, str(export[1]), f"{tmp_path}/restored")
    assert VectorTable(spark, f"{tmp_path}/restored").version() == 0


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_backup_scans_upload_log_once(request, spark, tmp_path, tables):
    source_dir = request.getfixturevalue(tables)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    class CountingWarehouse(ParquetWarehouse):
        def table(self, name):
            df = super().table(name)
            return df.mapInArrow(count_rows, df.schema)

    restored_df = export_restore_index(
        spark, CountingWarehouse(spark, source_dir), str(tmp_path)
    )
    assert_same_rows(
        collect_dicts(restored_df), run_sql(source_dir, EXPORT_RESTORE_INDEX)
    )
    assert rows_read.value == read_table(spark, source_dir, "vector_uploads").count()
