"""Tests for the record builder, the five vector jobs, and the refresh and maintenance runs."""

import json

import pytest

from tablevec.operators.embedding import HashingEmbedder, ModelEmbedder
from tablevec.operators.records import RECORD_KEY, RecordLayout, vectorize
from tablevec.plans.index import maintenance, reports
from tablevec.plans.index.transfer import export_restore_index
from tablevec.plans.index.uploads import upsert_vector_uploads
from tablevec.plans.products.search import cosine_top_k
from tablevec.plans.refresh import jobs, runs
from tablevec.plans.refresh.any_table import vectorize_any_table
from tablevec.plans.refresh.incremental import update_logistics_totals
from tablevec.plans.stages.fetching import sorted_segment_members
from tablevec.plans.stages.sql import SORTED_SEGMENT_MEMBERS
from tablevec.plans.stores.profiles import (
    backfill_store_feature_history,
    open_feature_history,
)
from tablevec.sinks.keyed_table import KeyedTable
from tablevec.sinks.vector_table import VectorTable
from tablevec.sources.warehouse import open_warehouse, read_table
from tests.support import (
    append_table_file,
    get_physical_plan,
    collect_dicts,
    run_sql,
    reference_hashed_counts,
    collect_sorted_tuples,
    unit,
    vector,
    write_warehouse,
)
from tests.warehouses import EDGE_CASE_TABLES, BASELINE_TABLES, NAN, make_sale


def embedding(text, dimension=1536):
    return unit(reference_hashed_counts(text, dimension)).tolist()


def test_refresh_writes_expected_vectors_to_all_namespaces(
    spark, hand_worked, tmp_path
):
    counts = runs.refresh_all_namespaces(spark, hand_worked, str(tmp_path))
    assert collect_sorted_tuples(counts) == [
        ("logistics", 3, 1, 0, 2),
        ("product_descriptions_2024", 4, 2, 0, 2),
        ("salespersonnel-data", 2, 1, 0, 1),
        ("segmentcriteria", 3, 0, 1, 2),
        ("store-segmentation", 2, 0, 0, 2),
    ]
    table = VectorTable(spark, str(tmp_path))
    bounds = [10, 100, 1, 0, 2, 3, 4, 5, 30]
    assert collect_sorted_tuples(table.records(), *RECORD_KEY, "vector_values") == [
        ("logistics", "1", vector(3, 20, 6, 10)),
        ("logistics", "2", vector(1, 50, 5, 10)),
        ("product_descriptions_2024", "1", embedding("salted corn chips")),
        ("product_descriptions_2024", "4", embedding("piña")),
        ("salespersonnel-data", "7", vector(480, 12, 3, 40)),
        ("segmentcriteria", "111", bounds + embedding("Retail Small")[:1527]),
        ("segmentcriteria", "None", [0] * 9 + embedding("Wholesale None")[:1527]),
        ("store-segmentation", "1", vector(40, 3, 20, 2, 250, 5000)),
        ("store-segmentation", "2", vector(50, 1, 50, 1, 250, 5000)),
    ]
    assert collect_sorted_tuples(table.rejects(), *RECORD_KEY, "stage", "reason") == [
        ("logistics", "3", "vector", "non_finite"),
        ("product_descriptions_2024", "2", "input", "null_text"),
        ("product_descriptions_2024", "3", "input", "null_price"),
        ("salespersonnel-data", "9", "vector", "non_finite"),
    ]
    metadata = json.loads(
        table.read().filter("record_id = 'None'").first().metadata_json
    )
    assert (metadata["subsegment_name"], metadata["vac_min"], len(metadata)) == (
        None,
        0,
        13,
    )

    before = collect_sorted_tuples(table.read())
    runs.refresh_all_namespaces(spark, hand_worked, str(tmp_path))
    assert collect_sorted_tuples(table.read()) == before
    runs.resume_stopped_refresh(spark, hand_worked, f"{tmp_path}/drill")
    resumed_table = VectorTable(spark, f"{tmp_path}/drill")
    assert collect_sorted_tuples(resumed_table.read()) == before
    assert (resumed_table.version(), len(list(tmp_path.glob("drill/data/*")))) == (5, 6)


def test_salesrep_vectors_without_fanout_in_custom_namespace(spark, hand_worked):
    reps_df = jobs.salesrep_vectors(spark, hand_worked, namespace="true", fanout=False)
    assert collect_sorted_tuples(reps_df) == [
        ("true", "7", 160, 4, 3, 40, 1536, 0, "Rep7", 10)
    ]


@pytest.mark.parametrize(
    "job", [cosine_top_k, reports.metadata_key_profile, export_restore_index]
)
def test_stored_index_and_upload_log_give_same_results(spark, awkward, tmp_path, job):
    with pytest.raises(FileNotFoundError, match="no vector table"):
        job(spark, awkward, index=str(tmp_path))
    upsert_vector_uploads(spark, awkward, str(tmp_path))
    assert collect_sorted_tuples(
        job(spark, awkward, index=str(tmp_path))
    ) == collect_sorted_tuples(job(spark, awkward))


def test_product_vectors_embed_full_text_and_preserve_metadata(spark, awkward):
    valid_products = sorted(
        (str(p[0]), *p[1:])
        for p in EDGE_CASE_TABLES["products"]
        if p[0] not in (2, 3, 6, 7, -11)
    )
    assert collect_sorted_tuples(
        jobs.product_vectors(spark, awkward, namespace="2024")
    ) == [
        (
            "2024",
            key,
            name,
            float(price),
            category,
            len(text),
            1536,
            pytest.approx(embedding(text)),
        )
        for key, name, text, price, category in valid_products
    ]


def test_rejected_rule_does_not_supersede_valid_rule_with_same_id(spark, awkward):
    records = collect_dicts(jobs.segment_criteria_vectors(spark, awkward))
    rules = {row["record_id"]: row for row in records}
    assert sorted(rules) == ["111", "3", "4", "6", "None"]
    assert rules["None"]["embedded_text"] == "Wholesale None"
    assert rules["4"]["embedded_text"] == "None None"
    assert (
        rules["4"]["vector_values"]
        == [0] * 6 + [0.1, 0.1, 0] + embedding("None None")[:1527]
    )


def test_vectorize_any_table_keeps_latest_valid_row_per_id(spark, awkward):
    assert collect_sorted_tuples(vectorize_any_table(spark, awkward)) == [
        ("1", 2, 0, "F None", 64, 1, [0, *embedding("F None", 64)[:63]]),
        ("None", 5, 5, "O 2-HIGH", 64, 1, [5, *embedding("O 2-HIGH", 64)[:63]]),
    ]


@pytest.mark.parametrize(
    "layout, complaint",
    [
        (RecordLayout("id", numbers=["x"], order=["y"]), "unknown columns: x, y"),
        (RecordLayout("id", numbers=["id"] * 3, dimension=2), "do not fit"),
        (RecordLayout("id"), "needs a numeric or a text column"),
        (RecordLayout("id", texts=["id"], dimension=4), "gives 8 values"),
    ],
)
def test_invalid_layout_raises_value_error(spark, layout, complaint):
    with pytest.raises(ValueError, match=complaint):
        vectorize(spark.range(1), layout, HashingEmbedder(8))


def test_vectorize_is_independent_of_partitioning_and_counts_all_source_rows(
    spark, awkward
):
    transactions_df = read_table(spark, awkward, "store_transactions")
    layout = RecordLayout(
        "salesrep_id", numbers=["total_value"], metadata=["store_id"], dimension=2
    )
    single_partition_df, multi_partition_df = (
        vectorize(transactions_df.repartition(n), layout) for n in (1, 7)
    )
    assert collect_sorted_tuples(
        single_partition_df.drop("metadata")
    ) == collect_sorted_tuples(multi_partition_df.drop("metadata"))
    assert (
        multi_partition_df.groupBy().sum("source_rows").first()[0]
        == transactions_df.count()
    )


def test_embedding_failure_rejects_only_affected_rows(spark):
    def model(texts):
        return [
            {"good": [1, 2], "short": [1], "broken": [1, NAN]}[text] for text in texts
        ]

    rows = [
        (1, 1, "good"),
        (1, 2, "refused"),
        (2, 1, "short"),
        (3, 1, "broken"),
        (4, 1, None),
    ]
    records_df = vectorize(
        spark.createDataFrame(rows, "id int, at int, text string"),
        RecordLayout("id", texts=["text"], order=["at"], dimension=2),
        ModelEmbedder(model),
    )
    assert collect_sorted_tuples(
        records_df, "record_id", "reason", "detail", "vector_values"
    ) == [
        ("1", "embed_failed", "KeyError: 'refused'", None),
        ("1", None, None, [1, 2]),
        ("2", "bad_dimension", None, None),
        ("3", "non_finite", None, None),
        ("4", "null_text", None, None),
    ]


def test_empty_input_or_failed_audit_leaves_table_unchanged(spark, hand_worked, empty):
    table = jobs.STORE_LOGISTICS.run(spark, hand_worked, None)
    counts = runs.refresh_all_namespaces(spark, empty, table.path, only=["logistics"])
    assert collect_sorted_tuples(counts) == [("logistics", 0, 0, 0, 0)]

    def fail_on_rejects(counts):
        if counts.rejected:
            raise ValueError(f"{counts.rejected} of {counts.fetched} rejected")

    warehouse = open_warehouse(spark, hand_worked)
    with pytest.raises(ValueError, match="1 of 2 rejected"):
        runs.refresh_sequentially(
            warehouse, table, "nightly", [jobs.SALESREPS], audit=fail_on_rejects
        )
    with pytest.raises(ValueError, match="no job writes typo"):
        runs.refresh_all_namespaces(spark, warehouse, table.path, only=["typo"])
    assert (table.version(), table.read().count()) == (1, 2)
    assert table.history() == {
        1: {"fetched": 3, "rejected": 1, "superseded": 0, "written": 2}
    }


def test_incremental_refresh_counts_rows_exactly_once_after_crash(
    spark, tmp_path, monkeypatch
):
    folder = write_warehouse(tmp_path, **BASELINE_TABLES)
    table = VectorTable(spark)
    update_logistics_totals(open_warehouse(spark, folder), table)
    append_table_file(
        folder,
        "store_transactions",
        [make_sale(1, 2, 7, 10, 1, "2023-01-01", "2024-02-01")],
    )
    original_commit = KeyedTable.commit

    def crash_after_vector_commit(self, change, marks, mode):
        if marks:
            raise OSError("power cut")
        return original_commit(self, change, marks, mode)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(KeyedTable, "commit", crash_after_vector_commit)
        update_logistics_totals(open_warehouse(spark, folder), table)
    retry_change, rerun_change = (
        update_logistics_totals(open_warehouse(spark, folder), table) for _ in range(2)
    )
    assert collect_sorted_tuples(retry_change.rows(), "record_id") == [("2",)]
    assert rerun_change.rows().isEmpty()
    stored = collect_sorted_tuples(table.read(), "record_id", "vector_values")
    assert stored == [("1", [3, 20, 6, 10]), ("2", [2, 30, 6, 10])]


def test_incremental_refresh_detects_new_file_with_same_load_time(spark, tmp_path):
    folder = write_warehouse(tmp_path, stores=BASELINE_TABLES["stores"])
    table = VectorTable(spark)
    loads = [(1, "2024-02-01"), (1, "2024-02-01"), (2, "2024-02-02"), (1, "2024-02-02")]
    for store_id, loaded_at in loads:
        append_table_file(
            folder,
            "store_transactions",
            [make_sale(1, store_id, 7, 10, 1, "2024-01-01", loaded_at)],
        )
        change = update_logistics_totals(open_warehouse(spark, folder), table)
        assert collect_sorted_tuples(change.rows(), "record_id") == [(str(store_id),)]
    stored = collect_sorted_tuples(table.read(), "record_id", "vector_values")
    assert stored == [("1", [3, 10, 3, 10]), ("2", [1, 10, 1, 10])]


def test_backfill_overwrites_only_requested_month(spark, hand_worked, empty, tmp_path):
    backfill_store_feature_history(spark, hand_worked, str(tmp_path))
    backfill_store_feature_history(spark, empty, str(tmp_path), "2024-02", "2024-02")
    history = open_feature_history(spark, str(tmp_path))
    assert {
        str(day) for (day,) in collect_sorted_tuples(history.read(), "month_end")
    } == {
        "2024-01-31",
        "2024-03-31",
    }
    assert history.read(["2024-03-31"]).count() == 3


@pytest.mark.parametrize(
    "repair",
    [
        maintenance.prune_stale_records,
        maintenance.merge_default_namespaces,
        maintenance.refresh_product_metadata,
        maintenance.roll_back_index,
    ],
)
def test_repair_commits_once_and_is_idempotent(spark, awkward, tmp_path, repair):
    table = VectorTable(spark, str(tmp_path))
    for _ in range(2):
        repair(spark, awkward, table.path)
        assert table.version() == 2


def test_pruned_table_matches_records_reported_as_retained(spark, awkward, tmp_path):
    outcomes_df = maintenance.prune_stale_records(spark, awkward, str(tmp_path))
    retained_keys = collect_sorted_tuples(
        outcomes_df.filter("outcome != 'deleted'"), *RECORD_KEY
    )
    assert (
        collect_sorted_tuples(VectorTable(spark, str(tmp_path)).read(), *RECORD_KEY)
        == retained_keys
    )


def test_segment_hierarchy_is_sorted_and_includes_parents_without_children(
    spark, awkward
):
    members = collect_dicts(sorted_segment_members(spark, awkward))
    assert members == run_sql(awkward, SORTED_SEGMENT_MEMBERS)


def test_vectorize_deduplicates_before_building_records(spark):
    source_df = spark.range(100).selectExpr(
        "id % 2 AS key", "id AS features", "-id AS reason"
    )
    layout = RecordLayout(
        "key", ["features"], metadata=["reason"], order=["features"], dimension=1
    )
    records_df = vectorize(source_df, layout).select(
        "record_id", "vector_values", "metadata.reason"
    )
    assert collect_sorted_tuples(records_df) == [("0", [98.0], -98), ("1", [99.0], -99)]
    plan = get_physical_plan(records_df)
    assert "partial_max_by" in plan
    assert "max_by(features" not in plan and "max_by(metadata" not in plan
