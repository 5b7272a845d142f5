"""Tests for the Parquet, catalog, JDBC and CSV extract sources, and for the CLI."""

import json
import re
import uuid
from pathlib import Path

import pytest

from tablevec import cli
from tablevec.plans.refresh.any_table import vectorize_any_table
from tablevec.plans.refresh.jobs import store_logistics_vectors
from tablevec.plans.stages.sql import STORE_LOGISTICS_FEATURES
from tablevec.sinks.vector_table import VectorTable
from tablevec.sources.extracts import write_extract
from tablevec.sources.warehouse import CatalogWarehouse, read_table
from tests.fakes import FakeStore
from tests.support import collect_dicts, collect_sorted_tuples

# Patched by the test that uses it. Must be module-level because the CLI resolves stores by import path.
STORE = None


def test_missing_table_or_column_raises(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        store_logistics_vectors(spark, tmp_path)
    spark.range(1).toDF("store_id").write.parquet(f"{tmp_path}/stores.parquet")
    with pytest.raises(
        ValueError, match="stores lacks the columns store_name, address, region_id"
    ):
        read_table(spark, tmp_path, "stores")


def test_opening_warehouse_preserves_configured_batch_size(
    spark, configured, hand_worked
):
    conf_key = "spark.sql.parquet.columnarReaderBatchSize"
    with configured({conf_key: "4096"}):
        read_table(spark, hand_worked, "stores")
        assert spark.conf.get(conf_key) == "4096"


def test_vectorizes_table_without_declared_schema(spark, tmp_path):
    spark.range(1, 3).selectExpr("id AS van", "id * 10 AS load").write.parquet(
        f"{tmp_path}/vans.parquet"
    )
    records_df = vectorize_any_table(
        spark, tmp_path, "vans", "van", ["load"], [], ["van"], [], 2
    )
    assert collect_sorted_tuples(records_df, "record_id", "vector_values") == [
        ("1", [10, 0]),
        ("2", [20, 0]),
    ]


def test_catalog_table_is_resolved_by_qualified_name_and_conformed_to_schema(spark):
    view_sql = (
        "SELECT 'x' AS MUNICIPALITY, 7 AS REGION_ID, NULL AS DEPARTMENT, 1 AS EXTRA"
    )
    spark.sql(view_sql).createOrReplaceGlobalTempView("towns")
    regions_df = CatalogWarehouse(spark, {"regions": "global_temp.towns"}).table(
        "regions"
    )
    assert collect_dicts(regions_df) == [
        {"region_id": 7, "department": None, "municipality": "x"}
    ]
    assert regions_df.dtypes[0] == ("region_id", "bigint")


@pytest.fixture(scope="module")
def database_url(spark, awkward):
    """Return the URL of an in-memory Derby database with `stores` and `store_transactions` (as `sales`)."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:test{uuid.uuid4().hex}"
    for name, jdbc_table in {"stores": "stores", "store_transactions": "sales"}.items():
        df = read_table(spark, awkward, name)
        df.toDF(*map(str.upper, df.columns)).write.jdbc(
            f"{url};create=true", jdbc_table
        )
    return url


def test_cli_runs_job_from_jdbc_source(spark, awkward, database_url, tmp_path):
    settings_path = Path(tmp_path, "settings.json")
    settings_path.write_text(
        json.dumps({"names": {"store_transactions": "sales"}, "slices": 2})
    )
    source_args = ["--source", database_url, "--source-settings", str(settings_path)]
    cli.main(
        ["store_logistics_vectors", *source_args, "--result", f"{tmp_path}/result"]
    )
    result_df = spark.read.parquet(f"{tmp_path}/result")
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(
        store_logistics_vectors(spark, awkward)
    )


def test_cli_forwards_job_specific_options(spark, hand_worked, tmp_path, caplog):
    common_args = ["--source", hand_worked, "--index", str(tmp_path)]
    cli.main(["salesrep_vectors", *common_args, "--no-fanout", "--namespace", "true"])
    cli.main(["stream_store_logistics_vectors", *common_args, "--files-per-batch", "1"])
    embedder_args = ["--embedder", "tests.fakes:code_point_model"]
    cli.main(
        [
            "refresh_all_namespaces",
            *common_args,
            "--only",
            "product_descriptions_2024",
            *embedder_args,
        ]
    )
    records_df = VectorTable(spark, str(tmp_path)).read()
    sums_df = records_df.selectExpr(
        "namespace_name", "aggregate(vector_values, 0d, (a, b) -> a + b)"
    )
    assert collect_sorted_tuples(sums_df) == [
        ("logistics", 39),
        ("logistics", 66),
        ("product_descriptions_2024", 4),
        ("product_descriptions_2024", 17),
        ("true", 207),
    ]
    assert "fetched 4, rejected 2, superseded 0, written 2" in caplog.text


def test_cli_loads_csv_extracts_into_external_store(
    spark, hand_worked, tmp_path, monkeypatch
):
    monkeypatch.setattr(f"{__name__}.STORE", FakeStore(tmp_path / "store"))
    write_extract(
        read_table(spark, hand_worked, "products"), f"{tmp_path}/csv/products"
    )
    load_args = ["--source", f"{tmp_path}/csv", "--output", f"{tmp_path}/typed"]
    cli.main(["load_extracts", *load_args, "--tables", "products"])
    refresh_args = [
        "--source",
        f"extracts:{tmp_path}/typed",
        "--connect",
        f"{__name__}:STORE.connect",
    ]
    cli.main(
        ["refresh_external_store", *refresh_args, "--only", "product_descriptions_2024"]
    )
    assert sorted(key for _, key in STORE.records()) == ["1", "4"]
