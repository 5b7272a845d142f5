"""Tests that table joins and writes do not sort rows containing vectors."""

from pyspark.sql import DataFrameWriter

from tablevec.operators.joins import BROADCAST_LIMIT_SETTING
from tablevec.plans.refresh.jobs import PRODUCTS
from tablevec.sinks.vector_table import VectorTable
from tablevec.sources.warehouse import open_warehouse
from tests.support import get_physical_plan, collect_sorted_tuples

MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def test_vectors_are_not_sorted_in_new_session_with_broadcast_disabled(
    spark, hand_worked, monkeypatch
):
    session = spark.newSession()
    session.conf.unset(MAX_WRITERS_SETTING)
    session.conf.set(BROADCAST_LIMIT_SETTING, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    original_parquet = DataFrameWriter.parquet
    plans = []

    def parquet_spy(writer, path):
        assert int(session.conf.get(MAX_WRITERS_SETTING)) > 1
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    table = VectorTable(session, run_time="2024-11-01")
    records = PRODUCTS.check(PRODUCTS.fetch(open_warehouse(session, hand_worked)))
    for mode in ("rewrite", "rewrite", "append"):
        table.load(records, mode=mode)
    assert collect_sorted_tuples(table.read(), "record_id") == [("1",), ("4",)]
    plan_lines = [
        line
        for plan in [*plans, get_physical_plan(table.read())]
        for line in plan.splitlines()
    ]
    assert not [
        line for line in plan_lines if "SortMergeJoin" in line and "md5" not in line
    ]
    assert session.conf.get(MAX_WRITERS_SETTING, None) is None
