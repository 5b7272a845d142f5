import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_distinct, floor, lit, repeat, when

from tablevec.llm.sharding import SlotMap, record_size, write_shards
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    collect_id_text_pairs,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def documents(spark):
    """Skewed documents: a third of the rows share one hot text, and the rest are duplicate pairs."""
    pair_id = floor(col("id") / 3)
    pair_text = concat(pair_id, repeat(lit("é"), (pair_id * 37 % 400).cast("int")))
    text = when(col("id") % 3 == 0, "hot " * 100).otherwise(pair_text)
    return spark.range(12_000).select(col("id").alias("doc_id"), text.alias("text"))


def assert_shards_balanced(sharded_df, num_shards):
    sizes = dict(sharded_df.groupBy("shard").agg(F.sum(record_size())).collect())
    assert sorted(sizes) == list(range(num_shards))
    assert max(sizes.values()) < 1.01 * min(sizes.values())


def test_balances_shards_and_splits_only_oversized_groups(documents):
    sharded_df = SlotMap.plan(documents, 16).assign(documents)
    assert_shards_balanced(sharded_df, 16)
    split_groups_df = (
        sharded_df.groupBy("text")
        .agg(count_distinct("shard").alias("n"))
        .filter("n > 1")
    )
    assert split_groups_df.filter(col("text").startswith("hot")).first().n == 16
    assert split_groups_df.count() < 10


@pytest.mark.parametrize("shards", [15, 17])
def test_rebalancing_moves_few_rows(spark, documents, tmp_path, shards):
    initial_df = write_shards(documents, str(tmp_path), 16)
    rebalanced_df = write_shards(documents, str(tmp_path), shards)
    assert_shards_balanced(rebalanced_df, shards)
    assert initial_df.join(rebalanced_df, ["doc_id", "shard"]).count() > 0.9 * 12_000
    assert (
        initial_df.join(rebalanced_df, ["doc_id", "virtual_slot", "text"]).count()
        == 12_000
    )
    assert [
        SlotMap.load(spark, f"{tmp_path}/maps", version).shards for version in (1, None)
    ] == [16, shards]


def test_writes_all_edge_case_rows_and_rejects_zero_shards(spark, tmp_path):
    rows = [(None, None), (1, ""), (2, "twice"), (2, "twice"), (3, "long " * 500_000)]
    written_df = write_shards(
        with_conflicting_columns(make_documents_df(spark, rows)), str(tmp_path), 4
    )
    assert collect_id_text_pairs(written_df) == sort_rows(rows)
    with pytest.raises(ValueError):
        write_shards(make_documents_df(spark, rows), str(tmp_path), 0)
