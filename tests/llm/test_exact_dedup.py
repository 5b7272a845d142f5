import hashlib

import pytest
from pyspark.sql.functions import col, least, lit

from tablevec.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    split_by_bloom_filter,
)
from tablevec.operators.joins import BROADCAST_LIMIT_SETTING
from tests.llm.corpora import (
    assert_extra_columns_unchanged,
    make_documents_df,
    sort_rows,
    lower_ascii,
    collect_id_text_pairs,
    get_physical_plan,
    with_conflicting_columns,
)

LONG_TEXT = "Word " * 400_000
RETAINED_ROWS = [
    (2, "ABC"),
    (4, ""),
    (5, "É"),
    (6, "é"),
    (8, "Éa"),
    (9, "twice"),
    (11, LONG_TEXT),
    (None, "no id"),
]
DUPLICATE_ROWS = [
    (1, "abc"),
    (None, "aBc"),
    (3, None),
    (7, "ÉA"),
    (9, "twice"),
    (10, LONG_TEXT.upper()),
]


@pytest.mark.parametrize("bits_per_row", [0, 16])
def test_results_are_independent_of_bloom_filter(spark, bits_per_row):
    expected = []
    for doc_id, text in RETAINED_ROWS + DUPLICATE_ROWS:
        group_ids = [
            other_id
            for other_id, other_text in RETAINED_ROWS + DUPLICATE_ROWS
            if lower_ascii(other_text) == lower_ascii(text)
        ]
        retained_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        digest = hashlib.sha256(lower_ascii(text).encode()).hexdigest()
        expected.append(
            (doc_id, retained_id, len(group_ids), doc_id == retained_id, digest)
        )
    result_df = find_exact_duplicates(
        with_conflicting_columns(
            make_documents_df(spark, RETAINED_ROWS + DUPLICATE_ROWS)
        ),
        bits_per_row,
    )
    assert sort_rows(map(tuple, result_df.collect())) == sort_rows(expected)


@pytest.mark.parametrize("broadcast_limit", ["0", "1000000"])
def test_keeps_exactly_one_row_per_text(spark, configured, broadcast_limit):
    with configured({BROADCAST_LIMIT_SETTING: broadcast_limit}):
        deduped_df = drop_exact_duplicates(
            with_conflicting_columns(
                make_documents_df(spark, RETAINED_ROWS + DUPLICATE_ROWS)
            )
        )
    assert collect_id_text_pairs(deduped_df) == sort_rows(RETAINED_ROWS)
    assert_extra_columns_unchanged(deduped_df)
    assert "Python" not in get_physical_plan(deduped_df)


def test_bloom_filter_has_low_false_positive_rate(spark):
    df = spark.range(30_000).withColumn("text", least("id", lit(20_000)).cast("string"))
    unique_df, candidates_df = split_by_bloom_filter(df, col("text"))
    assert unique_df.filter("id >= 20000").isEmpty()
    assert unique_df.count() + candidates_df.count() == 30_000
    assert candidates_df.count() < 10_000 + 0.02 * 20_000
    assert "Exchange hashpartitioning" not in get_physical_plan(unique_df)


def test_bloom_filter_uses_under_half_a_byte_per_unique_row(spark, configured):
    limits = {
        BROADCAST_LIMIT_SETTING: "50000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(limits):
        unique_df, _ = split_by_bloom_filter(spark.range(100_000), col("id"))
        assert "BroadcastHashJoin" in get_physical_plan(unique_df)
