import hashlib
import zlib
from collections import Counter, defaultdict

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col

import corpus_pipeline
from tablevec.llm import queries, sql
from tablevec.llm.pieces import decode_texts
from tablevec.llm.quality import fit_quality_model, grade_documents
from tablevec.llm.secret_scan import BASE_RULES, RULES
from tests.llm.corpora import (
    assert_extra_columns_unchanged,
    make_documents_df,
    sort_rows,
    collect_id_text_pairs,
    with_conflicting_columns,
)
from tests.llm.test_secret_scan import find_secrets_with_regex

TABLES = ("documents", "labels", "benchmark")
LICENSE_NOTICES = {
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "licensed under the GNU General Public License, version 3.": "GPL-3.0",
}


def read_parquet_rows(path):
    return pq.read_table(path).to_pylist()


def run_duckdb_query(statement, path):
    connection = duckdb.connect()
    connection.register("documents", pq.read_table(path))
    return sorted(connection.sql(statement).fetchall())


@pytest.fixture(scope="module")
def documents(sample):
    return {
        row["doc_id"]: row for row in read_parquet_rows(f"{sample}/documents.parquet")
    }


@pytest.fixture(scope="module")
def leaking(sample, documents):
    benchmark_texts = [
        row["text"] for row in read_parquet_rows(f"{sample}/benchmark.parquet")
    ]
    return {
        doc_id
        for doc_id, row in documents.items()
        if any(text in row["text"] for text in benchmark_texts)
    }


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.exact_dedup, sql.EXACT_DUPLICATES),
        (queries.jaccard_join, sql.NEAR_DUPLICATE_GROUPS),
    ],
    ids=["exact", "near"],
)
def test_deduplication_matches_reference_sql(spark, sample, job, statement):
    actual = sorted(map(tuple, job(spark, sample).collect()))
    assert actual == run_duckdb_query(statement, f"{sample}/documents.parquet")


def test_decontamination_flags_all_verbatim_benchmark_matches(spark, sample, leaking):
    flagged_ids = {
        row.doc_id
        for row in queries.decontamination(spark, sample).collect()
        if row.n_items
    }
    assert leaking <= flagged_ids
    assert len(flagged_ids - leaking) <= 2


def test_language_id_is_accurate_on_holdout_set(spark, sample, documents):
    predictions = queries.language_id(spark, sample).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    is_correct = [
        row.lang_pred == documents[row.doc_id]["lang"]
        for row in predictions
        if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_quality_model_keeps_clean_and_drops_junk_and_toxic_on_holdout_set(
    spark, data_root
):
    documents_df = queries.read_table(spark, f"{data_root}/sf0.1")
    ratings_df = queries.read_ratings(spark, f"{data_root}/sf0.1")
    model = fit_quality_model(documents_df, ratings_df.filter("doc_id % 4 > 0"))
    holdout_df = documents_df.join(ratings_df.filter("doc_id % 4 = 0"), "doc_id")
    graded_df = grade_documents(holdout_df, model, queries.CLEAN)
    retention_rates = dict(
        graded_df.groupBy("grade").agg(avg(col("kept").cast("int"))).collect()
    )
    assert retention_rates[queries.CLEAN] > 0.99
    assert max(retention_rates[queries.JUNK], retention_rates[queries.TOXIC]) < 0.05


def test_license_scan_detects_known_notices(spark, sample, documents):
    false_positives = 0
    for row in queries.license_scan(spark, sample).collect():
        expected = {
            name
            for notice, name in LICENSE_NOTICES.items()
            if notice in documents[row.doc_id]["text"]
        }
        assert expected <= set(row.licenses)
        false_positives += len(row.licenses) - len(expected)
    assert false_positives <= 2


def test_secret_scan_matches_regex_reference(spark, sample, documents):
    def format_secret_spans(text, rules):
        spans = find_secrets_with_regex(text, rules, whole=True)
        return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)

    for row in queries.secret_scan(spark, sample).collect():
        text = documents[row.doc_id]["text"]
        base_spans = format_secret_spans(text, BASE_RULES)
        assert list(row[1:4]) == [base_spans.count(rule.kind) for rule in BASE_RULES]
        assert row[4:] == (
            hashlib.sha256(base_spans.encode()).hexdigest(),
            format_secret_spans(text, RULES),
        )


def test_shard_manifest_is_complete_and_balanced(spark, sample, documents):
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    manifest = queries.sharding(spark, sample).collect()
    assert sorted(row.doc_id for row in manifest) == sorted(documents)
    for row in manifest:
        text_bytes = documents[row.doc_id]["text"].encode()
        assert (row.size, row.text_crc32) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
        )
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert sorted(shard_sizes) == list(range(16))
    assert max(shard_sizes.values()) < 1.01 * min(shard_sizes.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_pipeline_applies_every_stage(spark, sample, documents, leaking, tmp_path):
    encoded_df = corpus_pipeline.run(spark, sample, str(tmp_path))
    stage_dirs = sorted(tmp_path.iterdir())
    stage_outputs = [
        {row["doc_id"]: row for row in read_parquet_rows(path)}
        for path in stage_dirs[:-1]
    ]
    for before, after in zip([documents, *stage_outputs], stage_outputs):
        assert len(before) > len(after) > 0.7 * len(before)
        assert all(before[doc_id] == row for doc_id, row in after.items())
    assert set(stage_outputs[1]) == {
        row[1] for row in run_duckdb_query(sql.EXACT_DUPLICATES, stage_dirs[0])
    }
    assert set(stage_outputs[2]) == {
        row[2] for row in run_duckdb_query(sql.NEAR_DUPLICATE_GROUPS, stage_dirs[1])
    }
    assert not leaking & set(stage_outputs[3])
    decoded_df = decode_texts(encoded_df, queries.read_piece_model()).select(
        "doc_id", "text"
    )
    assert dict(decoded_df.collect()) == {
        doc_id: row["text"] for doc_id, row in stage_outputs[3].items()
    }


def test_stages_handle_null_empty_and_duplicate_rows(spark, sample, documents, leaking):
    labels = read_parquet_rows(f"{sample}/labels.parquet")
    clean_ids = [
        row["doc_id"] for row in labels if (row["quality"], row["toxic"]) == (1, 0)
    ]
    text_a, text_b = (
        documents[doc_id]["text"] for doc_id in sorted(set(clean_ids) - leaking)[:2]
    )
    unique = [(None, text_a), (1, text_b)]
    duplicates = [(1, text_b)]
    blank = [(2, None), (3, "")]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, unique + duplicates + blank)
    )
    expected_by_stage = [
        unique + duplicates,
        unique + blank[1:],
        unique + blank,
        unique + duplicates + blank,
    ]
    for (_, stage), expected_rows in zip(corpus_pipeline.STAGES, expected_by_stage):
        result_df = stage(spark, documents_df, sample)
        assert collect_id_text_pairs(result_df) == sort_rows(expected_rows)
        assert_extra_columns_unchanged(result_df)
    encoded_rows = corpus_pipeline.encode(spark, documents_df, sample).collect()
    assert Counter(row.doc_id for row in encoded_rows if row.n_tokens) == {
        None: 1,
        1: 2,
    }
    assert len(encoded_rows) == 5


@pytest.mark.parametrize(
    "job",
    [
        queries.jaccard_join,
        queries.suffix_dedup,
        queries.exact_dedup,
        queries.decontamination,
        queries.language_id,
        queries.license_scan,
        queries.quality_classifier,
        queries.secret_scan,
        queries.sharding,
        queries.sentencepiece_codec,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_empty_results(spark, sample, tmp_path, job):
    for name in TABLES:
        empty_table = pq.read_schema(f"{sample}/{name}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")
    result_df = job(spark, str(tmp_path))
    assert result_df.columns[0] == "doc_id"
    assert result_df.collect() == []
