"""Tests for calling an embedding model from Spark tasks and for the hosted model client."""

import io
import json
import urllib.error
import urllib.request
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tablevec.operators.embedding import EmbeddingError, ModelEmbedder, ModelUnavailable
from tablevec.plans.products.backlog import open_backlog_results, fill_embedding_backlog
from tablevec.plans.products.embeddings import embed_with_caller_model, embedding_errors
from tablevec.plans.products.hosted import embed_with_hosted_model
from tablevec.plans.refresh.jobs import product_vectors
from tablevec.plans.stages.encoding import strictly_embedded_descriptions
from tablevec.sources.models import HostedModel
from tests.fakes import code_point_model
from tests.support import (
    get_physical_plan,
    collect_sorted_tuples,
    vector,
    write_warehouse,
)


def test_each_distinct_text_is_sent_once_in_bounded_batches(spark, tmp_path):
    def model(texts):
        (tmp_path / uuid.uuid4().hex).write_text(json.dumps(texts))
        return [[float(text)] for text in texts]

    df = spark.range(300).withColumn("text", expr("nullif(string(least(id, 40)), '0')"))
    embedded_df = ModelEmbedder(model, batch_size=7, tasks=2).embed(df, "text")
    for _ in range(2):
        actual = collect_sorted_tuples(embedded_df, "id", "embedding")
        assert actual == [(n, [min(n, 40)] if n else None) for n in range(300)]
    batches = [json.loads(file.read_text()) for file in tmp_path.iterdir()]
    assert sorted(int(text) for batch in batches for text in batch) == list(
        range(1, 41)
    )
    assert max(map(len, batches)) == 7


def test_embeddings_are_not_broadcast_for_small_text_input(spark, hand_worked):
    products_df = spark.read.parquet(f"{hand_worked}/products.parquet")
    embedded_df = ModelEmbedder(code_point_model).embed(products_df, "description")
    assert len(embedded_df.collect()) == products_df.count()
    assert "Broadcast" not in get_physical_plan(embedded_df)


def test_errors_are_recorded_per_row_or_raised_in_strict_mode(spark, awkward, tmp_path):
    embed_with_caller_model(spark, awkward, code_point_model, str(tmp_path))
    errors = dict(collect_sorted_tuples(embedding_errors(spark, str(tmp_path)).read()))
    assert sorted(errors) == [6, 9]
    assert errors[6] == "ValueError: a text needs 1 to 8000 characters, not 0"
    with pytest.raises(Exception, match="the row with product_id = [69]: ValueError"):
        embed_with_caller_model(spark, awkward, code_point_model, strict=True)


def test_outage_fails_run_instead_of_rejecting_every_row(
    spark, hand_worked, monkeypatch
):
    monkeypatch.delenv("NO_SUCH_KEY", raising=False)
    model = HostedModel(
        "https://embeddings.invalid", "small", key_variable="NO_SUCH_KEY"
    )
    with pytest.raises(Exception, match="NO_SUCH_KEY is not set"):
        embed_with_caller_model(spark, hand_worked, model=model)


@pytest.mark.parametrize("outage", [ConnectionResetError, TimeoutError])
def test_network_error_is_not_treated_as_invalid_input(spark, hand_worked, outage):
    def model(texts):
        raise outage("the line is dead")

    with pytest.raises(Exception, match="the line is dead"):
        product_vectors(spark, hand_worked, embedder=ModelEmbedder(model))


def test_strict_embedding_fails_on_text_without_tokens(spark, tmp_path):
    warehouse_dir = write_warehouse(
        tmp_path, products=[(1, "a", "fine", 1, 1), (2, "b", "?!", 1, 1)]
    )
    with pytest.raises(EmbeddingError, match="product_id = 2: the text has no letter"):
        strictly_embedded_descriptions(spark, warehouse_dir, report=False)


def test_backlog_resumes_after_outage_without_reembedding_texts(spark, tmp_path):
    texts = [f"text {n}" for n in range(60)] + ["long " * 2000]
    products = [(n, "a", text, 1, 1) for n, text in enumerate(texts)]
    warehouse_dir = write_warehouse(tmp_path / "tables", products=products)
    output_dir = f"{tmp_path}/kept"

    def run_backfill(failing_texts):
        def model(batch):
            if failing_texts & set(batch):
                raise ConnectionError("the line is dead")
            vectors = code_point_model(batch)
            (tmp_path / f"{uuid.uuid4().hex}.paid").write_text(json.dumps(batch))
            return vectors

        return fill_embedding_backlog(
            spark, warehouse_dir, model, output_dir, batch_size=1, texts_per_commit=40
        )

    with pytest.raises(ModelUnavailable, match="ConnectionError: the line is dead"):
        run_backfill({"text 59"})
    outcomes = collect_sorted_tuples(
        run_backfill(set()), "first_product_id", "outcome", "settled_in_attempt"
    )
    assert [row[1] for row in outcomes] == ["ok"] * 60 + ["embed_failed"]
    assert outcomes[59][2] == 2 and {row[2] for row in outcomes} == {1, 2}
    assert run_backfill(set(texts)).count() == 61
    embedded_texts = [
        text
        for file in tmp_path.glob("*.paid")
        for text in json.loads(file.read_text())
    ]
    assert sorted(embedded_texts) == sorted(texts[:60])
    assert (
        "8000"
        in open_backlog_results(spark, output_dir)
        .read()
        .agg(F.max("embed_error"))
        .first()[0]
    )


def test_hosted_embeddings_are_cached_and_only_failures_are_retried(spark, tmp_path):
    warehouse_dir = write_warehouse(
        tmp_path / "tables",
        products=[
            (1, "a", "known", 1, 1),
            (2, "b", "fresh", 1, 1),
            (3, "c", "fresh", 1, 1),
        ],
        embedding_responses=[(9, "known", vector(1), "2024-01-01")],
    )
    # Stub the service with a file containing a fake response.
    response_path = tmp_path / "reply.json"

    def run_with_response(embedding):
        response_path.write_text(
            json.dumps({"data": [{"index": 0, "embedding": embedding}]})
        )
        result_df = embed_with_hosted_model(
            spark, warehouse_dir, f"{tmp_path}/kept", response_path.as_uri(), "small"
        )
        return collect_sorted_tuples(
            result_df.withColumn("embedding", col("embedding")[0])
        )

    cached_row = ("known", 1, "warehouse", 1, None)
    error = "the answer is no usable vector"
    assert run_with_response([2.0]) == [
        ("fresh", 2, "pending", None, error),
        cached_row,
    ]
    assert run_with_response(vector(2)) == [
        ("fresh", 2, "service", 2, None),
        cached_row,
    ]
    assert run_with_response(vector(3)) == [
        ("fresh", 2, "service", 2, None),
        cached_row,
    ]


@pytest.fixture
def service(monkeypatch):
    """Return a factory that mocks a sequence of HTTP statuses and returns (model, requests)."""

    def make_model(*statuses):
        requests = []

        def urlopen(request, timeout):
            requests.append(request)
            if (status := statuses[len(requests) - 1]) != 200:
                raise urllib.error.HTTPError(
                    "", status, "", {}, io.BytesIO(b"too long")
                )
            embeddings = [
                {"index": 1, "embedding": [2.0]},
                {"index": 0, "embedding": [1.0]},
            ]
            return io.BytesIO(json.dumps({"data": embeddings}).encode())

        monkeypatch.setattr(urllib.request, "urlopen", urlopen)
        # Dummy token, used only for testing.
        monkeypatch.setenv("MODEL_KEY", "made-up")
        return (
            HostedModel("https://embeddings.invalid", "small", "MODEL_KEY", 3, 0),
            requests,
        )

    return make_model


def test_hosted_model_retries_and_preserves_input_order(service):
    model, requests = service(429, 503, 200)
    assert model(["a", "b"]) == [[1], [2]]
    assert json.loads(requests[-1].data) == {"model": "small", "input": ["a", "b"]}
    assert requests[-1].get_header("Authorization") == "Bearer made-up"


@pytest.mark.parametrize(
    "statuses, error",
    [([400], ValueError), ([401], ModelUnavailable), ([500] * 3, ModelUnavailable)],
)
def test_hosted_model_distinguishes_invalid_input_from_outages(
    service, statuses, error
):
    model, requests = service(*statuses)
    with pytest.raises(error):
        model(["a", "b"])
    assert len(requests) == len(statuses)
