"""Tests for approximate and ML jobs, evaluated against brute-force results or held-out rows."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, length

from tablevec.operators import kmeans, semantic
from tablevec.operators.kmeans import Clustering, fit_kmeans
from tablevec.operators.scaling import squared_mahalanobis_distance
from tablevec.plans import sql
from tablevec.plans.products import inputs, models, search
from tablevec.plans.products.sql import REQUESTS, RESPONSES
from tablevec.plans.salesreps.reach import approx_salesrep_reach
from tablevec.plans.stores import forecast, profiles, similarity
from tablevec.plans.stores.sql import SCALED_STORES
from tablevec.sources.warehouse import open_warehouse
from tablevec.storage import Journal
from tests.support import run_sql, collect_sorted_tuples, unit, words, write_warehouse
from tests.warehouses import make_sale

QUERIES_SQL = f"SELECT request_id, query_vector FROM {REQUESTS}"
EMBEDDINGS_SQL = f"SELECT product_id, embedding FROM {RESPONSES}"
CATALOGUE_SQL = f"{EMBEDDINGS_SQL} SEMI JOIN products USING (product_id)"
PRODUCT_RECORDS_SQL = f"""
FROM {sql.LIVE_RECORDS}
WHERE namespace_name = 'product_descriptions_2024' AND {sql.is_usable("vector_values")}
"""


@pytest.fixture(params=["sample", "awkward"])
def tables(request):
    return request.getfixturevalue(request.param)


def query_as_dict(warehouse_dir, query):
    return dict(sorted(tuple(row.values()) for row in run_sql(warehouse_dir, query)))


def assert_valid_hits(hits, queries, items, k, tolerance=5.1e-7, skip_self=False):
    """Assert that hits are complete, ordered and correctly scored, with recall@k of at least 90%."""
    hits_by_query = defaultdict(list)
    for query, rank, item, score in hits:
        hits_by_query[query].append((rank, -score, item))
    assert hits_by_query.keys() == queries.keys()
    item_matrix = unit(list(items.values()))
    true_positives = 0
    for query, query_hits in hits_by_query.items():
        exact_scores = dict(zip(items, item_matrix @ unit(queries[query])))
        if skip_self:
            del exact_scores[query]
        top_scores = sorted(exact_scores.values())[-k:]
        assert [hit[0] for hit in query_hits] == list(range(1, len(top_scores) + 1))
        assert [hit[1:] for hit in query_hits] == sorted(
            {hit[1:] for hit in query_hits}
        )
        assert all(
            abs(exact_scores[item] + neg_score) <= tolerance
            for _, neg_score, item in query_hits
        )
        true_positives += sum(
            exact_scores[item] >= top_scores[0] - 1e-6 for _, _, item in query_hits
        )
    assert true_positives >= 0.9 * len(hits)


def squared_distances(points, centroids):
    return np.stack(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=1
    )


def best_kmeans_cost(points, k, scale=np.array):
    rng, costs = np.random.default_rng(0), []
    for _ in range(10):
        centroids = [rng.choice(points)]
        while len(centroids) < k:
            weights = squared_distances(points, centroids).min(axis=1)
            centroids.append(rng.choice(points, p=weights / weights.sum()))
        labels, previous_labels = (
            squared_distances(points, centroids).argmin(axis=1),
            None,
        )
        while not np.array_equal(labels, previous_labels):
            centroids = scale(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
            labels, previous_labels = (
                squared_distances(points, centroids).argmin(axis=1),
                labels,
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


def validate_clusters(points, labels, k, scale=np.array):
    """Assert that no cluster is empty and at least 97% of points have their nearest centroid.

    Return each point's squared distance to its assigned centroid and the reference k-means cost.
    """
    num_clusters = min(k, len(np.unique(points, axis=0)))
    assert set(labels) == set(range(num_clusters))
    centroids = scale(
        [points[np.equal(labels, label)].mean(axis=0) for label in range(num_clusters)]
    )
    sq_distances = squared_distances(points, centroids)
    assigned_sq_distances = sq_distances[np.arange(len(points)), labels]
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12) >= 0.97
    return assigned_sq_distances, best_kmeans_cost(points, num_clusters, scale)


def test_approximate_search(spark, tables):
    hits = collect_sorted_tuples(search.approximate_top_k(spark, tables))
    assert_valid_hits(
        hits,
        query_as_dict(tables, QUERIES_SQL),
        query_as_dict(tables, EMBEDDINGS_SQL),
        10,
    )


def test_updated_index_returns_only_live_uploads(spark, tables):
    hits_df = search.update_approximate_index(spark, tables)
    items = query_as_dict(
        tables, f"SELECT record_id, vector_values {PRODUCT_RECORDS_SQL}"
    )
    assert_valid_hits(
        collect_sorted_tuples(hits_df.drop("upload_id")),
        query_as_dict(tables, QUERIES_SQL),
        items,
        10,
    )
    live_uploads = query_as_dict(
        tables, f"SELECT record_id, upload_id {PRODUCT_RECORDS_SQL}"
    )
    assert (
        set(collect_sorted_tuples(hits_df, "record_id", "upload_id"))
        <= live_uploads.items()
    )


def test_quantized_search(spark, tables, tmp_path):
    hits = collect_sorted_tuples(search.quantized_top_k(spark, tables, str(tmp_path)))
    assert_valid_hits(
        hits,
        query_as_dict(tables, QUERIES_SQL),
        query_as_dict(tables, EMBEDDINGS_SQL),
        10,
        tolerance=0.002,
    )
    quantized_df = spark.read.parquet(f"{tmp_path}/data/*/*")
    assert quantized_df.agg(F.max(length("vector"))).first()[0] == 1537


def test_confidence_is_normalized_over_all_categories(spark):
    items_df = spark.range(1).selectExpr("id AS item_id", "array(1d, 0d) AS vector")
    centroids_df = spark.range(20).selectExpr(
        "id AS product_category_id", "3L AS members", "array(1d, 1d) AS vector"
    )
    assert collect_sorted_tuples(models.predict_categories(items_df, centroids_df)) == [
        (0, 0, pytest.approx(0.75 / 20))
    ]


def test_fit_raises_when_not_converged(spark, sample, monkeypatch):
    for module, job in [
        (kmeans, models.cluster_products),
        (semantic, models.learn_description_embedder),
    ]:
        monkeypatch.setattr(module, "_MAX_PASSES", 1)
        with pytest.raises(RuntimeError, match="not settled"):
            job(spark, sample)


def test_store_clusters_are_compact_and_reusable(spark, tables, tmp_path):
    stores = query_as_dict(tables, SCALED_STORES)
    assignments = collect_sorted_tuples(
        similarity.cluster_stores(spark, tables, str(tmp_path))
    )
    ids, labels, distances = zip(*assignments)
    sq_distances, best_cost = validate_clusters(
        np.array(list(stores.values())), labels, 8
    )
    assert list(ids) == list(stores) and np.allclose(np.square(distances), sq_distances)
    assert sq_distances.sum() <= 1.15 * best_cost + 1e-9
    stores_df = similarity.get_complete_stores(open_warehouse(spark, tables))
    assert (
        collect_sorted_tuples(
            similarity.assign_store_clusters(stores_df, str(tmp_path))
        )
        == assignments
    )


def test_chosen_cluster_count_maximizes_calinski_harabasz_score(spark, tables):
    points = np.array(list(query_as_dict(tables, SCALED_STORES).values()))
    trials = collect_sorted_tuples(similarity.choose_store_cluster_count(spark, tables))
    num_points = len(points)
    assert [trial[:2] for trial in trials] == [
        (k, num_points) for k in range(2, min(11, num_points))
    ]
    for k, _, centroids, cost, ch_score, is_chosen in trials:
        sq_distances = squared_distances(points, np.reshape(centroids, (k, 6)))
        assert cost == pytest.approx(sq_distances.min(axis=1).sum())
        assert cost <= 1.25 * best_kmeans_cost(points, k)
        between_variance = ((points**2).sum() - cost) / (k - 1)
        assert ch_score == pytest.approx(between_variance / (cost / (num_points - k)))
        assert is_chosen == (ch_score == max(trial[4] for trial in trials))


def test_product_clusters_are_compact_and_reusable(spark, tables, tmp_path):
    points = unit(list(query_as_dict(tables, CATALOGUE_SQL).values()))
    assignments = collect_sorted_tuples(
        models.cluster_products(spark, tables, str(tmp_path))
    )
    _, labels, scores = zip(*assignments)
    sq_distances, best_cost = validate_clusters(points, labels, 20, unit)
    assert np.allclose(scores, 1 - sq_distances / 2)
    assert np.mean(scores) >= 1 - best_cost / len(points) / 2 - 0.02
    saved_model = Clustering(**Journal(spark, str(tmp_path)).read())
    reassigned_df = saved_model.assign(
        inputs.load_catalogue(open_warehouse(spark, tables))
    )
    assert collect_sorted_tuples(reassigned_df, "item_id", "cluster_id") == [
        row[:2] for row in assignments
    ]


def test_rare_vectors_get_own_clusters_among_many_duplicates(spark):
    df = spark.range(20_000, numPartitions=5)
    points_df = df.selectExpr("array(double(least(id, 3))) AS vector")
    assert sorted(fit_kmeans(points_df, [8])[8].means) == [[0], [1], [2], [3]]


def test_categories_are_predicted_for_held_out_products(spark, sample, tmp_path):
    rows = collect_sorted_tuples(
        models.predict_product_category(spark, sample, str(tmp_path))
    )
    ids, labels, splits, predicted, confidence = map(np.array, zip(*rows))
    products = query_as_dict(sample, CATALOGUE_SQL)
    points = unit(list(products.values()))
    is_train = splits == "train"
    is_test = splits == "test"
    assert list(ids) == list(products)
    assert list(is_test) == [
        label is not None and product_id % 5 == 0
        for product_id, label in zip(ids, labels)
    ]
    assert list(splits == "unlabelled") == [label is None for label in labels]
    train_categories = np.unique(labels[is_train])
    centroids = unit(
        [
            points[is_train & (labels == category)].mean(axis=0)
            for category in train_categories
        ]
    )
    baseline_accuracy = np.mean(
        train_categories[(points[is_test] @ centroids.T).argmax(axis=1)]
        == labels[is_test]
    )
    is_correct = predicted[is_test] == labels[is_test]
    assert is_correct.mean() >= baseline_accuracy - 0.03 and set(predicted) <= set(
        train_categories
    )
    assert (
        0
        < confidence[is_test][~is_correct].mean()
        < confidence[is_test][is_correct].mean()
        <= 1
    )
    assert Journal(spark, f"{tmp_path}/quality").read()["accuracy"] == is_correct.mean()


def test_predictions_are_null_without_training_rows(spark, tmp_path):
    product = (5, "a", "a", 1, 3)
    response = (5, "a", [1.0] * 1536, "2024-01-01")
    warehouse_dir = write_warehouse(
        tmp_path, products=[product], embedding_responses=[response]
    )
    assert collect_sorted_tuples(
        models.predict_product_category(spark, warehouse_dir)
    ) == [(5, 3, "test", None, None)]


def test_sales_forecast_beats_both_baselines_on_held_out_stores(
    spark, sample, tmp_path
):
    rows = collect_sorted_tuples(
        forecast.predict_store_sales(spark, sample, str(tmp_path))
    )
    yearly_sum_exprs = [
        f"coalesce(sum(total_value) FILTER (year(purchase_date) = {year}), 0)"
        for year in (2023, 2024)
    ]
    expected_sql = f"""
    SELECT store_id, [{", ".join(yearly_sum_exprs)}] FROM store_transactions JOIN stores USING (store_id)
    GROUP BY store_id HAVING bool_or(year(purchase_date) = 2023)
    """
    assert {row[0]: list(row[2:4]) for row in rows} == query_as_dict(
        sample, expected_sql
    )
    assert all(
        0 <= row[4] < np.inf and (row[1] == "test") == (row[0] % 5 == 0) for row in rows
    )
    held_out = np.array([row[2:] for row in rows if row[1] == "test"], float)
    last_year, actual, predicted = np.log1p(np.maximum(held_out, 0)).T
    model_rmsle, naive_rmsle = (
        np.sqrt(np.mean((estimate - actual) ** 2))
        for estimate in (predicted, last_year)
    )
    assert model_rmsle < min(naive_rmsle, actual.std())
    reported_errors = Journal(spark, str(tmp_path)).read()["test_errors"]
    assert list(reported_errors.values()) == pytest.approx(
        [model_rmsle, naive_rmsle, actual.std()]
    )


def test_learned_embedder_matches_bag_of_words_category_accuracy(
    spark, tables, tmp_path
):
    products = query_as_dict(
        tables, "SELECT product_id, (description, product_category_id) FROM products"
    )
    word_counts = {
        key: Counter(words(text))
        for key, (text, _) in products.items()
        if words(text or "")
    }
    rows = collect_sorted_tuples(
        models.learn_description_embedder(spark, tables, str(tmp_path))
    )
    assert [row[:2] for row in rows] == [
        (key, counts.total()) for key, counts in word_counts.items()
    ]
    embeddings = np.array([row[2] for row in rows])
    assert embeddings.shape[1] == 64 and np.allclose(
        np.linalg.norm(embeddings, axis=1), 1
    )
    categories = np.array([products[key][1] for key in word_counts], float)

    def nearest_neighbor_accuracy(matrix):
        points = unit(matrix)[~np.isnan(categories)]
        labels = categories[~np.isnan(categories)]
        return np.mean(
            labels[(points @ points.T - 3 * np.eye(len(points))).argmax(axis=1)]
            == labels
        )

    vocabulary = set().union(*word_counts.values())
    bag_of_words = [
        [counts[word] for word in vocabulary] for counts in word_counts.values()
    ]
    assert (
        len(rows) < 100
        or nearest_neighbor_accuracy(embeddings)
        >= nearest_neighbor_accuracy(bag_of_words) - 0.05
    )

    texts = [products[rows[0][0]][0], "zzunseenzz", "?", None]
    embedder = models.load_description_embedder(spark, str(tmp_path))
    embedded_df = embedder.embed(
        spark.createDataFrame(enumerate(texts), "n int, text string"), "text"
    )
    known_vector, unseen_vector, *no_token_vectors = (
        vector for _, vector in collect_sorted_tuples(embedded_df, "n", "embedding")
    )
    assert known_vector == rows[0][2] and np.linalg.norm(
        unseen_vector
    ) == pytest.approx(1)
    assert no_token_vectors == [None, None]


def test_outlier_scores_are_mahalanobis_distances(spark, tables):
    features_expr = "[total_transactions, avg_transaction_value, total_quantity]"
    not_null_filter = "avg_transaction_value + total_quantity IS NOT NULL"
    query = f"SELECT store_id, {features_expr} FROM {sql.LOGISTICS_ROWS} WHERE {not_null_filter}"
    stores = query_as_dict(tables, query)
    raw_features = np.array(list(stores.values()))
    log_features = np.sign(raw_features) * np.log1p(np.abs(raw_features))
    centered = log_features - log_features.mean(axis=0)
    expected = (
        centered @ np.linalg.pinv(np.cov(log_features.T, bias=True)) * centered
    ).sum(axis=1)
    actual = np.array(collect_sorted_tuples(profiles.logistics_outliers(spark, tables)))
    assert np.allclose(
        actual,
        np.column_stack([list(stores), raw_features, expected, expected > 16.27]),
    )


def test_constant_and_duplicate_features_do_not_affect_outlier_score(spark):
    df = spark.range(99, numPartitions=7).selectExpr("id AS a", "id AS b", "0.1 AS c")
    assert df.agg(avg(squared_mahalanobis_distance(df, ["a", "b", "c"]))).first()[
        0
    ] == pytest.approx(1)


def test_approx_quantiles_are_within_rank_error(spark, tables):
    stores = run_sql(
        tables,
        """
        SELECT sum(total_value) AS total_sales, count(transaction_id) AS total_transactions,
               sum(total_value)::DOUBLE / count(total_value) AS avg_transaction_value,
               count(DISTINCT purchase_date) AS purchase_frequency, sum(quantity) AS total_quantity
        FROM store_transactions JOIN stores USING (store_id) GROUP BY store_id
        """,
    )
    quantiles = collect_sorted_tuples(
        profiles.approx_store_feature_quantiles(spark, tables)
    )
    assert len(quantiles) == 5 * 7
    for feature, percentile, count, estimate in quantiles:
        values = np.array(
            [row[feature] for row in stores if row[feature] is not None], float
        )
        assert count == len(values) and estimate in values
        assert (values < estimate).sum() <= (percentile / 100 + 0.001) * count + 1
        assert (values <= estimate).sum() >= (percentile / 100 - 0.001) * count - 1


def test_approx_reach_is_accurate_at_low_and_high_cardinality(spark, sample, tmp_path):
    sales = [
        make_sale(1, n % 30_000, 7, 1, 1, f"{2023 + n % 2}-0{1 + n % 7}-01")
        for n in range(45_000)
    ]
    high_cardinality_dir = write_warehouse(
        tmp_path, store_transactions=sales, sales_personnel=[(7, "Rep7", 1)]
    )
    exact_counts_sql = """
    SELECT (salesrep_id, coalesce(sales_year, 'all')), [count(*), count(DISTINCT store_id)]
    FROM (SELECT *, year(purchase_date)::TEXT AS sales_year FROM store_transactions)
    JOIN sales_personnel USING (salesrep_id)
    WHERE store_id IS NOT NULL AND purchase_date IS NOT NULL
    GROUP BY salesrep_id, ROLLUP (sales_year)
    """
    for warehouse_dir in (sample, high_cardinality_dir):
        expected, actual = query_as_dict(
            warehouse_dir, exact_counts_sql
        ), collect_sorted_tuples(approx_salesrep_reach(spark, warehouse_dir))
        assert [row[:3] for row in actual] == [
            (*key, row_count) for key, (row_count, _) in expected.items()
        ]
        for row, (_, store_count) in zip(actual, expected.values()):
            assert abs(row[3] - store_count) <= max(2, 0.05 * store_count)


def test_embedder_fit_collects_one_matrix_per_pass(spark, monkeypatch):
    texts_df = spark.range(200, numPartitions=8).selectExpr(
        "concat_ws(' w', id % 7, id % 5) AS text"
    )
    original_collect = type(texts_df).collect
    row_counts = []

    def spy_collect(df):
        rows = original_collect(df)
        row_counts.append(len(rows))
        return rows

    monkeypatch.setattr(type(texts_df), "collect", spy_collect)
    semantic.LearnedEmbedder.fit(texts_df, "text", 4)
    assert set(row_counts) == {1}
