"""Store similarity search and clustering on standardized sales and demographic features."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from tablevec.functions.numbers import INFINITY
from tablevec.functions.vectors import is_zero, squared_norm
from tablevec.operators.kmeans import Clustering, fit_kmeans
from tablevec.operators.neighbors import nearest_neighbors
from tablevec.operators.records import RecordLayout
from tablevec.operators.scaling import FeatureScaler
from tablevec.plans import namespaces
from tablevec.plans.features import SEGMENTATION_FEATURES, segmentation_rows
from tablevec.plans.refresh.jobs import STORE_SEGMENTATION, VectorJob
from tablevec.sources.warehouse import Source, Warehouse, open_warehouse
from tablevec.storage import Journal, materialize, resolve_output_folder

_SCORES = (
    "z_sales",
    "z_transactions",
    "z_avg_value",
    "z_frequency",
    "z_density",
    "z_population",
)
_TRIALS_SCHEMA = (
    "k int, store_count bigint, centres array<double>, cost double, separation double, "
    "chosen boolean"
)


def get_complete_stores(warehouse: Warehouse, *extra_cols: str) -> DataFrame:
    """Return the stores that have all six segmentation features, including `extra_cols`."""
    stores = segmentation_rows(warehouse).dropna(subset=SEGMENTATION_FEATURES)
    return stores.select("store_id", *SEGMENTATION_FEATURES, *extra_cols)


def standardize_stores(
    warehouse: Warehouse, *extra_cols: str
) -> tuple[DataFrame, FeatureScaler]:
    """Return the complete stores with their z-scores in `vector`, and the fitted scaler."""
    stores = materialize(get_complete_stores(warehouse, *extra_cols))
    scaler = FeatureScaler.fit(stores, SEGMENTATION_FEATURES)
    return stores.withColumn("vector", scaler.vector()), scaler


def standardized_store_vectors(
    spark: SparkSession, source: Source, index: str | None = None
) -> DataFrame:
    """Upsert store z-scores as vectors, so that no large feature dominates cosine similarity.

    The means and standard deviations are saved with the table so queries can be scaled to match.
    """
    metadata = STORE_SEGMENTATION.layout.metadata
    stores, scaler = standardize_stores(open_warehouse(spark, source), *metadata)
    layout = RecordLayout(
        "store_id", numbers=_SCORES, metadata=metadata, unique_ids=True
    )
    z_scores = {name: col("vector")[i] for i, name in enumerate(_SCORES)}
    job = VectorJob(
        namespaces.SEGMENTATION_SCALED, lambda _: stores.withColumns(z_scores), layout
    )
    table = job.run(spark, source, index)
    Journal(spark, f"{table.path}/scalings/{job.namespace}").append(asdict(scaler))
    return job.read_back(table).select("record_id", "dimension", "slots.*")


def similar_stores(spark: SparkSession, source: Source, k: int = 5) -> DataFrame:
    """Find each store's exact `k` nearest neighbors by cosine similarity of standardized features.

    Returns one row per store and neighbor, ranked by `hit_rank`; ties are broken by lowest id.
    """
    stores, _ = standardize_stores(open_warehouse(spark, source))
    items = stores.select(col("store_id").alias("item_id"), "vector")
    hits = nearest_neighbors(items.filter(~is_zero(col("vector"))), k)
    neighbors = hits.withColumnsRenamed(
        {"query_id": "store_id", "item_id": "neighbor_id"}
    )
    return neighbors.select("store_id", "hit_rank", "neighbor_id", "score")


def cluster_stores(
    spark: SparkSession, source: Source, output: str | None = None, clusters: int = 8
) -> DataFrame:
    """Segment stores with k-means on standardized features instead of manual thresholds.

    The scaler and centroids are saved for `assign_store_clusters`. Returns each store's
    `cluster_id` and its `distance` to that cluster's centroid.
    """
    stores, scaler = standardize_stores(open_warehouse(spark, source))
    clustering = fit_kmeans(stores, [clusters])[clusters]
    folder = resolve_output_folder(spark, output, "store-clusters")
    Journal(spark, folder).append(
        {"scaling": asdict(scaler), "clustering": asdict(clustering)}
    )
    return assign_store_clusters(stores, folder)


def assign_store_clusters(stores: DataFrame, model_folder: str) -> DataFrame:
    """Return each complete store's cluster and distance, using the saved `cluster_stores` model."""
    model = Journal(stores.sparkSession, model_folder).read()
    points = stores.select(
        "store_id", FeatureScaler(**model["scaling"]).vector().alias("vector")
    )
    return Clustering(**model["clustering"]).assign(points).drop("score")


def choose_store_cluster_count(
    spark: SparkSession, source: Source, fewest: int = 2, most: int = 10
) -> DataFrame:
    """Fit k-means for a range of cluster counts and flag the one with the best separation.

    `separation` is the Calinski-Harabasz index: between-cluster over within-cluster variance.
    """
    stores, _ = standardize_stores(open_warehouse(spark, source))
    vector = col("vector")
    count, distinct_count, total_ss = stores.agg(
        F.count("*"), count_distinct(vector), F.sum(squared_norm(vector))
    ).first()
    fits = fit_kmeans(stores, range(fewest, min(most + 1, distinct_count)))
    separations = {
        k: (
            ((total_ss - fit.cost) / (k - 1)) / (fit.cost / (count - k))
            if fit.cost
            else INFINITY
        )
        for k, fit in fits.items()
    }
    best_k = max(separations, key=separations.get, default=None)
    rows = [
        (
            k,
            count,
            [x for mean in fit.means for x in mean],
            fit.cost,
            separations[k],
            k == best_k,
        )
        for k, fit in fits.items()
    ]
    return spark.createDataFrame(rows, _TRIALS_SCHEMA)
