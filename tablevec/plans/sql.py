"""DuckDB subqueries shared by each package's `sql` module.

They are deliberately naive (joins before aggregation, window functions, all-pairs comparisons) so
that they independently verify the optimizations used by the Spark jobs.
"""

from collections.abc import Sequence


def norm(vector: str) -> str:
    return f"sqrt(list_dot_product(({vector})::DOUBLE[], ({vector})::DOUBLE[]))"


def nonzero_count(vector: str) -> str:
    return f"len(list_filter({vector}, lambda x: x <> 0))::INT"


def is_finite(vector: str) -> str:
    return f"len(list_filter({vector}, lambda x: isfinite(x))) = len({vector})"


def is_storable(vector: str) -> str:
    return f"coalesce(len({vector}) = 1536 AND {is_finite(vector)}, false)"


def is_usable(vector: str) -> str:
    return f"({is_storable(vector)} AND {nonzero_count(vector)} > 0)"


def has_token(text: str) -> str:
    return rf"coalesce(regexp_matches({text}, '[\p{{L}}\p{{Nd}}]'), false)"


def padded(vector: str) -> str:
    return f"list_resize(({vector})::DOUBLE[], 1536, 0)"


def score(left: str, right: str) -> str:
    return f"round(list_cosine_similarity(({left})::DOUBLE[], ({right})::DOUBLE[]), 6)"


def is_object(text: str) -> str:
    return f"coalesce(CASE WHEN json_valid({text}) THEN json_type({text}) = 'OBJECT' END, false)"


def z_scores(features: Sequence[str]) -> str:
    """Build a SQL list of the signed-log-transformed features, standardized over all rows."""
    log_exprs = [f"(sign({name}) * ln(1 + abs({name}::DOUBLE)))" for name in features]
    z_score_exprs = [
        f"CASE WHEN min({x}) OVER () = max({x}) OVER () THEN 0 "
        f"ELSE ({x} - avg({x}) OVER ()) / stddev_pop({x}) OVER () END"
        for x in log_exprs
    ]
    return f"[{', '.join(z_score_exprs)}]"


def latest_per_record(uploads: str) -> str:
    return f"""(
        SELECT * FROM {uploads}
        QUALIFY row_number() OVER (
            PARTITION BY namespace_name, record_id ORDER BY sent_at DESC, upload_id DESC) = 1
    )"""


UPLOADS_WITH_KEYS = (
    "(SELECT * FROM vector_uploads WHERE namespace_name <> '' AND record_id <> '')"
)
ACCEPTED_UPLOADS = (
    f"(SELECT * FROM {UPLOADS_WITH_KEYS} WHERE {is_storable('vector_values')})"
)
LIVE_RECORDS = latest_per_record(ACCEPTED_UPLOADS)

HAS_SOURCE = """CASE
    WHEN namespace_name IN ('store-segmentation', 'logistics')
        THEN record_id IN (SELECT store_id::TEXT FROM stores)
    WHEN namespace_name IN ('salespersonnel-data', 'default')
        THEN record_id IN (SELECT salesrep_id::TEXT FROM sales_personnel)
    WHEN namespace_name IN ('product_descriptions_2024', 'default_namespace')
        THEN record_id IN (SELECT product_id::TEXT FROM products)
    WHEN namespace_name = 'segmentcriteria'
        THEN record_id IN (SELECT criteria_id::TEXT FROM segment_criteria)
END"""

SEGMENTATION_ROWS = """(
    SELECT s.store_id, store_name, sum(total_value) AS total_sales,
           count(transaction_id) AS total_transactions, avg(total_value) AS avg_transaction_value,
           count(DISTINCT purchase_date) AS purchase_frequency, d.population_density,
           total_population, area_sq_km, department, municipality
    FROM stores s
    JOIN regions USING (region_id)
    JOIN population_density d ON density_id = s.region_id
    JOIN store_transactions USING (store_id)
    GROUP BY ALL
)"""
IS_SEGMENTABLE = "total_sales + population_density + total_population IS NOT NULL"

LOGISTICS_ROWS = """(
    SELECT store_id, store_name, count(transaction_id) AS total_transactions,
           avg(total_value) AS avg_transaction_value, sum(quantity)::BIGINT AS total_quantity,
           address, region_id
    FROM stores JOIN store_transactions USING (store_id)
    GROUP BY ALL
)"""
HAS_LOGISTICS = "avg_transaction_value + total_quantity + region_id IS NOT NULL"

SALESREP_ROWS = """(
    SELECT salesrep_id, salesrep_name, region_id, sum(total_value) AS total_sales,
           count(transaction_id) AS total_transactions, count(DISTINCT t.store_id) AS unique_stores,
           avg(total_value) AS avg_sale_value
    FROM sales_personnel JOIN stores USING (region_id) JOIN store_transactions t USING (salesrep_id)
    GROUP BY ALL
)"""

HIERARCHY_ROWS = """(
    SELECT segment_id, segment_name, subsegment_id, subsegment_name, criteria_id,
           COLUMNS('_(min|max)$'), il_description
    FROM segments
    LEFT JOIN subsegments USING (segment_id)
    LEFT JOIN segment_criteria USING (subsegment_id)
)"""
RULE_TEXT = "coalesce(segment_name, 'None') || ' ' || coalesce(subsegment_name, 'None')"

PRODUCT_REJECT_REASON = f"""CASE
    WHEN description IS NULL THEN 'null_text'
    WHEN price IS NULL THEN 'null_price'
    WHEN NOT {has_token("description")} THEN 'embed_failed'
END"""
