"""DuckDB reference queries that give the exact expected results of the individual stages."""

from tablevec.plans import sql
from tablevec.plans.products import sql as products_sql
from tablevec.plans.refresh import sql as refresh_sql
from tablevec.plans.salesreps import sql as salesreps_sql
from tablevec.plans.stores import sql as stores_sql

SCAN_TABLE = "SELECT * FROM store_transactions"

PROJECT_COLUMNS = "SELECT * FROM products"

TRANSACTIONS_WITH_STORES = (
    "SELECT * FROM store_transactions JOIN stores USING (store_id)"
)

TRANSACTIONS_WITH_GEOGRAPHY = f"""
SELECT * EXCLUDE (density_id) FROM ({TRANSACTIONS_WITH_STORES})
JOIN regions USING (region_id) JOIN population_density ON density_id = region_id
"""

TRANSACTIONS_WITH_REPS = (
    "SELECT * FROM store_transactions JOIN sales_personnel USING (salesrep_id)"
)

TRANSACTIONS_WITH_FANOUT = f"""
SELECT * FROM ({TRANSACTIONS_WITH_REPS}) JOIN {salesreps_sql.REGION_SIZES} USING (region_id)
"""

SEGMENT_MEMBERS = f"""
SELECT segment_id, segment_name, subsegment_id, subsegment_name, criteria_id, il_description,
       store_id, vac
FROM {sql.HIERARCHY_ROWS}
LEFT JOIN (SELECT criteria_id, store_id, vac FROM ({stores_sql.ASSIGN_STORES_TO_SEGMENTS}))
USING (criteria_id)
"""

SORTED_SEGMENT_MEMBERS = f"""
{SEGMENT_MEMBERS} ORDER BY segment_id, subsegment_id, criteria_id, store_id
"""

ROWS_PER_STORE_AND_REP = """
SELECT store_id, salesrep_id, count(*) AS row_count FROM store_transactions GROUP BY ALL
"""


def _aggregate_by_store(aggregates: str) -> str:
    return f"SELECT store_id, {aggregates} FROM store_transactions GROUP BY store_id"


STORE_SUMS = _aggregate_by_store(
    "sum(total_value) AS total_sales, sum(quantity)::BIGINT AS total_quantity"
)
STORE_COUNTS = _aggregate_by_store("count(transaction_id) AS total_transactions")
STORE_MEANS = _aggregate_by_store("avg(total_value) AS avg_transaction_value")
STORE_PURCHASE_DAYS = _aggregate_by_store(
    "count(DISTINCT purchase_date) AS purchase_frequency"
)
STORE_RECORD_IDS = _aggregate_by_store("coalesce(store_id::TEXT, 'None') AS record_id")

STORE_SEGMENTATION_FEATURES = f"SELECT * FROM {sql.SEGMENTATION_ROWS}"
STORE_LOGISTICS_FEATURES = f"SELECT * FROM {sql.LOGISTICS_ROWS}"
SALESREP_FEATURES = f"SELECT * FROM {sql.SALESREP_ROWS}"

DEFAULTED_SALE_FIGURES = """
SELECT transaction_id, coalesce(total_value, 0)::DOUBLE AS total_value,
       coalesce(quantity, 0)::DOUBLE AS quantity
FROM store_transactions
"""

REQUIRED_PRICES = """
SELECT product_id::TEXT AS record_id, price::DOUBLE AS price,
       CASE WHEN price IS NULL THEN 'null_price' END AS reason
FROM products
"""

DESCRIPTION_LENGTHS = """
SELECT product_id, length(description)::INT AS description_length FROM products
"""

PRODUCT_TEXTS = """
SELECT product_id,
       coalesce(product_name, 'None') || ' ' || coalesce(description, 'None') AS embedded_text
FROM products
"""

_LOGISTICS_SLOTS = (
    "[total_transactions, avg_transaction_value, total_quantity, region_id]"
)

LOGISTICS_SLOTS = f"""
SELECT store_id, [coalesce(x, 'NaN') FOR x IN {_LOGISTICS_SLOTS}] AS vector_values
FROM {sql.LOGISTICS_ROWS}
"""

PADDED_LOGISTICS_SLOTS = f"""
SELECT store_id, {sql.padded("vector_values")} AS vector_values FROM ({LOGISTICS_SLOTS})
"""

ANSWERED_RESPONSES = """
SELECT product_id, len(embedding)::INT AS dimension FROM embedding_responses WHERE dimension > 0
"""

TRUNCATED_EMBEDDINGS = """
SELECT product_id, embedding[:1527]::DOUBLE[] AS vector_values
FROM embedding_responses WHERE len(embedding) > 0
"""

WHOLE_HYBRID_VECTORS = (
    f"SELECT record_id, vector_values FROM {products_sql.HYBRID_ROWS}"
)

_HASHED_DESCRIPTIONS = f"""
WITH weights AS {products_sql.embedding_weights("products", "product_id", "description")}
SELECT product_id, list(coalesce(weight, 0) ORDER BY slot) AS embedding
FROM (SELECT product_id, unnest(range(1536)) AS slot FROM weights GROUP BY product_id)
LEFT JOIN weights USING (product_id, slot) GROUP BY product_id
"""

EMBEDDED_DESCRIPTIONS = f"""
SELECT product_id, embedding,
       CASE WHEN description IS NOT NULL AND embedding IS NULL
            THEN 'the text has no letter or digit' END AS embed_error
FROM products LEFT JOIN ({_HASHED_DESCRIPTIONS}) USING (product_id)
"""

STRICTLY_EMBEDDED_DESCRIPTIONS = f"""
SELECT *, bool_or(embed_error IS NOT NULL) OVER () AS run_failed FROM ({EMBEDDED_DESCRIPTIONS})
"""

PRODUCT_METADATA = """
SELECT product_id::TEXT AS record_id, product_name, price::DOUBLE AS price, product_category_id,
       length(description)::INT AS description_length
FROM products
"""

PRODUCT_VERDICTS = f"""
SELECT product_id::TEXT AS record_id, {sql.PRODUCT_REJECT_REASON} AS reason,
       CASE WHEN reason = 'embed_failed' THEN 'embed' WHEN reason IS NOT NULL THEN 'input' END
           AS stage
FROM products
"""

SALESREP_RECORDS = f"""
SELECT record_id, salesrep_name, region_id,
       {sql.padded("[total_sales, total_transactions, unique_stores, avg_sale_value]")}
           AS vector_values
FROM ({refresh_sql.SALESREP_VECTORS})
"""

LOGISTICS_RECORDS = f"""
SELECT record_id, {sql.padded(_LOGISTICS_SLOTS)} AS vector_values, store_name, address, region_id
FROM ({refresh_sql.STORE_LOGISTICS_VECTORS})
"""

LATEST_SALE_RECORDS = """
SELECT coalesce(store_id::TEXT, 'None') AS record_id,
       [total_value::DOUBLE, quantity] AS vector_values, transaction_id, loaded_at
FROM store_transactions WHERE total_value IS NOT NULL AND quantity IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY store_id
    ORDER BY loaded_at DESC, transaction_id DESC NULLS FIRST, total_value DESC, quantity DESC) = 1
"""

DESCRIBE_INDEX = f"""
SELECT namespace_name, count(*) AS record_count, 1536 AS dimension, 'cosine' AS metric
FROM {sql.LIVE_RECORDS} GROUP BY namespace_name
"""

WRITE_STORE_NAMESPACES = f"""
SELECT namespace_name, record_id, total_sales AS slot_0
FROM ({refresh_sql.STORE_SEGMENTATION_VECTORS})
UNION ALL
SELECT namespace_name, record_id, total_transactions FROM ({refresh_sql.STORE_LOGISTICS_VECTORS})
"""

UPSERT_LOGISTICS = f"""
SELECT record_id, coalesce(total_transactions, vector_values[1]) AS slot_0,
       CASE WHEN total_transactions IS NULL THEN upload_id END AS upload_id
FROM ({refresh_sql.STORE_LOGISTICS_VECTORS})
FULL JOIN (SELECT * FROM {sql.LIVE_RECORDS} WHERE namespace_name = 'logistics') USING (record_id)
"""

COUNT_UPLOAD_MERGE = f"""
SELECT namespace_name, count(*) AS fetched, count(*) FILTER (NOT is_accepted) AS rejected,
       count(DISTINCT record_id) FILTER (is_accepted) AS written,
       fetched - rejected - written AS superseded
FROM (
    SELECT *, upload_id IN (SELECT upload_id FROM {sql.ACCEPTED_UPLOADS}) AS is_accepted
    FROM vector_uploads
)
GROUP BY namespace_name
"""

CATCH_UP_UPLOADS = """
SELECT namespace_name, count(*) AS logged, 0::BIGINT AS pending, false AS table_changed
FROM vector_uploads GROUP BY namespace_name
"""

SEND_SALESREP_RECORDS = f"""
SELECT namespace_name, record_id, 'delivered' AS delivery FROM ({refresh_sql.SALESREP_VECTORS})
"""
