"""DuckDB reference queries for each streaming job's output after all input is processed."""

from tablevec.plans import sql
from tablevec.plans.index import sql as index_sql
from tablevec.plans.products import sql as products_sql
from tablevec.plans.refresh import sql as refresh_sql

STREAM_STORE_LOGISTICS_VECTORS = f"""
SELECT * EXCLUDE (namespace_name, nonzero_tail) FROM ({refresh_sql.STORE_LOGISTICS_VECTORS})
"""

STREAM_STORE_SEGMENTATION_VECTORS = f"""
SELECT * EXCLUDE (namespace_name, nonzero_tail, store_name, department, municipality, area_sq_km)
FROM ({refresh_sql.STORE_SEGMENTATION_VECTORS})
"""

STREAM_SALESREP_VECTORS = f"""
SELECT * EXCLUDE (namespace_name, nonzero_tail) FROM ({refresh_sql.SALESREP_VECTORS})
"""

STREAM_DAILY_REGION_VOLUME = """
WITH timely AS (
    SELECT * EXCLUDE (loaded_at) FROM store_transactions
    WHERE loaded_at::DATE - purchase_date BETWEEN 0 AND 7
), sales AS (
    SELECT DISTINCT * FROM timely WHERE transaction_id IS NOT NULL
    UNION ALL
    SELECT * FROM timely WHERE transaction_id IS NULL
)
SELECT region_id, purchase_date, count(*) AS sale_count,
       sum(total_value)::DECIMAL(28, 2) AS total_sales, sum(quantity)::BIGINT AS total_quantity
FROM sales LEFT JOIN stores USING (store_id) GROUP BY ALL
"""

STREAM_PRODUCT_VECTORS = f"""
SELECT product_id::TEXT AS record_id, product_name, price::DOUBLE AS price, product_category_id,
       length(description)::INT AS description_length, embedding[1]::DOUBLE AS slot_0,
       {sql.norm("embedding")} AS norm
FROM products JOIN {products_sql.RESPONSES} USING (product_id)
WHERE price IS NOT NULL AND input_text = description
"""

STREAM_UPSERT_UPLOADS = index_sql.UPSERT_VECTOR_UPLOADS

STREAM_STANDING_SEARCHES = products_sql.top_k_per_request(
    f"""
    SELECT request_id, top_k, product_id, received_at,
           {sql.score("query_vector", "embedding")} AS score
    FROM requests, responses
    """,
    "product_id",
    "score",
    "received_at",
)
