"""DuckDB reference queries that compute the expected results of the sales rep jobs."""

from tablevec.plans import sql
from tablevec.plans.features import SALESREP_FEATURES

_SALESREP_TOTALS = """(
    SELECT salesrep_id, salesrep_name, region_id, sum(total_value)::DECIMAL(28, 2) AS total_sales,
           count(transaction_id) AS total_transactions, count(DISTINCT store_id) AS unique_stores,
           avg(total_value) AS avg_sale_value
    FROM sales_personnel JOIN store_transactions USING (salesrep_id)
    GROUP BY ALL
)"""
REGION_SIZES = (
    "(SELECT region_id, count(*) AS region_stores FROM stores GROUP BY region_id)"
)

SALESREP_TRUE_TOTALS = (
    f"SELECT * FROM {_SALESREP_TOTALS} JOIN {REGION_SIZES} USING (region_id)"
)

SALESREP_REGION_RANKING = f"""
SELECT salesrep_id, region_id, total_sales,
       (rank() OVER (PARTITION BY region_id ORDER BY total_sales DESC))::INT AS sales_rank,
       total_sales::DOUBLE / nullif(sum(total_sales) OVER (PARTITION BY region_id), 0)
           AS sales_share,
       home_stores, all_stores - home_stores AS other_stores,
       home_stores / region_stores AS coverage
FROM (
    SELECT salesrep_id, p.region_id, coalesce(sum(total_value), 0)::DECIMAL(28, 2) AS total_sales,
           count(DISTINCT store_id) FILTER (s.region_id = p.region_id) AS home_stores,
           count(DISTINCT store_id) AS all_stores
    FROM sales_personnel p
    LEFT JOIN store_transactions USING (salesrep_id)
    LEFT JOIN stores s USING (store_id)
    WHERE p.region_id IS NOT NULL GROUP BY ALL
)
LEFT JOIN {REGION_SIZES} USING (region_id)
"""

SALESREP_PEERS = f"""
WITH scaled AS (
    SELECT *, {sql.z_scores(SALESREP_FEATURES)} AS z FROM {_SALESREP_TOTALS}
    WHERE region_id IS NOT NULL AND total_sales IS NOT NULL
), directed AS MATERIALIZED (SELECT * FROM scaled WHERE {sql.nonzero_count("z")} > 0)
SELECT salesrep_id,
       (row_number() OVER (PARTITION BY salesrep_id ORDER BY score DESC, peer_id))::INT AS hit_rank,
       peer_id, score, sales_gap
FROM (
    SELECT a.salesrep_id, b.salesrep_id AS peer_id, {sql.score("a.z", "b.z")} AS score,
           b.total_sales - a.total_sales AS sales_gap
    FROM directed a JOIN directed b USING (region_id) WHERE a.salesrep_id <> b.salesrep_id
)
QUALIFY hit_rank <= 3
"""
