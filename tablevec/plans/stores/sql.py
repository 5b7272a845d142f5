"""DuckDB reference queries that give the exact expected results of the store jobs."""

from tablevec.plans import sql
from tablevec.plans.features import SEGMENTATION_FEATURES

SEGMENT_CRITERIA_ROWS = f"""
SELECT row_number() OVER (ORDER BY segment_id, subsegment_id, criteria_id) AS row_no, *
FROM {sql.HIERARCHY_ROWS}
"""


def _assignments(year: int) -> str:
    return f"""
    SELECT store_id, vac, fc, ac, vmc, ruc, count(criteria_id)::INT AS match_count,
           min(criteria_id) AS criteria_id, arg_min(subsegment_id, criteria_id) AS subsegment_id,
           arg_min(segment_id, criteria_id) AS segment_id
    FROM (
        SELECT store_id, sum(total_value)::DECIMAL(28, 2) AS vac, count(total_value) AS n,
               count(DISTINCT purchase_date) AS fc, avg(total_value) AS vmc,
               (DATE '{year}-12-31' - min(purchase_date))::INT AS ac,
               (DATE '{year}-12-31' - max(purchase_date))::INT AS ruc
        FROM store_transactions JOIN stores USING (store_id)
        WHERE year(purchase_date) = {year} GROUP BY store_id
    )
    LEFT JOIN (SELECT * FROM {sql.HIERARCHY_ROWS} WHERE criteria_id IS NOT NULL)
        ON (vac_min IS NULL OR vac >= vac_min) AND (vac_max IS NULL OR vac <= vac_max)
       AND (fc_min IS NULL OR fc >= fc_min) AND (fc_max IS NULL OR fc <= fc_max)
       AND (ac_min IS NULL OR ac >= ac_min) AND (ac_max IS NULL OR ac <= ac_max)
       AND (vmc_min IS NULL OR vac >= vmc_min * n) AND (vmc_max IS NULL OR vac <= vmc_max * n)
       AND (ruc_max IS NULL OR ruc <= ruc_max)
    GROUP BY store_id, vac, fc, ac, vmc, ruc
    """


ASSIGN_STORES_TO_SEGMENTS = _assignments(2024)

SEGMENT_SALES_ROLLUP = f"""
SELECT CASE grouping(segment_id, subsegment_id)
           WHEN 0 THEN 'subsegment' WHEN 1 THEN 'segment' ELSE 'all' END AS level_name,
       segment_id, subsegment_id, count(*) AS store_count, sum(vac) AS total_sales,
       avg(fc) AS mean_frequency
FROM ({_assignments(2024)}) GROUP BY ROLLUP (segment_id, subsegment_id)
"""

SEGMENT_MIGRATION = f"""
SELECT if(a.fc IS NULL, 'inactive', coalesce(a.segment_id::TEXT, 'unassigned')) AS from_state,
       if(b.fc IS NULL, 'inactive', coalesce(b.segment_id::TEXT, 'unassigned')) AS to_state,
       count(*) AS store_count, sum(coalesce(b.vac, 0) - coalesce(a.vac, 0)) AS sales_change
FROM ({_assignments(2023)}) a FULL JOIN ({_assignments(2024)}) b USING (store_id)
GROUP BY ALL
"""

SCALED_STORES = f"""
SELECT store_id, {sql.z_scores(SEGMENTATION_FEATURES)} AS z
FROM {sql.SEGMENTATION_ROWS} WHERE {sql.IS_SEGMENTABLE}
"""

STANDARDIZED_STORE_VECTORS = f"""
SELECT store_id::TEXT AS record_id, 1536 AS dimension, z[1] AS z_sales, z[2] AS z_transactions,
       z[3] AS z_avg_value, z[4] AS z_frequency, z[5] AS z_density, z[6] AS z_population
FROM ({SCALED_STORES})
"""

SIMILAR_STORES = f"""
WITH scaled AS MATERIALIZED (SELECT * FROM ({SCALED_STORES}) WHERE {sql.nonzero_count("z")} > 0)
SELECT store_id,
       (row_number() OVER (PARTITION BY store_id ORDER BY score DESC, neighbor_id))::INT
           AS hit_rank,
       neighbor_id, score
FROM (
    SELECT a.store_id, b.store_id AS neighbor_id, {sql.score("a.z", "b.z")} AS score
    FROM scaled a JOIN scaled b ON a.store_id <> b.store_id
)
QUALIFY hit_rank <= 5
"""

BACKFILL_STORE_FEATURE_HISTORY = """
SELECT store_id, last_day(month) AS month_end, sum(total_value)::DECIMAL(28, 2) AS total_sales,
       count(transaction_id) AS total_transactions, avg(total_value) AS avg_transaction_value,
       count(DISTINCT purchase_date) AS purchase_frequency, sum(quantity)::BIGINT AS total_quantity
FROM store_transactions
JOIN stores USING (store_id)
JOIN range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) AS months(month)
    ON purchase_date BETWEEN month - INTERVAL 2 MONTH AND last_day(month)
GROUP BY ALL
"""

RECOMMEND_PRODUCTS_TO_STORES = """
WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY store_id) AS bought_count
    FROM (
        SELECT DISTINCT o_custkey AS store_id, l_partkey AS product
        FROM lineitem JOIN orders ON l_orderkey = o_orderkey
        WHERE o_custkey IS NOT NULL AND l_partkey IS NOT NULL
    )
), peers AS (
    SELECT a.store_id, b.store_id AS peer,
           round(count(*) / sqrt(max(a.bought_count * b.bought_count)), 6)::DECIMAL(7, 6) AS alike
    FROM bought a JOIN bought b USING (product) WHERE a.store_id <> b.store_id GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY a.store_id ORDER BY alike DESC, b.store_id) <= 20
), best AS (
    SELECT store_id, product, sum(alike) AS score
    FROM (SELECT p.*, product FROM peers p JOIN bought b ON b.store_id = peer)
    ANTI JOIN bought USING (store_id, product) GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY score DESC, product) <= 10
)
SELECT store_id, bought_count, coalesce(ids, []) AS peer_ids, coalesce(products, []) AS product_ids,
       coalesce(sums, []) AS scores
FROM (SELECT DISTINCT store_id, bought_count FROM bought)
LEFT JOIN (SELECT store_id, list(peer ORDER BY alike DESC, peer) AS ids FROM peers GROUP BY 1)
    USING (store_id)
LEFT JOIN (
    SELECT store_id, list(product ORDER BY score DESC, product) AS products,
           list(score::DOUBLE ORDER BY score DESC) AS sums
    FROM best GROUP BY 1
) USING (store_id)
"""
