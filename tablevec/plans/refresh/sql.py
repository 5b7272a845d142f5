"""DuckDB reference queries that compute the expected results of the refresh jobs."""

from tablevec.plans import sql

STORE_SEGMENTATION_VECTORS = f"""
SELECT 'store-segmentation' AS namespace_name, store_id::TEXT AS record_id,
       total_sales::DOUBLE AS total_sales, total_transactions::DOUBLE AS total_transactions,
       avg_transaction_value, purchase_frequency::DOUBLE AS purchase_frequency,
       population_density::DOUBLE AS population_density,
       total_population::DOUBLE AS total_population, 1536 AS dimension, 0 AS nonzero_tail,
       store_name, department, municipality, area_sq_km::DOUBLE AS area_sq_km
FROM {sql.SEGMENTATION_ROWS} WHERE {sql.IS_SEGMENTABLE}
"""

STORE_LOGISTICS_VECTORS = f"""
SELECT 'logistics' AS namespace_name, store_id::TEXT AS record_id,
       total_transactions::DOUBLE AS total_transactions, avg_transaction_value,
       total_quantity::DOUBLE AS total_quantity, region_id::DOUBLE AS region_slot,
       1536 AS dimension, 0 AS nonzero_tail, store_name, address, region_id
FROM {sql.LOGISTICS_ROWS} WHERE {sql.HAS_LOGISTICS}
"""

SALESREP_VECTORS = f"""
SELECT 'salespersonnel-data' AS namespace_name, salesrep_id::TEXT AS record_id,
       total_sales::DOUBLE AS total_sales, total_transactions::DOUBLE AS total_transactions,
       unique_stores::DOUBLE AS unique_stores, avg_sale_value, 1536 AS dimension,
       0 AS nonzero_tail, salesrep_name, region_id
FROM {sql.SALESREP_ROWS} WHERE total_sales IS NOT NULL
"""

_FETCHED_ROWS = f"""(
    SELECT 'store-segmentation' AS namespace_name, store_id::TEXT AS record_id,
           total_sales::DOUBLE AS slot_0,
           CASE WHEN NOT ({sql.IS_SEGMENTABLE}) THEN 'non_finite' END AS reason
    FROM {sql.SEGMENTATION_ROWS}
    UNION ALL
    SELECT 'segmentcriteria', coalesce(criteria_id::TEXT, 'None'), coalesce(vac_min, 0),
           CASE WHEN NOT {sql.has_token(sql.RULE_TEXT)} THEN 'embed_failed' END
    FROM {sql.HIERARCHY_ROWS}
    UNION ALL
    SELECT 'logistics', store_id::TEXT, total_transactions,
           CASE WHEN NOT ({sql.HAS_LOGISTICS}) THEN 'non_finite' END
    FROM {sql.LOGISTICS_ROWS}
    UNION ALL
    SELECT 'product_descriptions_2024', product_id::TEXT, NULL, {sql.PRODUCT_REJECT_REASON} FROM products
    UNION ALL
    SELECT 'salespersonnel-data', salesrep_id::TEXT, total_sales,
           CASE WHEN total_sales IS NULL THEN 'non_finite' END
    FROM {sql.SALESREP_ROWS}
)"""

REFRESH_ALL_NAMESPACES = f"""
SELECT namespace_name, fetched, rejected, fetched - rejected - written AS superseded, written
FROM (
    SELECT namespace_name, count(record_id) AS fetched, count(reason) AS rejected,
           count(DISTINCT record_id) FILTER (reason IS NULL) AS written
    FROM unnest(['store-segmentation', 'segmentcriteria', 'logistics', 'product_descriptions_2024',
                 'salespersonnel-data']) AS jobs(namespace_name)
    LEFT JOIN {_FETCHED_ROWS} USING (namespace_name)
    GROUP BY ALL
)
"""

REFRESH_EXISTING_INDEX = f"""
SELECT namespace_name, record_id,
       CASE WHEN fresh.record_id IS NULL THEN 'kept'
            WHEN live.record_id IS NULL THEN 'inserted' ELSE 'replaced' END AS outcome,
       CASE WHEN outcome = 'kept' THEN vector_values[1] ELSE fresh.slot_0 END AS slot_0,
       CASE WHEN outcome = 'kept' THEN metadata_json END AS kept_metadata
FROM (SELECT DISTINCT * FROM {_FETCHED_ROWS} WHERE reason IS NULL) fresh
FULL JOIN {sql.LIVE_RECORDS} live USING (namespace_name, record_id)
"""

RESUME_STOPPED_REFRESH = f"""
SELECT namespace_name,
       CASE WHEN namespace_name IN ('store-segmentation', 'segmentcriteria') THEN 1 ELSE 2 END
           AS finished_in_attempt,
       written AS record_count, written AS distinct_ids, min(record_id) AS first_id,
       max(record_id) AS last_id
FROM ({REFRESH_ALL_NAMESPACES})
LEFT JOIN (SELECT * FROM {_FETCHED_ROWS} WHERE reason IS NULL) USING (namespace_name)
GROUP BY namespace_name, written
"""

QUARANTINE_REJECTED_ROWS = f"""
SELECT namespace_name, record_id, coalesce(reason, 'null_id') AS reason
FROM {_FETCHED_ROWS} fetched WHERE fetched.reason IS NOT NULL OR record_id = 'None'
"""

INCREMENTAL_LOGISTICS_REFRESH = f"""
SELECT record_id, total_transactions, avg_transaction_value, total_quantity, region_slot,
       CASE WHEN NOT existed THEN 'inserted' WHEN touched THEN 'updated' ELSE 'untouched' END
           AS outcome
FROM ({STORE_LOGISTICS_VECTORS})
JOIN (
    SELECT store_id::TEXT AS record_id, bool_or(NOT is_early) AS touched,
           bool_or(is_early AND total_value IS NOT NULL)
               AND bool_or(is_early AND quantity IS NOT NULL) AS existed
    FROM (SELECT *, loaded_at < '2024-12-01' AS is_early FROM store_transactions)
    GROUP BY ALL
) USING (record_id)
"""

JOIN_LOSS_AUDIT = """
WITH fates AS (
    SELECT total_value,
           CASE WHEN t.store_id IS NULL THEN 'null_store'
                WHEN s.store_id IS NULL THEN 'unknown_store' END AS store_loss,
           CASE WHEN r.region_id IS NULL THEN 'no_region'
                WHEN density_id IS NULL THEN 'no_density' END AS place_loss,
           (SELECT count(*) FROM stores WHERE stores.region_id = p.region_id) AS copies,
           CASE WHEN t.salesrep_id IS NULL THEN 'null_rep'
                WHEN p.salesrep_id IS NULL THEN 'unknown_rep' END AS rep_loss
    FROM store_transactions t
    LEFT JOIN stores s ON s.store_id = t.store_id
    LEFT JOIN regions r ON r.region_id = s.region_id
    LEFT JOIN population_density ON density_id = s.region_id
    LEFT JOIN sales_personnel p ON p.salesrep_id = t.salesrep_id
), outcomes(namespace_name, loss, total_value, copies) AS (
    SELECT 'logistics', store_loss, total_value, 1 FROM fates
    UNION ALL
    SELECT 'store-segmentation', coalesce(store_loss, place_loss), total_value, 1 FROM fates
    UNION ALL
    SELECT 'salespersonnel-data',
           coalesce(rep_loss, CASE WHEN copies = 0 THEN 'no_store_in_region' END),
           total_value, copies
    FROM fates
)
SELECT namespace_name, coalesce(loss, 'kept') AS outcome, count(*) AS row_count,
       sum(total_value)::DECIMAL(28, 2) AS total_sales,
       sum(CASE WHEN loss IS NULL THEN copies ELSE 0 END)::BIGINT AS joined_rows
FROM outcomes GROUP BY ALL
"""

REPEATED_TRANSACTIONS_AUDIT = """
WITH marked AS (
    SELECT *, transaction_id IS NOT NULL AND row_number() OVER (
        PARTITION BY transaction_id, store_id, salesrep_id, total_value, quantity, purchase_date
    ) > 1 AS is_surplus
    FROM store_transactions
), counted AS (
    SELECT *, count(transaction_id) FILTER (NOT is_surplus) OVER (PARTITION BY transaction_id)
        AS sales_with_id
    FROM marked
)
SELECT store_id, count(*) AS row_count, count(*) FILTER (NOT is_surplus) AS sale_count,
       count(*) FILTER (is_surplus) AS surplus_rows,
       coalesce(sum(total_value) FILTER (is_surplus), 0)::DECIMAL(28, 2) AS surplus_value,
       count(*) FILTER (NOT is_surplus AND sales_with_id > 1) AS shared_id_sales
FROM counted GROUP BY store_id
"""

REFRESH_EXTERNAL_STORE = f"""
SELECT *, written AS delivered, 0::BIGINT AS undelivered FROM ({REFRESH_ALL_NAMESPACES})
"""

INDEX_COVERAGE_AUDIT = f"""
WITH expected(namespace_name, record_id) AS (
    SELECT unnest(['store-segmentation', 'logistics']), store_id::TEXT FROM stores
    UNION ALL SELECT 'segmentcriteria', criteria_id::TEXT FROM segment_criteria
    UNION ALL SELECT 'product_descriptions_2024', product_id::TEXT FROM products
    UNION ALL SELECT 'salespersonnel-data', salesrep_id::TEXT FROM sales_personnel
)
SELECT namespace_name, record_id,
       CASE WHEN fetched.record_id IS NULL THEN 'not_fetched'
            ELSE coalesce(reason, 'awaiting_refresh') END AS cause
FROM (FROM expected EXCEPT SELECT namespace_name, record_id FROM {sql.LIVE_RECORDS})
LEFT JOIN {_FETCHED_ROWS} fetched USING (namespace_name, record_id)
"""

MAINTAIN_SHARED_INDEX = f"""
WITH uploaded AS (
    SELECT namespace_name AS sent_to, record_id, upload_id, metadata_json AS upload_metadata,
           vector_values[1] AS slot_0, sent_at, sent_at >= '2024-11-01' AS is_late
    FROM {sql.ACCEPTED_UPLOADS}
), writes AS (
    SELECT *, CASE WHEN is_late THEN sent_to
                   WHEN sent_to = 'default_namespace' THEN 'product_descriptions_2024'
                   WHEN sent_to = 'default' THEN 'salespersonnel-data'
                   ELSE sent_to END AS namespace_name,
           if(namespace_name = sent_to, 'uploaded', 'moved') AS origin, 2 * is_late::INT AS era
    FROM uploaded
    UNION ALL BY NAME
    SELECT namespace_name, record_id, slot_0, 'built' AS origin, 1 AS era
    FROM {_FETCHED_ROWS} WHERE reason IS NULL
)
SELECT namespace_name, record_id, origin, upload_id, upload_metadata, slot_0
FROM writes WHERE era = 2 OR coalesce({sql.HAS_SOURCE}, true)
QUALIFY row_number() OVER (
    PARTITION BY namespace_name, record_id ORDER BY era DESC, sent_at DESC, upload_id DESC) = 1
"""
