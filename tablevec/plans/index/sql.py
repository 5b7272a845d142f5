"""DuckDB reference queries that give the exact expected results of the index jobs."""

from tablevec.plans import sql

_NORM = sql.norm("vector_values")
_NONZERO = sql.nonzero_count("vector_values")
_IS_OBJECT = sql.is_object("metadata_json")
_OBJECT = f"CASE WHEN {_IS_OBJECT} THEN metadata_json ELSE '{{}}' END::JSON"
_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"

UPSERT_VECTOR_UPLOADS = f"""
SELECT namespace_name, record_id, upload_id, vector_values[1] AS slot_0, {_NORM} AS norm,
       metadata_json
FROM {sql.LIVE_RECORDS}
"""

VALIDATE_VECTOR_UPLOADS = f"""
SELECT upload_id, count(*) AS deliveries, verdict,
       verdict IN ('ok', 'zero_vector', 'bad_metadata') AS accepted
FROM (
    SELECT upload_id, CASE
        WHEN coalesce(namespace_name, '') = '' THEN 'no_namespace'
        WHEN coalesce(record_id, '') = '' THEN 'no_id'
        WHEN coalesce(len(vector_values), 0) = 0 THEN 'no_vector'
        WHEN len(vector_values) <> 1536 THEN 'bad_dimension'
        WHEN NOT {sql.is_storable("vector_values")} THEN 'non_finite'
        WHEN {_NONZERO} = 0 THEN 'zero_vector'
        WHEN NOT {_IS_OBJECT} THEN 'bad_metadata'
        ELSE 'ok'
    END AS verdict
    FROM vector_uploads
)
GROUP BY upload_id, verdict
"""

EXPORT_RESTORE_INDEX = f"""
SELECT namespace_name, record_id, 1536 AS dimension, {_NONZERO} AS nonzero_slots,
       vector_values[1] AS slot_0, {_NORM} AS norm, metadata_json
FROM {sql.LIVE_RECORDS}
"""

PRUNE_STALE_RECORDS = f"""
SELECT namespace_name, record_id,
       CASE has_source WHEN true THEN 'kept' WHEN false THEN 'deleted' ELSE 'unchecked' END
           AS outcome
FROM (SELECT *, {sql.HAS_SOURCE} AS has_source FROM {sql.LIVE_RECORDS})
"""

MERGE_DEFAULT_NAMESPACES = f"""
SELECT CASE live.namespace_name
           WHEN 'default_namespace' THEN 'product_descriptions_2024'
           WHEN 'default' THEN 'salespersonnel-data'
           ELSE live.namespace_name
       END AS namespace_name,
       record_id, last(upload_id ORDER BY sent_at, upload_id) AS upload_id,
       last(live.namespace_name ORDER BY sent_at, upload_id) AS origin, count(*) > 1 AS clashed
FROM {sql.LIVE_RECORDS} live GROUP BY 1, 2
"""


def _json_value_matches(key: str, json_types: str, cast_type: str) -> str:
    return f"""CASE
        WHEN {key} IS NULL THEN json_type(stored, '{key}') = 'NULL'
        WHEN json_type(stored, '{key}') IN {json_types}
            THEN (stored ->> '{key}')::{cast_type} = {key}::{cast_type}
    END"""


REFRESH_PRODUCT_METADATA = f"""
SELECT record_id,
       CASE WHEN product_id IS NULL THEN 'skipped'
            WHEN {_json_value_matches("product_name", "('VARCHAR')", "TEXT")}
                AND {_json_value_matches("price", _NUMBER_TYPES, "DOUBLE")}
                AND {_json_value_matches("product_category_id", _NUMBER_TYPES, "DOUBLE")} THEN 'unchanged'
            ELSE 'updated' END AS outcome,
       product_name, price::DOUBLE AS price, product_category_id,
       CASE WHEN product_id IS NOT NULL THEN list_unique(
           json_keys(stored) || ['product_name', 'price', 'product_category_id'])::INT
       END AS key_count,
       {_NORM} AS norm
FROM (SELECT *, {_OBJECT} AS stored FROM {sql.LIVE_RECORDS})
LEFT JOIN products ON record_id = product_id::TEXT AND price IS NOT NULL
WHERE namespace_name = 'product_descriptions_2024'
"""

_MIDYEAR_SNAPSHOT = sql.latest_per_record(
    f"{sql.ACCEPTED_UPLOADS} WHERE sent_at < '2024-07-01'"
)

UPLOAD_CHANGED_RECORDS = f"""
SELECT namespace_name, record_id,
       CASE WHEN earlier.upload_id IS NULL THEN 'new'
            WHEN earlier.vector_values = live.vector_values
             AND earlier.metadata_json IS NOT DISTINCT FROM live.metadata_json THEN 'unchanged'
            ELSE 'changed' END AS outcome
FROM {sql.LIVE_RECORDS} live LEFT JOIN {_MIDYEAR_SNAPSHOT} earlier USING (namespace_name, record_id)
"""

ROLL_BACK_INDEX = f"""
SELECT namespace_name, record_id, live.upload_id AS current_upload_id,
       earlier.upload_id AS restored_upload_id,
       {sql.norm("earlier.vector_values")} AS restored_norm,
       CASE WHEN earlier.upload_id IS NULL THEN 'removed'
            WHEN earlier.upload_id = live.upload_id THEN 'unchanged' ELSE 'restored' END AS outcome
FROM {sql.LIVE_RECORDS} live LEFT JOIN {_MIDYEAR_SNAPSHOT} earlier USING (namespace_name, record_id)
"""

INDEX_NAMESPACE_STATS = f"""
SELECT namespace_name, count(*) AS record_count, any_value(uploads) - count(*) AS superseded,
       count(*) FILTER (nonzero = 0) AS zero_vectors, min(norm) AS min_norm,
       avg(norm) AS mean_norm, max(norm) AS max_norm, avg(nonzero) AS mean_nonzero_slots,
       max(coalesce(strlen(metadata_json), 0)) AS max_metadata_bytes, max(sent_at) AS last_sent_at
FROM (SELECT *, {_NORM} AS norm, {_NONZERO} AS nonzero FROM {sql.LIVE_RECORDS})
JOIN (
    SELECT namespace_name, count(DISTINCT upload_id) AS uploads
    FROM {sql.ACCEPTED_UPLOADS} GROUP BY ALL
) USING (namespace_name)
GROUP BY namespace_name
"""

SLOT_STATISTICS = f"""
SELECT namespace_name, slot::INT AS slot, count(*) FILTER (x <> 0) AS nonzero_count,
       min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value, stddev_pop(x) AS deviation,
       avg(x * x / nullif(norm * norm, 0)) AS energy_share
FROM (
    SELECT namespace_name, norm, unnest(vector_values) AS x, unnest(range(1536)) AS slot
    FROM (SELECT *, {_NORM} AS norm FROM {sql.LIVE_RECORDS})
)
GROUP BY ALL
"""

JOIN_STORE_NAMESPACES = f"""
WITH named AS (
    SELECT namespace_name, record_id, vector_values AS v,
           CASE WHEN json_type({_OBJECT}, 'store_name') = 'VARCHAR'
                THEN {_OBJECT} ->> 'store_name' END AS store_name
    FROM {sql.LIVE_RECORDS}
)
SELECT record_id,
       CASE WHEN s.v IS NULL THEN 'logistics_only' WHEN l.v IS NULL THEN 'segmentation_only'
            ELSE 'both' END AS presence,
       s.v[1] AS total_sales, s.v[2] AS total_transactions, s.v[3] AS avg_transaction_value,
       s.v[4] AS purchase_frequency, s.v[5] AS population_density, s.v[6] AS total_population,
       l.v[3] AS total_quantity, l.v[4] AS region_slot, s.v[2] - l.v[1] AS transaction_gap,
       s.store_name = l.store_name AS same_name
FROM (SELECT * FROM named WHERE namespace_name = 'store-segmentation') s
FULL JOIN (SELECT * FROM named WHERE namespace_name = 'logistics') l USING (record_id)
"""

METADATA_KEY_PROFILE = f"""
SELECT namespace_name, entry.key AS key_name,
       CASE WHEN entry.type IN {_NUMBER_TYPES} THEN 'number'
            WHEN entry.type = 'VARCHAR' THEN 'string' ELSE lower(entry.type) END AS value_type,
       count(*) AS record_count, count(*) / any_value(objects) AS share
FROM (
    SELECT namespace_name, metadata_json, count(*) OVER (PARTITION BY namespace_name) AS objects
    FROM {sql.LIVE_RECORDS} WHERE {_IS_OBJECT}
), json_each({_OBJECT}) entry
GROUP BY ALL
"""

COERCE_METADATA_NUMBERS = rf"""
SELECT upload_id, field_name, coalesce(number, 0) AS number_value, number IS NULL AS defaulted
FROM (
    SELECT upload_id, entry.key AS field_name,
           trim(entry.value ->> '$', E' \t\n\r\f' || chr(11)) AS text,
           CASE
               WHEN entry.type = 'BOOLEAN' THEN (text = 'true')::DOUBLE
               WHEN regexp_full_match(text, '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)')
                   THEN ltrim(text, '+')::DOUBLE
           END AS number
    FROM (SELECT DISTINCT upload_id, metadata_json FROM vector_uploads), json_each({_OBJECT}) entry
    WHERE regexp_full_match(
        entry.key, 'price|area_sq_km|region_id|(vac|fc|ac|vmc)_(min|max)|ruc_max')
)
"""

RECORD_DRIFT_HISTORY = f"""
WITH sends AS (
    SELECT *, lag(vector_values) OVER history AS old_vector,
           lag(metadata_json) OVER history AS old_metadata, row_number() OVER history AS send_no,
           count(*) OVER (PARTITION BY namespace_name, record_id) AS sends
    FROM (SELECT DISTINCT ON (upload_id) * FROM {sql.ACCEPTED_UPLOADS})
    WINDOW history AS (PARTITION BY namespace_name, record_id ORDER BY sent_at, upload_id)
)
SELECT namespace_name, record_id, (row_number() OVER versions)::INT AS version_no, upload_id,
       sent_at AS valid_from, lead(sent_at) OVER versions AS valid_to,
       coalesce(lead(send_no) OVER versions, sends + 1) - send_no AS send_count,
       list_distance(vector_values, old_vector) AS distance,
       list_dot_product(vector_values, old_vector)
           / nullif({_NORM} * {sql.norm("old_vector")}, 0) AS cosine
FROM sends
WHERE vector_values IS DISTINCT FROM old_vector OR metadata_json IS DISTINCT FROM old_metadata
WINDOW versions AS (PARTITION BY namespace_name, record_id ORDER BY send_no)
"""
