"""DuckDB reference queries that compute the exact results of the product jobs."""

from tablevec.plans import sql

RESPONSES = f"(SELECT * FROM embedding_responses WHERE {sql.is_usable('embedding')})"
REQUESTS = f"(SELECT * FROM search_requests WHERE {sql.is_usable('query_vector')})"
_CATALOGUE = f"(SELECT * FROM products JOIN {RESPONSES} USING (product_id))"


def top_k_per_request(
    scores_sql: str, id_column: str, *columns: str, k: str = "coalesce(top_k, 10)"
) -> str:
    """Build SQL for each request's top `k` rows of a query over `requests` and `responses`."""
    return f"""
    WITH requests AS MATERIALIZED {REQUESTS}, responses AS MATERIALIZED {RESPONSES}
    SELECT request_id,
           (row_number() OVER (PARTITION BY request_id ORDER BY score DESC, {id_column}))::INT
               AS hit_rank,
           {", ".join([id_column, *columns])}
    FROM ({scores_sql}) QUALIFY hit_rank <= {k}
    """


def hashed_slots(table: str, key: str, text_column: str) -> str:
    """Build a subquery of the signed and unsigned token counts per key and hash bucket (`slot`)."""
    return rf"""(
        SELECT {key}, (('0x' || md5(token)[:8])::BIGINT % 1536)::INT AS slot, count(*) AS unsigned,
               sum(CASE WHEN ('0x' || md5(token)[9])::INT % 2 = 0 THEN 1 ELSE -1 END) AS signed
        FROM (
            SELECT {key}, unnest(regexp_extract_all(lower({text_column}), '[\p{{L}}\p{{Nd}}]+')) AS token
            FROM {table}
        )
        GROUP BY ALL
    )"""


def _hashed_weights(table: str, key: str, text_column: str) -> str:
    return f"""
    SELECT {key}, slot, signed / sqrt(sum(signed * signed) OVER (PARTITION BY {key})) AS weight
    FROM {hashed_slots(table, key, text_column)} WHERE signed <> 0
    """


def embedding_weights(table: str, key: str, text_column: str) -> str:
    """Build a subquery of the offline embedder's vector components, per key and `slot`."""
    return f"""(
        SELECT {key}, slot, n / sqrt(sum(n * n) OVER (PARTITION BY {key})) AS weight
        FROM (
            SELECT *, if(bool_or(signed <> 0) OVER (PARTITION BY {key}), signed, unsigned) AS n
            FROM {hashed_slots(table, key, text_column)}
        )
    )"""


EMBED_TEXT_HASHED = _hashed_weights("products", "product_id", "description")

EMBED_WITH_CALLER_MODEL = """
SELECT product_id,
       CASE WHEN description IS NULL THEN 'null_text' WHEN slots IS NULL THEN 'embed_failed'
            ELSE 'ok' END AS outcome,
       CASE WHEN slots IS NOT NULL THEN 1536 END AS dimension,
       list_unique(slots)::INT AS nonzero_slots, list_sum(slots)::BIGINT AS weighted_sum
FROM (
    SELECT *, CASE WHEN length(description) BETWEEN 1 AND 8000
        THEN [unicode(letter) % 1536 FOR letter IN regexp_extract_all(description, '(?s).')]
    END AS slots
    FROM products
)
"""

EMBEDDING_BACKLOG = f"""
SELECT min(product_id) AS first_product_id, description, count(*) AS product_count,
       length(description)::INT AS description_length,
       CASE WHEN bool_or(description IN (SELECT input_text FROM embedding_responses)) THEN 'failed'
            WHEN bool_or(product_id IN (SELECT product_id FROM embedding_responses)) THEN 'edited'
            ELSE 'new' END AS cause
FROM products ANTI JOIN {RESPONSES} ON input_text = description
WHERE price IS NOT NULL AND {sql.has_token("description")}
GROUP BY description
"""

_LATEST_RESPONSES = f"""(
    SELECT * FROM {RESPONSES}
    QUALIFY row_number() OVER (PARTITION BY input_text ORDER BY received_at DESC, product_id) = 1
)"""

EMBED_WITH_HOSTED_MODEL = f"""
WITH texts(embedded_text) AS (
    SELECT description FROM products UNION ALL SELECT {sql.RULE_TEXT} FROM {sql.HIERARCHY_ROWS}
)
SELECT embedded_text, count(*) AS row_count, embedding, NULL::TEXT AS embed_error,
       if(embedding IS NULL, 'pending', 'warehouse') AS origin
FROM texts LEFT JOIN {_LATEST_RESPONSES} ON input_text = embedded_text
WHERE {sql.has_token("embedded_text")}
GROUP BY embedded_text, embedding
"""

PRODUCT_VECTORS_FROM_RESPONSES = f"""
SELECT p.product_id::TEXT AS record_id,
       CASE WHEN description IS NULL THEN 'null_text' WHEN price IS NULL THEN 'null_price'
            WHEN embedding IS NULL THEN 'pending' ELSE 'written' END AS outcome,
       answer.product_id AS source_product_id, embedding[1]::DOUBLE AS slot_0,
       {sql.norm("embedding")} AS norm, length(input_text)::INT AS description_length
FROM products p
LEFT JOIN {_LATEST_RESPONSES} answer ON input_text = description AND price IS NOT NULL
"""

_NUMERIC_FEATURES = "[coalesce(price, 0)::DOUBLE, coalesce(length(description), 0)]"
HYBRID_ROWS = f"""(
    SELECT product_id::TEXT AS record_id, len(embedding)::INT AS size,
           {sql.padded(f"{_NUMERIC_FEATURES} || embedding::DOUBLE[]")} AS vector_values
    FROM products JOIN embedding_responses USING (product_id)
    WHERE len(embedding) > 0 AND {sql.is_finite("embedding[:1534]")}
)"""

PRODUCT_HYBRID_VECTORS = f"""
SELECT record_id, len(vector_values)::INT AS dimension, vector_values[1] AS slot_0,
       vector_values[2] AS slot_1, vector_values[3] AS slot_2, vector_values[1536] AS slot_1535,
       greatest(size - 1534, 0) AS cut_values, greatest(1534 - size, 0) AS padded_slots,
       {sql.norm("vector_values[3:]")} AS tail_norm
FROM {HYBRID_ROWS}
"""

COSINE_TOP_K = top_k_per_request(
    f"""
    SELECT request_id, top_k, record_id, {sql.score("query_vector", "vector_values")} AS score
    FROM requests, {sql.LIVE_RECORDS}
    WHERE namespace_name = 'product_descriptions_2024' AND {sql.is_usable("vector_values")}
    """,
    "record_id",
    "score",
)

FILTERED_PRODUCT_SEARCH = top_k_per_request(
    f"""
    SELECT request_id, top_k, product_id, product_name, price,
           {sql.score("query_vector", "embedding")} AS score
    FROM requests r, products p JOIN responses USING (product_id)
    WHERE (r.product_category_id IS NULL OR r.product_category_id = p.product_category_id)
      AND (max_price IS NULL OR price <= max_price)
    """,
    "product_id",
    "product_name",
    "price",
    "score",
)

COSINE_RANGE_SEARCH = f"""
WITH requests AS MATERIALIZED {REQUESTS}, responses AS MATERIALIZED {RESPONSES}
SELECT request_id, product_id, {sql.score("query_vector", "embedding")} AS score
FROM requests, responses WHERE score >= 0.8
"""

_LEXICAL_SCORES = f"""
SELECT request_id, top_k, product_id, round(sum(asked.weight * found.weight), 6) AS score
FROM ({_hashed_weights("search_requests", "request_id", "query_text")}) asked
JOIN ({EMBED_TEXT_HASHED}) found USING (slot)
JOIN search_requests USING (request_id)
GROUP BY ALL HAVING score > 0
"""

PRODUCT_TEXT_SEARCH = top_k_per_request(_LEXICAL_SCORES, "product_id", "score")

_VECTOR_SCORES = f"""
SELECT request_id, top_k, product_id, {sql.score("query_vector", "embedding")} AS score
FROM requests, responses SEMI JOIN products USING (product_id)
"""

HYBRID_PRODUCT_SEARCH = top_k_per_request(
    f"""
    WITH words AS ({top_k_per_request(_LEXICAL_SCORES, "product_id", k="hit_rank")}),
    vectors AS ({top_k_per_request(_VECTOR_SCORES, "product_id", k="hit_rank")})
    SELECT request_id, top_k, product_id, words.hit_rank::BIGINT AS word_rank,
           vectors.hit_rank::BIGINT AS vector_rank,
           coalesce(1 / (60 + word_rank), 0) + coalesce(1 / (60 + vector_rank), 0) AS score
    FROM words FULL JOIN vectors USING (request_id, product_id)
    JOIN search_requests USING (request_id)
    """,
    "product_id",
    "word_rank",
    "vector_rank",
    "score",
)

SEARCH_PRODUCT_INDEX = top_k_per_request(
    f"""
    SELECT request_id, top_k, product_id::TEXT AS record_id, product_name, price::DOUBLE AS price,
           round(sum(asked.weight * found.weight), 6) AS score
    FROM {embedding_weights("search_requests", "request_id", "query_text")} asked
    JOIN {embedding_weights("products", "product_id", "description")} found USING (slot)
    JOIN search_requests r USING (request_id)
    JOIN products p USING (product_id)
    WHERE p.price <= coalesce(max_price, p.price)
      AND (r.product_category_id IS NULL OR r.product_category_id = p.product_category_id)
    GROUP BY ALL HAVING score > 0
    """,
    "record_id",
    "product_name",
    "price",
    "score",
)

TRUNCATION_RECALL = f"""
WITH widths(width) AS (VALUES (64), (256), (768), (1527), (1536)),
asked AS MATERIALIZED (SELECT request_id, width, query_vector[:width] AS q FROM {REQUESTS}, widths),
found AS MATERIALIZED (SELECT product_id, width, embedding[:width] AS e FROM {RESPONSES}, widths),
lists AS (
    SELECT request_id, width,
           list(product_id ORDER BY {sql.score("q", "e")} DESC, product_id)[:10] AS best
    FROM asked JOIN found USING (width)
    WHERE {sql.nonzero_count("q")} > 0 AND {sql.nonzero_count("e")} > 0
    GROUP BY ALL
)
SELECT request_id, width AS kept_slots, coalesce(len(whole), 0)::INT AS full_hits,
       coalesce(len(list_intersect(whole, best)), 0)::INT AS shared_hits,
       coalesce(whole[1] = best[1], false) AS same_best
FROM asked
LEFT JOIN lists USING (request_id, width)
LEFT JOIN (SELECT request_id, best AS whole FROM lists WHERE width = 1536) USING (request_id)
WHERE width < 1536
"""

PRODUCT_SUBSTITUTE_PAIRS = f"""
WITH catalogue AS MATERIALIZED {_CATALOGUE}
SELECT a.product_id, b.product_id AS substitute_id,
       {sql.score("a.embedding", "b.embedding")} AS score,
       b.price::DECIMAL(19, 2) - a.price AS price_gap
FROM catalogue a JOIN catalogue b ON a.product_id < b.product_id WHERE score >= 0.95
"""

PRODUCT_FAMILIES = f"""
WITH RECURSIVE catalogue AS MATERIALIZED {_CATALOGUE},
links AS MATERIALIZED (
    SELECT a.product_id AS one, b.product_id AS other
    FROM catalogue a JOIN catalogue b USING (product_category_id)
    WHERE one <> other AND {sql.score("a.embedding", "b.embedding")} >= 0.95
),
reachable(product_id, relative) AS (
    SELECT product_id, product_id FROM catalogue
    UNION
    SELECT product_id, other FROM reachable JOIN links ON one = relative
)
SELECT product_id, min(relative) AS family_id, count(*) AS family_size,
       (SELECT count(*) FROM links WHERE one = product_id) AS link_count
FROM reachable GROUP BY product_id
"""

MISFILED_PRODUCTS = f"""
WITH labelled AS MATERIALIZED (
    SELECT *, {sql.norm("embedding")} AS norm FROM {_CATALOGUE}
    WHERE product_category_id IS NOT NULL
), slots AS (
    SELECT product_category_id AS category, unnest(range(1536)) AS slot,
           unnest(embedding::DOUBLE[]) / norm AS x
    FROM labelled
), centres AS (
    SELECT category, list(mean ORDER BY slot) AS centre
    FROM (SELECT category, slot, avg(x) AS mean FROM slots GROUP BY ALL) GROUP BY ALL
), scores AS (
    SELECT product_id, product_category_id, category,
           CASE WHEN {sql.norm("centre")} = 0 THEN 0 ELSE {sql.score("embedding", "centre")} END
               AS score
    FROM labelled, centres
)
SELECT product_id, product_category_id,
       max(score) FILTER (category = product_category_id) AS own_score,
       first(category ORDER BY score DESC, category) AS best_category_id, max(score) AS best_score,
       best_score > own_score AS is_misfiled
FROM scores GROUP BY product_id, product_category_id
"""
