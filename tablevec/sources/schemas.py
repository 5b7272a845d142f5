"""Declared schemas for all source tables."""

# Threshold columns of a segment rule, in vector slot order.
THRESHOLDS = (
    "vac_min",
    "vac_max",
    "fc_min",
    "fc_max",
    "ac_min",
    "ac_max",
    "vmc_min",
    "vmc_max",
    "ruc_max",
)

SCHEMAS = {
    "store_transactions": (
        "transaction_id bigint, store_id bigint, salesrep_id bigint, total_value decimal(18,2), "
        "quantity bigint, purchase_date date, loaded_at timestamp_ntz"
    ),
    "stores": "store_id bigint, store_name string, address string, region_id bigint",
    "sales_personnel": "salesrep_id bigint, salesrep_name string, region_id bigint",
    "regions": "region_id bigint, department string, municipality string",
    "population_density": (
        "density_id bigint, population_density decimal(18,2), total_population bigint, "
        "area_sq_km decimal(18,2)"
    ),
    "products": (
        "product_id bigint, product_name string, description string, price decimal(18,2), "
        "product_category_id bigint"
    ),
    "segments": "segment_id bigint, segment_name string",
    "subsegments": "subsegment_id bigint, segment_id bigint, subsegment_name string",
    "segment_criteria": (
        "criteria_id bigint, subsegment_id bigint, "
        + "".join(f"{name} decimal(18,2), " for name in THRESHOLDS)
        + "il_description string"
    ),
    "embedding_responses": (
        "product_id bigint, input_text string, embedding array<float>, received_at timestamp_ntz"
    ),
    "vector_uploads": (
        "upload_id bigint, namespace_name string, record_id string, vector_values array<double>, "
        "metadata_json string, sent_at timestamp_ntz"
    ),
    "search_requests": (
        "request_id bigint, query_text string, query_vector array<float>, top_k int, "
        "product_category_id bigint, max_price decimal(18,2)"
    ),
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string"
    ),
    "lineitem": "l_orderkey bigint, l_partkey bigint",
}
