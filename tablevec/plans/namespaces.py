"""Namespaces of the shared vector table."""

SEGMENTATION = "store-segmentation"
SEGMENTATION_SCALED = "store-segmentation-scaled"
CRITERIA = "segmentcriteria"
LOGISTICS = "logistics"
PRODUCTS = "product_descriptions_2024"
SALESREPS = "salespersonnel-data"

# Maps each fallback namespace, used by uploads that specified none, to the intended namespace.
FALLBACK_NAMESPACES = {"default_namespace": PRODUCTS, "default": SALESREPS}

# Source table and key column for each namespace's record IDs.
ID_SOURCES = {
    SEGMENTATION: ("stores", "store_id"),
    CRITERIA: ("segment_criteria", "criteria_id"),
    LOGISTICS: ("stores", "store_id"),
    PRODUCTS: ("products", "product_id"),
    SALESREPS: ("sales_personnel", "salesrep_id"),
}
