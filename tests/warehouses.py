"""Small warehouse datasets for tests. All names, texts and malformed values are synthetic."""

import numpy as np

from tablevec.sources.schemas import THRESHOLDS
from tests.support import vector

NAN, INF = float("nan"), float("inf")


def make_sale(
    transaction_id, store_id, salesrep_id, value, quantity, sale_date, loaded_at=None
):
    return (
        transaction_id,
        store_id,
        salesrep_id,
        value,
        quantity,
        sale_date,
        loaded_at or f"{sale_date} 20:00",
    )


def rule(criteria_id, subsegment_id, grade=None, **bounds):
    return criteria_id, subsegment_id, *[bounds.get(name) for name in THRESHOLDS], grade


def random_vector(seed, dimension=1536):
    return (
        np.random.default_rng(seed)
        .standard_normal(dimension)
        .astype(np.float32)
        .tolist()
    )


def interpolate_vectors(start, end, weight):
    return (np.float32(start) * (1 - weight) + np.float32(end) * weight).tolist()


# Small enough to compute every expected vector by hand.
BASELINE_TABLES = {
    "store_transactions": [
        make_sale(100, 1, 7, 10, 1, "2024-01-01"),
        make_sale(101, 1, 7, 30, 3, "2024-01-01"),
        make_sale(102, 1, 8, None, 2, "2024-01-02"),
        make_sale(103, 2, 7, 50, 5, "2024-01-03"),
        make_sale(104, 3, 9, None, None, "2024-01-04"),
        make_sale(105, 99, 7, 70, 7, "2024-01-05"),
    ],
    "stores": [
        (1, "A", "1 Main", 10),
        (2, "B", "2 Main", 10),
        (3, "C", "3 Main", 20),
        (4, "D", "4 Main", 10),
    ],
    "regions": [(10, "North", "Alpha"), (20, "South", "Beta")],
    "population_density": [(10, 250, 5000, 20)],
    "sales_personnel": [(7, "Rep7", 10), (8, "Rep8", 30), (9, "Rep9", 20)],
    "products": [
        (1, "Chips", "salted corn chips", "1.50", 5),
        (2, "Nuts", None, 2, 5),
        (3, "Gum", "mint gum", None, 6),
        (4, "Candy", "piña", "0.25", 6),
    ],
    "segments": [(1, "Retail"), (2, "Wholesale")],
    "subsegments": [(11, 1, "Small"), (12, 1, "Large")],
    "segment_criteria": [(111, 11, 10, 100, 1, None, 2, 3, 4, 5, 30, "low")],
}

SPECIAL_CHARS_TEXT = ' "Ünï\\çóde",\r\n\t🌽 \r'
LONG_TEXT = " ".join(f"word{n % 3000}" for n in range(9000)) + " finale"

_PRODUCTS_NAMESPACE = "product_descriptions_2024"
_CHIPS_METADATA = (
    '{"product_name": "Chips", "price": 1.5e0, "product_category_id": 5.0}'
)
_ESCAPED_NAME_METADATA = '{"store_name": "\\u0041"}'
_NESTED_PRICE_METADATA = '{"region_id": " 2.5 ", "a.b": {"price": 1}}'

# Covers nulls, duplicates, ties, orphaned foreign keys and malformed values across all tables.
EDGE_CASE_TABLES = {
    "store_transactions": [
        *BASELINE_TABLES["store_transactions"],
        *[make_sale(1, 1, 7, "0.10", 1, "2023-12-31")] * 40,
        make_sale(1, 1, 7, "0.10", 1, "2023-12-31", "2024-01-07 23:59:59.999999"),
        make_sale(1, 1, 7, "0.10", 1, "2023-12-31", "2024-01-08 00:00"),
        make_sale(1, None, None, -5, -1, "2024-02-29"),
        *[make_sale(None, 2, 6, "19.99", 2, "2024-12-31")] * 2,
        *[make_sale(None, None, None, None, None, None, "2024-12-01 00:00")] * 2,
        *[make_sale(7, 3, 9, None, None, None, "2024-03-01 00:00")] * 2,
        *[make_sale(8 + n, 5, 5, "0.10", 1, f"2024-06-0{n + 1}") for n in range(3)],
        make_sale(
            20, 3, 5, "9999999999999999.99", 10**15, "2024-11-30", "2024-12-01 00:00"
        ),
        make_sale(21, -6, 99, 0, 0, "1970-01-01", "2024-05-01 00:00"),
        make_sale(22, 7, 4, 12, 3, "2044-01-01", "2024-05-01 00:00"),
        make_sale(23, 8, 4, -12, 3, "2023-01-01"),
        make_sale(24, 10, 6, 8, 1, "2022-11-01"),
        make_sale(25, 10, 6, None, 1, "2023-07-01"),
    ],
    "stores": [
        *BASELINE_TABLES["stores"],
        (5, SPECIAL_CHARS_TEXT, "", 10),
        (-6, None, None, None),
        (7, "", LONG_TEXT, 77),
        (8, "A", SPECIAL_CHARS_TEXT, 40),
        (10, "J", "10 Main", 50),
    ],
    "regions": [*BASELINE_TABLES["regions"], (40, None, "Alpha"), (50, "north ", None)],
    "population_density": [
        *BASELINE_TABLES["population_density"],
        (40, None, 10, 1),
        (50, "0.01", 0, None),
        (77, 1, 1, 1),
    ],
    "sales_personnel": [
        *BASELINE_TABLES["sales_personnel"],
        (6, None, 10),
        (5, SPECIAL_CHARS_TEXT, 10),
        (4, "Rep4", None),
        (3, "Idle", 10),
        (2, "Idle", 10),
    ],
    "products": [
        *BASELINE_TABLES["products"],
        (5, None, "salted corn chips", 0, None),
        (6, "Empty", "", -1, 5),
        (7, "Marks", "— ½ ?!", 1, 5),
        (8, SPECIAL_CHARS_TEXT, SPECIAL_CHARS_TEXT, "9999999999999999.99", 5),
        (9, "Long", LONG_TEXT, 3, 6),
        (10, "Shouted", "CHIPS, corn; Salted", 2, 5),
        (-11, None, None, None, None),
        (12, "New", "never sent", 1, 7),
        (13, "Short", "short answer", 1, 6),
        (14, "Wide", "wide answer", 1, 6),
        (15, "Broken", "broken answer", 1, 6),
    ],
    "segments": [*BASELINE_TABLES["segments"], (3, None), (4, "?")],
    "subsegments": [
        *BASELINE_TABLES["subsegments"],
        (13, None, "Orphan"),
        (31, 3, None),
        (41, 4, "!"),
        (42, 4, "…"),
    ],
    "segment_criteria": [
        *BASELINE_TABLES["segment_criteria"],
        rule(1, 13),
        rule(2, None),
        rule(3, 11, fc_min=9, fc_max=2),
        rule(4, 31, SPECIAL_CHARS_TEXT, vmc_min="0.10", vmc_max="0.10"),
        rule(5, 41, "", fc_min="1.50", fc_max="2.50", vac_min=50),
        rule(6, 11, fc_min=-(10**15), fc_max=10**15, ruc_max=31),
    ],
    "embedding_responses": [
        (1, "salted corn chips", random_vector(1), "2024-01-01"),
        (5, "salted corn chips", random_vector(1), "2024-01-01"),
        (98, "piña", random_vector(2), "2024-02-01"),
        (4, "piña", random_vector(3), "2024-01-01"),
        (2, None, [2 * x for x in random_vector(1)], "2024-01-01"),
        (3, "mint gum", random_vector(3), "2024-01-01"),
        (
            6,
            "",
            interpolate_vectors(random_vector(1), random_vector(4), 0.2),
            "2024-01-01",
        ),
        (
            7,
            "older text",
            interpolate_vectors(random_vector(1), random_vector(4), 0.35),
            "2024-01-01",
        ),
        (8, SPECIAL_CHARS_TEXT, None, "2024-01-01"),
        (9, LONG_TEXT, vector(), "2024-01-01"),
        (10, "older text", random_vector(1), "2024-01-01"),
        (-11, None, [0.0] * 100 + random_vector(5, 1436), "2024-01-01"),
        (13, "short answer", random_vector(6, 768), "2024-01-01"),
        (14, "wide answer", [*random_vector(7, 3071), NAN], "2024-01-01"),
        (15, "broken answer", vector(1, None), "2024-01-01"),
        (96, "x", [], "2024-01-01"),
        (97, "x", vector(1, -INF), "2024-01-01"),
    ],
    "vector_uploads": [
        *[
            (
                1,
                "logistics",
                "1",
                vector(3, 20, 6, 10),
                _ESCAPED_NAME_METADATA,
                "2024-01-01",
            )
        ]
        * 3,
        (
            2,
            "logistics",
            "1",
            vector(3, 20, 6, 10),
            _ESCAPED_NAME_METADATA,
            "2024-01-01",
        ),
        (3, "logistics", "1", vector(NAN), "{}", "2024-09-01"),
        (
            4,
            "store-segmentation",
            "1",
            vector(40, 4),
            '{"store_name": "A"}',
            "2024-07-01",
        ),
        (5, "store-segmentation", "1", vector(), None, "2024-06-30 23:59:59"),
        (6, "store-segmentation", "1", vector(), "", "2024-06-30 23:59:59"),
        (
            7,
            "store-segmentation",
            "01",
            [-0.0] * 1536,
            '{"store_name": 1} x',
            "2024-01-01",
        ),
        (8, "store-segmentation", "01", vector(), '{"store_name": 1} x', "2024-01-02"),
        (9, "logistics", "1 ", vector(1), _NESTED_PRICE_METADATA, "2024-08-01"),
        (10, None, "1", vector(1), "{}", "2024-01-01"),
        (11, "", None, None, "{}", "2024-01-01"),
        (12, "logistics", "", vector(1), "{}", "2024-01-01"),
        (13, "logistics", "2", [], "[]", "2024-01-01"),
        (14, "logistics", "3", [1.0] * 16, "null", "2024-01-01"),
        (
            15,
            "logistics",
            "4",
            vector(1, None),
            '{"price": "1_000", "fc_min": ".5"}',
            "2024-01-01",
        ),
        (
            16,
            "logistics",
            "5",
            None,
            '{"price": "-Infinity", "ac_max": "1d"}',
            "2024-01-01",
        ),
        (
            17,
            "2024",
            "012",
            vector(5e-324, 1e100),
            '{"vac_min": true, "Price": 1}',
            "2024-01-01",
        ),
        (
            18,
            "trial/run 1",
            "None",
            vector(0.1),
            '{"price": null, "tags": [1]}',
            "2024-01-01",
        ),
        (
            19,
            " ",
            SPECIAL_CHARS_TEXT,
            vector(1),
            '{"price": "nan", "ruc_max": false}',
            "2024-01-01",
        ),
        (20, "__HIVE_DEFAULT_PARTITION__", "1", vector(1), '{"price": ', "2024-01-01"),
        (
            21,
            "é*" * 200,
            "1",
            vector(1),
            '{"vmc_max": "+1E3", "fc_max": [2]}',
            "2024-01-01",
        ),
        (22, _PRODUCTS_NAMESPACE, "1", random_vector(1), _CHIPS_METADATA, "2024-02-01"),
        (
            23,
            _PRODUCTS_NAMESPACE,
            "10",
            random_vector(1),
            '{"price": "2", "note": {"a": [1, null]}}',
            "2024-02-01",
        ),
        (24, _PRODUCTS_NAMESPACE, "9", random_vector(1), '{"product_na', "2024-08-01"),
        (25, _PRODUCTS_NAMESPACE, "3", random_vector(2), "{}", "2024-02-01"),
        (26, _PRODUCTS_NAMESPACE, "3", vector(), "{}", "2024-08-01"),
        (
            27,
            _PRODUCTS_NAMESPACE,
            "5",
            random_vector(3),
            '{"product_name": null, "price": 0}',
            "2024-02-01",
        ),
        (28, _PRODUCTS_NAMESPACE, "8", random_vector(4), None, "2024-02-01"),
        (29, "default_namespace", "1", random_vector(5), "{}", "2024-02-01"),
        (30, "default_namespace", "9", random_vector(6), "{}", "2024-02-01"),
        (31, "default", "77", vector(1, 2), "{}", "2024-02-01"),
        *[
            (
                40 + n,
                "segmentcriteria",
                "None",
                vector(n // 3 % 2),
                "{}",
                f"2024-0{1 + n // 4}-01",
            )
            for n in range(30)
        ],
    ],
    "search_requests": [
        (1, "corn chips", random_vector(1), 3, None, None),
        (2, "corn chips", random_vector(1), None, 5, "1.50"),
        (3, " FINALE ", [1e-30 * x for x in random_vector(3)], 100, 6, None),
        (4, "piña", random_vector(2), 0, None, None),
        (5, "", random_vector(4), -1, None, None),
        (6, None, [0.0] * 300 + random_vector(5, 1236), 2**31 - 1, 99, None),
        (7, "unknown", vector(), 5, None, None),
        (8, "gum", None, 5, None, None),
        (9, "?", vector(NAN), 5, None, 0),
    ],
    "orders": [
        (1, 1, "O", 10.0, "2024-01-01", "1-URGENT"),
        (2, 1, "F", NAN, None, None),
        (3, 1, "F", INF, None, "5-LOW"),
        (4, None, None, None, "2024-01-01", "2-HIGH"),
        (5, None, "O", 5.0, "2024-01-01", "2-HIGH"),
        (6, 2, "-", 1.0, "2024-01-01", "?"),
    ],
    "lineitem": [
        (1, 10),
        (1, 10),
        (2, 11),
        (3, None),
        (4, 10),
        (6, 10),
        (6, 12),
        (99, 13),
    ],
}
