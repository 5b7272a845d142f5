import json

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, to_json

from tablevec.functions import distinct, hashing, matrices, metadata, vectors
from tablevec.functions.numbers import safe_double
from tablevec.functions.text import concat_text, tokens
from tests.support import reference_hashed_counts, unit, vector
from tests.warehouses import INF, LONG_TEXT, NAN, SPECIAL_CHARS_TEXT


def evaluate(spark, data_type, values, column_fn):
    df = spark.createDataFrame(list(enumerate(values)), f"n int, value {data_type}")
    return [row[1] for row in sorted(df.select("n", column_fn(col("value"))).collect())]


@pytest.mark.parametrize(
    "kind, cases",
    [
        (
            "string",
            {
                None: 0,
                "abc": 0,
                "": 0,
                " 2 ": 2,
                "1e3": 1000,
                ".5": 0.5,
                "5.": 5,
                "nan": 0,
            },
        ),
        (
            "string",
            {"inf": INF, "-INFINITY": -INF, "1d": 0, "0x1p3": 0, "2,50": 0, "٣": 0},
        ),
        ("double", {None: 0, NAN: 0, -INF: -INF, -1.5: -1.5}),
        ("boolean", {None: 0, True: 1, False: 0}),
    ],
)
def test_safe_double(spark, kind, cases):
    assert evaluate(spark, kind, cases, safe_double) == list(cases.values())


def test_tokens_handle_unicode_without_normalization(spark):
    texts = ["Piña-COLADA_2x", "piña", "ΟΔΟΣ ½ 味粒 ٣", "?!", None]
    expected = [["piña", "colada", "2x"], ["pin", "a"], ["οδος", "味粒", "٣"], [], None]
    assert evaluate(spark, "string", texts, tokens) == expected


def test_concat_text_renders_null_as_none(spark):
    actual = evaluate(
        spark, "string", [" a", "", None], lambda text: concat_text(text, lit(1))
    )
    assert actual == [" a 1", " 1", "None 1"]


@pytest.mark.parametrize("dimension", [1, 7, 1536])
def test_hashed_counts_match_reference_implementation(spark, dimension):
    texts = ["blue", "Blue blue, BLUE", SPECIAL_CHARS_TEXT, LONG_TEXT]
    actual = evaluate(
        spark,
        "string",
        texts,
        lambda text: hashing.hashed_token_counts(text, dimension),
    )
    assert actual == [
        reference_hashed_counts(text, dimension).tolist() for text in texts
    ]


def test_cancelling_hash_collision_yields_embedding_but_no_weights(spark):
    text = next(
        f"blue w{n}"
        for n in range(10**5)
        if not reference_hashed_counts(f"blue w{n}", 1536).any()
    )
    texts = [text, "blue", "?", None]
    assert evaluate(spark, "string", texts, hashing.hashed_weights) == [
        [],
        [(345, 1)],
        None,
        None,
    ]
    one_hot = vector(*[0] * 345, 1)
    embeddings = evaluate(spark, "string", texts, hashing.hashed_embedding)
    assert embeddings == [one_hot, one_hot, None, None]


def test_hybrid_vectors_are_truncated_or_padded(spark):
    def build_vector(embedding):
        features = vectors.pack_features(lit(1), lit(2))
        return vectors.zero_pad(vectors.build_hybrid_vector(features, embedding, 5), 5)

    actual = evaluate(
        spark, "array<float>", [[3.0, 4.0, 5.0, 6.0], [3.0], None], build_vector
    )
    assert actual == [[1, 2, 3, 4, 5], [1, 2, 3, 0, 0], None]


def test_only_full_length_finite_nonzero_vectors_are_searchable(spark):
    values = [
        [0.0, -1.0],
        [0.0, -0.0],
        [1.0, NAN],
        [None, 1.0],
        [INF, 1.0],
        [1.0],
        [],
        None,
    ]
    actual = evaluate(
        spark, "array<float>", values, lambda v: vectors.is_searchable(v, 2)
    )
    assert actual == [True] + [False] * 7


def test_strip_padding_round_trip_is_bit_exact(spark):
    values = [
        vector(1, -0.0),
        vector(*[0] * 16, 1),
        vector(*[0] * 1535, -0.0),
        vector(),
    ]
    stripped = evaluate(spark, "array<double>", values, vectors.strip_padding)
    assert list(map(len, stripped)) == [16, 1536, 1536, 16]
    restored = evaluate(spark, "array<double>", stripped, vectors.zero_pad)
    assert np.array(restored).tobytes() == np.array(values).tobytes()


def test_null_or_non_finite_values_are_not_stripped_as_padding(spark):
    values = [vector(*[0] * 99, invalid_value) for invalid_value in (None, NAN, -INF)]
    stripped = evaluate(spark, "array<double>", values, vectors.strip_padding)
    assert list(map(len, stripped)) == [1536] * 3


def test_bitmask_distinct_counts_are_exact(spark):
    values = [-65, -64, -1, 0, 0, 31, 32, 63, 63, 64, 366, None]
    df = spark.createDataFrame(zip(values), "value int")
    value_col = col("value")
    counts_df = df.groupBy(distinct.bitmask_index(value_col)).agg(
        distinct.count_distinct_in_bitmask(value_col)
    )
    assert dict(counts_df.collect()) == {-2: 1, -1: 2, 0: 4, 1: 1, 5: 1, None: 0}
    assert (
        df.filter(value_col >= 0)
        .agg(distinct.count_distinct_bounded(value_col, 366))
        .first()[0]
        == 6
    )


def test_parse_json_object_matches_strict_parser(spark):
    # Synthetic metadata, deliberately truncated and corrupted.
    valid_json = '{"a": [1, {"b": null}], "c.d": "\\u00e9]", "": -1.5e3, "e": true}'
    texts = [valid_json[:end] for end in range(len(valid_json) + 1)]
    texts += [valid_json[:i] + valid_json[i + 1 :] for i in range(len(valid_json))]
    texts += [
        valid_json + suffix
        for suffix in (" \n", " x", "]", "}", ",", ",{}", ",{}]", valid_json)
    ]
    texts += [
        '{"x": {"a": 1, "a": 2}}',
        json.dumps({'😀":,': '\\"' * 20_000}, ensure_ascii=False),
    ]
    texts += [
        "{}",
        "[]",
        f"[{valid_json}]",
        "null",
        '""',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
    ]
    texts += ['{"a": 1, "a": 2}', '{"a": "\t"}', '{"a": 1} // note', "﻿{}"]

    def parse_strict(text):
        try:
            value = json.loads(text, parse_constant=int)
        except ValueError:
            return None
        return value if isinstance(value, dict) else None

    actual = evaluate(
        spark, "string", texts, lambda text: to_json(metadata.parse_json_object(text))
    )
    parsed = {
        text: entries
        and {key: json.loads(raw) for key, raw in json.loads(entries).items()}
        for text, entries in zip(texts, actual)
    }
    assert parsed == {text: parse_strict(text) for text in texts}


def test_upsert_json_entries_preserves_other_keys(spark):
    def update_metadata(text):
        values = {"name": lit(SPECIAL_CHARS_TEXT), "price": lit(None).cast("double")}
        return metadata.upsert_json_entries(metadata.parse_json_object(text), values)

    actual = evaluate(
        spark,
        "string",
        ['{"price": 1, "x": {"y": [2, "3"]}}', "{", None],
        update_metadata,
    )
    upserted = {"name": SPECIAL_CHARS_TEXT, "price": None}
    assert list(map(json.loads, actual)) == [
        upserted | {"x": {"y": [2, "3"]}},
        upserted,
        upserted,
    ]


@pytest.mark.parametrize("kind", [np.int8, np.float32, np.float64])
def test_packing_is_lossless_for_slices_and_chunks(kind):
    matrix = np.random.default_rng(0).uniform(-100, 100, (9, 5)).astype(kind)
    for column in (matrices.to_packed(matrix), matrices.to_list_array(matrix)):
        assert np.array_equal(matrices.to_matrix(column.slice(2, 4)), matrix[2:6])
        chunked = pa.chunked_array([column[:3], column[3:]])
        assert np.array_equal(matrices.to_matrix(chunked), matrix)


def test_normalize_rows_handles_extreme_magnitudes():
    rows = np.array([[3e300, 4e300], [3e-320, 4e-320], [3, 4], [0, 0]])
    assert np.allclose(
        matrices.normalize_rows(rows), [*[unit([3, 4])] * 3, [0, 0]], atol=1e-4
    )


def test_round_scores_matches_sql_rounding():
    scores = np.array([0.0078125, -0.0078125, 0.9499996, -1e-9])
    assert matrices.round_scores(scores).tolist() == [0.007813, -0.007813, 0.95, 0]
