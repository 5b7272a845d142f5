"""Test helpers for comparing results and building small warehouses."""

import datetime
import hashlib
import itertools
import math
import uuid
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tablevec.sources.schemas import SCHEMAS
from tablevec.sources.warehouse import declared_schema


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(row.values()) for row in collect_dicts(selected_df)), key=_row_sort_key
    )


def run_sql(folder, statement):
    """Run a DuckDB statement against the Parquet tables in a folder and return the rows as dicts."""
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            path = Path(folder, f"{table_name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{files}')"
            )
        result = conn.execute(statement)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    assert len(actual) == len(expected)

    def sort_rows(rows):
        return sorted(
            rows, key=lambda row: _row_sort_key([row[name] for name in sorted(row)])
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert actual_row.keys() == expected_row.keys()
        mismatched_columns = [
            name
            for name in actual_row
            if not _is_close(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ: {str(actual_row)[:600]} != {str(expected_row)[:600]}"


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def write_warehouse(folder, **tables):
    """Write all source tables to a folder. Tables are empty unless their rows are given as tuples."""
    for table_name in SCHEMAS:
        append_table_file(folder, table_name, tables.get(table_name, []))
    return str(folder)


def append_table_file(folder, table_name, rows):
    """Append a Parquet file to a table. Decimals, dates and timestamps may be given as strings."""
    schema = to_arrow_schema(declared_schema(table_name))
    typed_rows = [
        {f.name: _cast_value(value, f.type) for f, value in zip(schema, row)}
        for row in rows
    ]
    table_dir = Path(folder, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file, then rename it, so a stream watching the folder never reads a partial file.
    pq.write_table(pa.Table.from_pylist(typed_rows, schema), table_dir / ".arriving")
    Path(table_dir, ".arriving").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def vector(*leading, dimension=1536):
    """Return the given values zero-padded to `dimension`."""
    values = [None if value is None else float(value) for value in leading]
    return values + [0.0] * (dimension - len(values))


def unit(matrix):
    matrix = np.asarray(matrix, np.float64)
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def words(text):
    runs = itertools.groupby(
        text.lower(), lambda char: char.isalpha() or char.isdecimal()
    )
    return ["".join(chars) for is_word, chars in runs if is_word]


def reference_hashed_counts(text, dimension):
    """Compute signed feature-hashed word counts with a plain loop, as a reference implementation."""
    counts = np.zeros(dimension)
    for word in words(text):
        digest = hashlib.md5(word.encode()).hexdigest()
        counts[int(digest[:8], 16) % dimension] += -1 if int(digest[8], 16) % 2 else 1
    return counts


def _cast_value(value, arrow_type):
    if value is None:
        return None
    if pa.types.is_decimal(arrow_type):
        return Decimal(str(value))
    if pa.types.is_date(arrow_type):
        return datetime.date.fromisoformat(str(value))
    if pa.types.is_timestamp(arrow_type):
        return datetime.datetime.fromisoformat(str(value))
    return value


def _row_sort_key(values):
    """Build a sort key that compares exact values first, so floating-point noise rarely affects order."""
    exact_keys, float_keys = [], []
    for value in values:
        if isinstance(value, float):
            float_keys.append((math.isnan(value), 0 if math.isnan(value) else value))
        exact_keys.append(
            (value is None, 0 if isinstance(value, float | list | None) else value)
        )
    return exact_keys, float_keys


def _is_close(actual, expected):
    if actual is None or expected is None:
        return actual is expected
    if isinstance(actual, list):
        actual = np.array(actual, float)
        expected = np.array(expected, float)
        return actual.shape == expected.shape and np.allclose(
            actual, expected, 1e-9, 1e-12, equal_nan=True
        )
    if isinstance(actual, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected
