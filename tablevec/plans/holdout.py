"""Deterministic train/test split."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when


def split_name(key: str) -> Column:
    """Return 'test' for keys divisible by 5 and 'train' otherwise. Stable across runs."""
    return when(col(key) % 5 == 0, "test").otherwise("train")
