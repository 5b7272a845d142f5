"""Vector expressions over array columns. Indices are zero-based."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_min,
    array_remove,
    array_repeat,
    array_size,
    arrays_overlap,
    coalesce,
    concat,
    get,
    greatest,
    lit,
    sqrt,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from tablevec.functions.numbers import INFINITY, NAN

DIMENSION = 1536

# Vectors with only zeros beyond this length are shuffled and stored without their padding.
_SHORT_VECTOR_SIZE = 16


def pack_features(*features: Column) -> Column:
    """Assemble the features into an array of doubles. Nulls become NaN, which fails `is_finite`."""
    elements = [coalesce(feature.cast("double"), lit(NAN)) for feature in features]
    return array(*elements).cast("array<double>")


def zero_pad(vector: Column, dimension: int | Column = DIMENSION) -> Column:
    """Right-pad the vector with zeros to `dimension` elements."""
    return concat(vector, array_repeat(lit(0.0), dimension - F.size(vector)))


def padded_size(vector: Column, dimension: int = DIMENSION) -> Column:
    """Return the vector's size after `zero_pad`, without materializing the padded vector."""
    return greatest(F.size(vector), lit(dimension))


def strip_padding(vector: Column, dimension: int = DIMENSION) -> Column:
    """Strip the zero padding from a short vector. `zero_pad` restores it bit for bit."""
    if dimension <= _SHORT_VECTOR_SIZE:
        return vector
    tail = F.slice(vector, _SHORT_VECTOR_SIZE + 1, dimension)
    is_padded = (
        (F.size(vector) == dimension)
        # Check one element first, so dense vectors short-circuit before the tail is copied.
        & (get(vector, _SHORT_VECTOR_SIZE) == 0)
        & is_zero(tail)
        # Unlike a comparison, this distinguishes -0.0 from 0.0, and is null if the tail has a null.
        & ~arrays_overlap(tail, array(lit(-0.0)))
    )
    return when(is_padded, F.slice(vector, 1, _SHORT_VECTOR_SIZE)).otherwise(vector)


def truncate(vector: Column, size: int) -> Column:
    """Return the first `size` elements, without renormalizing."""
    return F.slice(vector, 1, size)


def build_hybrid_vector(
    features: Column, embedding: Column, dimension: int = DIMENSION
) -> Column:
    """Concatenate the features and embedding, truncated to `dimension`. Null if either is null."""
    return truncate(concat(features, embedding.cast("array<double>")), dimension)


def is_non_empty(vector: Column) -> Column:
    """Return whether the vector is neither null nor empty."""
    return vector.isNotNull() & (F.size(vector) > 0)


def is_finite(vector: Column) -> Column:
    """Return whether the vector is non-null and has no null, NaN or infinite elements."""
    # Use float literals: a double would make Spark upcast a whole float vector for each check.
    has_nan, has_pos_inf, has_neg_inf = (
        array_contains(vector, lit(value).cast("float"))
        for value in (NAN, INFINITY, -INFINITY)
    )
    # array_contains returns null, not false, if there is no match and the array contains a null.
    return (has_nan | has_pos_inf | has_neg_inf).eqNullSafe(False)


def is_zero(vector: Column) -> Column:
    """Return whether every element is zero, in which case the vector cannot be normalized."""
    return (array_max(vector) == 0) & (array_min(vector) == 0)


def is_storable(vector: Column, dimension: int = DIMENSION) -> Column:
    """Whether the vector has exactly `dimension` finite values."""
    return F.size(vector).eqNullSafe(dimension) & is_finite(vector)


def is_searchable(vector: Column, dimension: int = DIMENSION) -> Column:
    """Return whether the vector is storable and non-zero, so that cosine similarity is defined."""
    return is_storable(vector, dimension) & ~is_zero(vector)


def nonzero_count(vector: Column) -> Column:
    """Return the number of non-zero elements."""
    return array_size(array_remove(vector, 0.0))


def squared_norm(vector: Column) -> Column:
    """Return the squared L2 norm, computed in double precision."""
    return aggregate(vector.cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x)


def norm(vector: Column) -> Column:
    """Return the L2 (Euclidean) norm."""
    return sqrt(squared_norm(vector))


def distance(left: Column, right: Column) -> Column:
    """Return the Euclidean distance, treating the shorter vector as zero-padded."""
    return norm(zip_with(left, right, lambda x, y: zeroifnull(x) - zeroifnull(y)))


def cosine(left: Column, right: Column) -> Column:
    """Return the cosine similarity, zero-padding the shorter vector. Null for a zero vector."""
    products = zip_with(left, right, lambda x, y: zeroifnull(x.cast("double") * y))
    dot = aggregate(products, lit(0.0), lambda acc, x: acc + x)
    return try_divide(dot, norm(left) * norm(right))
