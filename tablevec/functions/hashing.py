"""Signed feature hashing (Weinberger et al., ICML 2009) as shuffle-free JVM expressions.

A token's slot (its vector index) is the first eight hexadecimal digits of its MD5, modulo the
dimension. Its sign is +1 if the ninth digit is even and -1 otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    array_repeat,
    coalesce,
    concat,
    conv,
    element_at,
    flatten,
    get,
    lit,
    md5,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tablevec.functions.control import let
from tablevec.functions.text import tokens
from tablevec.functions.vectors import DIMENSION, is_zero, norm


def hashed_weights(text: Column, dimension: int = DIMENSION) -> Column:
    """Return the text's sparse unit vector as (slot, weight) entries; empty if all signs cancel."""

    def normalize(sums: Column) -> Column:
        return let(
            norm(sums["signed"]),
            lambda l2_norm: transform(
                sums,
                lambda s: struct(
                    s["slot"].alias("slot"), (s["signed"] / l2_norm).alias("weight")
                ),
            ),
        )

    return let(
        F.filter(_slot_sums(text, dimension), lambda s: s["signed"] != 0), normalize
    )


def hashed_token_counts(text: Column, dimension: int = DIMENSION) -> Column:
    """Return a dense, unnormalized vector of signed token counts, or null if there are no tokens."""
    return let(
        _slot_sums(text, dimension),
        lambda sums: _to_dense_vector(sums, sums["signed"], dimension),
    )


def hashed_embedding(text: Column, dimension: int = DIMENSION) -> Column:
    """Return a dense unit vector for the text, or null if it has no tokens.

    Falls back to unsigned counts when all signs cancel, so that the record is not dropped.
    """

    def normalize(counts: Column) -> Column:
        return let(
            norm(counts),
            lambda l2_norm: transform(counts, lambda count: count / l2_norm),
        )

    def embed(sums: Column) -> Column:
        counts = when(is_zero(sums["signed"]), sums["unsigned"]).otherwise(
            sums["signed"]
        )
        return _to_dense_vector(sums, let(counts, normalize), dimension)

    return let(_slot_sums(text, dimension), embed)


def _slot_sums(text: Column, dimension: int) -> Column:
    """Return (slot, signed, unsigned) token counts sorted by slot, or null if there are no tokens.

    Each token is encoded as 16 * slot + ninth digit, so sorting puts each slot's codes in one
    contiguous run.
    """

    def hash_token(token: Column) -> Column:
        return conv(substring(md5(token), 1, 9), 16, 10).cast("long") % (16 * dimension)

    def slot_at(codes: Column, position: Column | int) -> Column:
        return shiftright(get(codes, position), 4)

    def aggregate_run(run: Column) -> Column:
        signed = aggregate(run, lit(0.0), lambda acc, code: acc + 1 - 2 * (code % 2))
        slot = slot_at(run, 0).cast("int")
        return struct(
            slot.alias("slot"), signed.alias("signed"), size(run).alias("unsigned")
        )

    def aggregate_by_slot(codes: Column) -> Column:
        def aggregate_runs(ends: Column) -> Column:
            starts = F.slice(array_prepend(ends, 0), 1, size(ends))
            runs = zip_with(
                starts, ends, lambda start, end: F.slice(codes, start + 1, end - start)
            )
            return transform(runs, aggregate_run)

        positions = sequence(lit(1), size(codes))
        ends = F.filter(
            positions, lambda n: ~slot_at(codes, n - 1).eqNullSafe(slot_at(codes, n))
        )
        return when(size(codes) > 0, let(ends, aggregate_runs))

    return let(sort_array(transform(tokens(text), hash_token)), aggregate_by_slot)


def _to_dense_vector(sums: Column, values: Column, dimension: int) -> Column:
    """Scatter `values` into the slots of `sums`, zero-filling whole gaps instead of single slots."""

    def prepend_zeros(value: Column, index: Column) -> Column:
        previous_slot = coalesce(get(sums, index - 1)["slot"], lit(-1))
        return concat(_zeros(sums[index]["slot"] - previous_slot - 1), array(value))

    trailing_zeros = _zeros(dimension - 1 - element_at(sums, -1)["slot"])
    return concat(flatten(transform(values, prepend_zeros)), trailing_zeros)


def _zeros(count: Column) -> Column:
    return array_repeat(lit(0.0), count)
