"""Arithmetic on short fixed-length arrays, and deterministic random numbers."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def sum_over(template: str, size: int) -> Column:
    """Sum a SQL template over the indexes `{i}` from 0 to `size - 1`. Unlike `aggregate`, this supports codegen."""
    return F.expr(" + ".join(f"({template.format(i=i)})" for i in range(size)))


def dot(left: str, right: str, size: int) -> Column:
    """Return the dot product of two arrays."""
    return sum_over(f"{left}[{{i}}] * {right}[{{i}}]", size)


def project(matrix: str, vector: str, origin: str, n_rows: int, size: int) -> Column:
    """Compute `matrix * (vector - origin)` as an array, using the first `n_rows` rows of the matrix."""
    terms = (
        f"{matrix}[{row}][{{i}}] * ({vector}[{{i}}] - {origin}[{{i}}])"
        for row in range(n_rows)
    )
    return F.array(*(sum_over(term, size) for term in terms))


def seeded_row_hash(id_columns: Sequence[str], seed: int = DEFAULT_SEED) -> Column:
    """Return a seeded 64-bit hash of `id_columns` that is stable across retries and repartitioning."""
    return F.xxhash64(F.lit(seed), *id_columns)


def standard_normal(id_columns: Sequence[str], seed: int) -> Column:
    """Return a standard normal sample per row id and seed, using the Box-Muller transform of two hashes."""
    u1, u2 = (
        (F.shiftrightunsigned(seeded_row_hash(id_columns, 2 * seed + i), 12) + 0.5)
        / float(1 << 52)
        for i in (0, 1)
    )
    return F.sqrt(-2 * F.log(u1)) * F.cos(2 * math.pi * u2)
