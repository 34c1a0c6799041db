"""Sparse vectors as ``array<struct<idx:int, val:double>>`` sorted by ``idx``.

Vectors keep only non-zero cells, so every formula here is written for the
sparse form. Model parameters are fixed-size arrays, passed in as one constant each,
so that scoring is a plain projection with no join, however wide the model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

VECTOR_TYPE = "array<struct<idx:int,val:double>>"


def empty_vector() -> Column:
    return F.array().cast(VECTOR_TYPE)


def sq_norm(vec: Column) -> Column:
    return F.aggregate(vec, F.lit(0.0), lambda acc, c: acc + c["val"] * c["val"])


def l2_normalize(vec: Column, norm: Column) -> Column:
    """Divide each cell by ``norm``; an empty vector (norm 0) stays empty."""
    return F.when(norm > 0, F.transform(vec, lambda c: F.struct(
        c["idx"].alias("idx"), (c["val"] / norm).alias("val")))).otherwise(empty_vector())


def dense(values: Sequence[float]) -> Column:
    """A constant ``array<double>``. It is parsed from one string, as a plan with an expression for
    each of 100,000 values would take long to compile."""
    if not len(values):
        return F.array().cast("array<double>")
    return F.split(F.lit(",".join(repr(float(v)) for v in values)), ",").cast("array<double>")


def dot_dense(vec: Column, weights: Sequence[float]) -> Column:
    """``w · x`` for a literal dense weight list."""
    w = dense(weights)
    return F.aggregate(vec, F.lit(0.0), lambda acc, c: acc + c["val"] * w[c["idx"]])


def weighted_sum(vec: Column, a: Sequence[float], b: Sequence[float]) -> Column:
    """``Σ (a[i]·x_i² + b[i]·x_i)`` over the non-zero cells, for literal lists ``a`` and ``b``."""
    wa, wb = dense(a), dense(b)
    return F.aggregate(
        vec,
        F.lit(0.0),
        lambda acc, c: acc + c["val"] * (wa[c["idx"]] * c["val"] + wb[c["idx"]]),
    )


def to_dense(vec: Column, d: int) -> Column:
    """Dense ``array<double>`` of length ``d``; absent cells are 0.

    The map of cells is the one item of an outer array, so that it is built once for a vector and not for each cell.
    """
    return F.transform(F.array(F.map_from_entries(vec)), lambda m: F.transform(
        F.sequence(F.lit(0), F.lit(d - 1)), lambda i: F.coalesce(m[i], F.lit(0.0))))[0]
