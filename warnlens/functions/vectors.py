"""Vector expressions on array<float|double> columns, evaluated inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NORM_FLOOR = 1e-12


def as_doubles(v: Column) -> Column:
    return F.transform(v, lambda x: x.cast("double"))


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
                       F.lit(0.0), lambda acc, x: acc + x)


def norm(v: Column) -> Column:
    return F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def is_all_zero(v: Column) -> Column:
    return F.forall(v, lambda x: x == 0)


def repeated(value: Column, times: Column) -> Column:
    """value repeated times: evaluated once, so a lambda over it never recomputes value per element."""
    return F.array_repeat(value, times)


def unit(v: Column) -> Column:
    """v / |v|; a zero vector stays zero."""
    return F.transform(repeated(norm(v), F.size(v)),
                       lambda n, i: F.when(n > 0, F.get(v, i).cast("double") / n).otherwise(F.lit(0.0)))


def cosine(e: Column, c: Column, c_norm: Column) -> Column:
    """dot(e, c) / (max(|e|, 1e-12) * |c|); null when the centroid has zero length."""
    return dot(e, c) / (F.greatest(norm(e), F.lit(NORM_FLOOR)) * F.nullif(c_norm, F.lit(0.0)))


def array_mean(values: Column, n: Column) -> Column:
    return F.transform(values, lambda x: x / n)
