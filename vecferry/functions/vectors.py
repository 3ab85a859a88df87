"""Vector expressions evaluated inside Spark: validity, norms, products, bits.

Dense vectors are ``array<float>``; all arithmetic runs in double precision
with Spark's higher-order functions, so it stays in the JVM next to the scan.
Binary vectors are packed bytes; bit counts use ``bitmap_count``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def all_finite(v: Column) -> Column:
    """True when no element is NaN or infinite (NaN sorts above infinity in Spark)."""
    return F.forall(v, lambda x: F.abs(x) < F.lit(float("inf")))


def has_dim(v: Column, dim: Column) -> Column:
    return v.isNotNull() & (F.size(v) == dim)


def is_valid(v: Column, dim: Column) -> Column:
    """Right length and every element finite (zero vectors included)."""
    return has_dim(v, dim) & all_finite(v)


def is_zero(v: Column) -> Column:
    return F.forall(v, lambda x: x == F.lit(0.0))


def squared_norm(v: Column) -> Column:
    return F.aggregate(v, F.lit(0.0).cast("double"),
                       lambda acc, x: acc + x.cast("double") * x.cast("double"))


def norm(v: Column) -> Column:
    """Euclidean length in double precision."""
    return F.sqrt(squared_norm(v))


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
                       F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def scaled(v: Column, factor: Column) -> Column:
    """``v * factor`` element-wise, as floats."""
    return F.transform(v, lambda x: (x.cast("double") * factor).cast("float"))


def without_negative_zero(v: Column) -> Column:
    """Same numbers with -0.0 turned into 0.0, so equal vectors compare equal."""
    return F.transform(v, lambda x: x + F.lit(0.0).cast("float"))


def bit_count(b: Column) -> Column:
    """Number of set bits in a packed binary vector."""
    return F.bitmap_count(b)
