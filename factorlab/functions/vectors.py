"""Vector arithmetic on ``ARRAY<DOUBLE>`` columns with built-in higher-order functions.

Nothing here is a Python UDF: every function returns a Column built from ``aggregate``,
``zip_with``, ``transform`` and scalar math, so Catalyst compiles it into the surrounding stage.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest finite binary16 value and the smallest normal exponent of binary16.
HALF_MAX = 65504.0
HALF_MIN_EXP = -14
HALF_MANTISSA_BITS = 10


def dot(a: Column, b: Column) -> Column:
    """Dot product of two arrays, summed left to right in double."""
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
        F.lit(0.0).cast("double"),
        lambda acc, x: acc + x,
    )


def to_double_vec(v: Column) -> Column:
    """Array of any numeric type as ``ARRAY<DOUBLE>``."""
    return F.transform(v, lambda x: x.cast("double"))


def vec_zeros(n: int) -> Column:
    """Array of ``n`` zeros."""
    return F.array_repeat(F.lit(0.0).cast("double"), n)


def vec_has_nan(v: Column) -> Column:
    return F.exists(v, lambda x: F.isnan(x))


def vec_has_inf(v: Column) -> Column:
    return F.exists(v, lambda x: F.abs(x.cast("double")) == F.lit(float("inf")))


def vec_all_finite(v: Column) -> Column:
    return F.forall(
        v, lambda x: ~F.isnan(x) & (F.abs(x.cast("double")) < F.lit(float("inf")))
    )


def half(x: Column) -> Column:
    """Round a double to the nearest IEEE 754 binary16 value, ties to even, as a double.

    The spacing of binary16 values around ``x`` is ``2^(e-10)`` with ``e`` the binary exponent of
    ``x``, floored at the subnormal exponent -14; ``rint`` rounds half to even. Results above the
    largest finite value (65504) become infinity; NaN, infinity and zeros pass unchanged.
    """
    d = x.cast("double")
    ax = F.abs(d)
    exp = F.greatest(F.floor(F.log2(ax)), F.lit(HALF_MIN_EXP).cast("long"))
    q = F.pow(F.lit(2.0), exp - F.lit(HALF_MANTISSA_BITS))
    r = F.rint(d / q) * q
    special = F.isnan(d) | (ax == F.lit(float("inf"))) | (d == F.lit(0.0))
    return (
        F.when(special, d)
        .when(F.abs(r) > F.lit(HALF_MAX), F.signum(d) * F.lit(float("inf")))
        .otherwise(r)
    )


def half_vec(v: Column) -> Column:
    return F.transform(v, half)


def seeded_uniform(*parts: Column | str | int, lower: float = 0.0, upper: float = 1.0) -> Column:
    """A uniform double in ``[lower, upper)`` that depends only on ``parts``.

    The value is a 64-bit xxhash of the parts, cut to 53 bits, so recomputing a lost partition,
    or running on another partitioning, gives the same number for the same parts.
    """
    cols = [p if isinstance(p, Column) else F.lit(p) for p in parts]
    bits = F.shiftrightunsigned(F.xxhash64(*cols), 11)
    u = bits.cast("double") / F.lit(float(1 << 53))
    return F.lit(lower) + F.lit(upper - lower) * u
