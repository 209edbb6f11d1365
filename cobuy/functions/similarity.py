"""Column expressions for cosine scores and exact threshold tests.

Purchase counts are integers, so a pair's dot product and both squared norms are exact
integer sums.  A floating-point cosine compared with a threshold such as 0.1 can land on
either side of it through rounding alone; many pairs score exactly 0.1.  The threshold test
is therefore decided on integers: with ``t = a / b`` in lowest terms,

    dot / sqrt(ss_1 * ss_2) >= t   <=>   b^2 * dot^2 >= a^2 * ss_1 * ss_2     (dot >= 0)

evaluated as 38-digit decimals, which hold the squares of any 64-bit sum of counts.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT = "decimal(38,0)"


def threshold_fraction(threshold: float | str | Fraction) -> Fraction:
    """The threshold as an exact fraction, read from its decimal spelling (0.1 -> 1/10)."""
    if isinstance(threshold, Fraction):
        value = threshold
    else:
        value = Fraction(str(threshold))
    if value <= 0:
        raise ValueError(f"threshold must be positive, got {threshold!r}")
    return value


def cosine(dot: Column | str, ss_1: Column | str, ss_2: Column | str) -> Column:
    """``dot / sqrt(ss_1 * ss_2)`` in double precision, the product taken before the root."""
    dot, ss_1, ss_2 = (F.col(c) if isinstance(c, str) else c for c in (dot, ss_1, ss_2))
    return dot.cast("double") / F.sqrt(ss_1.cast("double") * ss_2.cast("double"))


def reaches_threshold(
    dot: Column | str, ss_1: Column | str, ss_2: Column | str, threshold: float | str | Fraction
) -> Column:
    """True when the cosine of the pair is at least ``threshold``, decided exactly."""
    dot, ss_1, ss_2 = (F.col(c) if isinstance(c, str) else c for c in (dot, ss_1, ss_2))
    t = threshold_fraction(threshold)
    den2 = F.lit(t.denominator**2).cast(_EXACT)
    num2 = F.lit(t.numerator**2).cast(_EXACT)
    d = dot.cast(_EXACT)
    return (den2 * d * d) >= (num2 * ss_1.cast(_EXACT) * ss_2.cast(_EXACT))
