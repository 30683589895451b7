"""Rounding rules.

Features and scores round half to even on the double value (``rint``), which
matches the way the stored features were produced.  Report figures round
halves away from zero on the exact value: integer ratios use integer
arithmetic and means of doubles use decimal arithmetic.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_even(c, dp: int) -> Column:
    """Round a double to ``dp`` decimals, halves to even."""
    scale = float(10 ** dp)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def round_half_up_ratio(num, den, dp: int, scale: int = 1) -> Column:
    """``scale * num / den`` rounded to ``dp`` decimals, halves away from zero,
    computed exactly on integers.  Null when ``den`` is zero or null."""
    n = _col(num).cast("long") * F.lit(scale * 10 ** dp)
    d = _col(den).cast("long")
    a = F.abs(n) * 2 + d
    b = d * 2
    # exact integer quotient: (a - a mod b) is a multiple of b
    magnitude = ((a - F.pmod(a, b)) / b).cast("long")
    q = F.when(n < 0, -magnitude).otherwise(magnitude)
    return F.when(d > 0, q / F.lit(float(10 ** dp)))


def mean_half_up(c, dp: int, scale: int = 1) -> Column:
    """Mean of the non-null values of a double column times ``scale``, rounded
    to ``dp`` decimals, halves away from zero, on the exact decimal mean."""
    exact = F.avg(_col(c).cast("decimal(28,10)"))
    if scale != 1:
        exact = exact * F.lit(scale)
    return F.round(exact, dp).cast("double")
