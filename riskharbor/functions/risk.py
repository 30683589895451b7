"""Risk arithmetic: smoothing, transport scores, mode flags and risk bands."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskharbor.functions.rounding import round_even

# Prior late rate and its weight (in pseudo-shipments) used to smooth group late rates.
PRIOR_LATE_RATE = 0.548
SMOOTHING_WEIGHT = 50

# The four known transport modes and their risk scores (any other text scores 2).
MODES = ("First Class", "Same Day", "Second Class", "Standard Class")
MODE_SCORES = {"Standard Class": 1, "Same Day": 2, "Second Class": 3, "First Class": 4}
UNKNOWN_MODE_SCORE = 2

# Probability cut points of the risk bands, and the action for each band.
BAND_LIMITS = (("LOW", 0.35), ("MEDIUM", 0.55), ("HIGH", 0.75))
ACTIONS = {
    "LOW": "routine monitoring",
    "MEDIUM": "watch",
    "HIGH": "contingency plan",
    "CRITICAL": "act now",
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mode_column(mode: str) -> str:
    """Column name of a mode's one-hot flag, e.g. ``mode_First_Class``."""
    return "mode_" + mode.replace(" ", "_")


def smoothed_rate(n, late, weight: float = SMOOTHING_WEIGHT, prior: float = PRIOR_LATE_RATE) -> Column:
    """Late rate of a group of ``n`` rows with ``late`` late ones, pulled toward
    the prior by ``weight`` pseudo-rows, to 4 decimals (halves to even)."""
    n = _col(n).cast("double")
    rate = _col(late).cast("double") / n
    return round_even((n * rate + F.lit(weight * prior)) / (n + F.lit(float(weight))), 4)


def transport_score(mode) -> Column:
    m = _col(mode)
    expr = None
    for name, score in MODE_SCORES.items():
        expr = F.when(m == name, score) if expr is None else expr.when(m == name, score)
    return expr.otherwise(UNKNOWN_MODE_SCORE).cast("int")


def mode_flag(mode, name: str) -> Column:
    """1 when the mode text equals ``name`` exactly, else 0 (null gives 0)."""
    return F.coalesce((_col(mode) == F.lit(name)).cast("int"), F.lit(0))


def risk_band(score) -> Column:
    """Band of a risk value in [0, 1]: LOW, MEDIUM, HIGH or CRITICAL."""
    s = _col(score)
    expr = None
    for label, limit in BAND_LIMITS:
        expr = F.when(s < limit, label) if expr is None else expr.when(s < limit, label)
    return F.when(s.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise("CRITICAL"))


def risk_label(p) -> Column:
    """Band of a late probability; a value outside [0, 1.01) falls back to LOW."""
    p = _col(p)
    return F.when(p.isNull() | (p < 0) | (p >= 1.01), F.lit("LOW")).otherwise(risk_band(p))


def recommended_action(label) -> Column:
    lab = _col(label)
    expr = None
    for name, action in ACTIONS.items():
        expr = F.when(lab == name, action) if expr is None else expr.when(lab == name, action)
    return expr
