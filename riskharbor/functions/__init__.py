"""Column expressions shared by the operators.

Every helper returns a ``pyspark.sql.Column`` built from Spark's built-in
functions, so the work stays inside whole-stage code generation.
"""

from riskharbor.functions.parsing import (
    is_missing,
    text_or,
    decimal_number,
    safe_int,
    safe_float,
    trim_ws,
    supplier_key,
    parse_order_date,
    parse_json,
)
from riskharbor.functions.rounding import (
    round_even,
    round_half_up_ratio,
    mean_half_up,
)
from riskharbor.functions.risk import (
    PRIOR_LATE_RATE,
    SMOOTHING_WEIGHT,
    MODES,
    smoothed_rate,
    transport_score,
    mode_flag,
    risk_label,
    risk_band,
    recommended_action,
)
from riskharbor.functions.calendar import calendar_parts, utc_date, week_ending_sunday

__all__ = [
    "is_missing",
    "text_or",
    "decimal_number",
    "safe_int",
    "safe_float",
    "trim_ws",
    "supplier_key",
    "parse_order_date",
    "parse_json",
    "round_even",
    "round_half_up_ratio",
    "mean_half_up",
    "PRIOR_LATE_RATE",
    "SMOOTHING_WEIGHT",
    "MODES",
    "smoothed_rate",
    "transport_score",
    "mode_flag",
    "risk_label",
    "risk_band",
    "recommended_action",
    "week_ending_sunday",
    "calendar_parts",
    "utc_date",
]
