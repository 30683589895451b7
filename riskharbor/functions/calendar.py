"""Calendar parts of dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_ending_sunday(d) -> Column:
    """The Sunday that closes the Monday-to-Sunday week of ``d``.

    ``next_day`` would move a Sunday to the following week, so the offset is
    taken from ``weekday`` (Monday = 0).
    """
    d = _col(d)
    return F.date_add(d, F.lit(6) - F.weekday(d))


def calendar_parts(d) -> dict:
    """Month, quarter, weekday (Monday 0), ISO week and the two flags.

    A null date gives null parts and 0 flags.
    """
    d = _col(d)
    return {
        "month": F.month(d),
        "quarter": F.quarter(d),
        "weekday": F.weekday(d),
        "week_of_year": F.weekofyear(d),
        "is_month_end": F.coalesce((F.dayofmonth(d) >= 25).cast("int"), F.lit(0)),
        "is_q4": F.coalesce((F.quarter(d) == 4).cast("int"), F.lit(0)),
    }


def utc_date(ts) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))
