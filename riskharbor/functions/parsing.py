"""Parsing of raw export cells: text defaults, numbers, country keys, dates."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# A decimal number as written in the export: optional sign, digits with an
# optional fraction, optional exponent.  Surrounding white space is removed first.
_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Order and ship dates: month/day/year hour:minute, 1-2 digit parts, 4-digit year.
_ORDER_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}$"
_ORDER_DATE_FORMAT = "M/d/yyyy H:m"
_INT_MIN_EXCLUSIVE = -2147483649.0
_INT_MAX_EXCLUSIVE = 2147483648.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c) -> Column:
    """A cell counts as missing when it is null, empty, or the text ``nan``."""
    c = _col(c)
    return c.isNull() | (c == F.lit("")) | (c == F.lit("nan"))


def text_or(c, default: str) -> Column:
    """The cell text unchanged, or ``default`` when the cell is missing."""
    c = _col(c)
    return F.when(is_missing(c), F.lit(default)).otherwise(c)


# White space stripped from both ends of a cell: space, tab, line feed,
# carriage return, form feed and vertical tab.
_WHITE_SPACE = " \t\n\r\f\x0b"


def trim_ws(c) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks.

    Spark's one-argument ``trim`` only removes spaces; ``btrim`` with the
    white-space characters does it without a regular expression.
    """
    return F.btrim(_col(c), F.lit(_WHITE_SPACE))


def decimal_number(c) -> Column:
    """The cell read as a decimal number (double), or null when it is not one."""
    t = trim_ws(_col(c))
    return F.when(t.rlike(_DECIMAL_PATTERN), t.try_cast("double"))


def int_from_number(d: Column, default: int = 0) -> Column:
    """A parsed number (double or null) truncated toward zero to an integer;
    ``default`` when null or outside the 32-bit range."""
    in_range = (d > F.lit(_INT_MIN_EXCLUSIVE)) & (d < F.lit(_INT_MAX_EXCLUSIVE))
    return F.coalesce(F.when(in_range, d.cast("int")), F.lit(default).cast("int"))


def safe_int(c, default: int = 0) -> Column:
    """Integer truncated toward zero; ``default`` when missing, unparseable or
    outside the 32-bit range."""
    d = decimal_number(c)
    in_range = (d > F.lit(_INT_MIN_EXCLUSIVE)) & (d < F.lit(_INT_MAX_EXCLUSIVE))
    return F.coalesce(F.when(in_range, d.cast("int")), F.lit(default).cast("int"))


def safe_float(c, default: float = 0.0) -> Column:
    """Double; ``default`` when missing or unparseable."""
    return F.coalesce(decimal_number(c), F.lit(float(default)))


def supplier_key(country) -> Column:
    """``SUP_`` plus the first 20 characters of the country with spaces turned
    into underscores and letters upper-cased."""
    c = _col(country)
    return F.concat(F.lit("SUP_"), F.substring(F.upper(F.replace(c, F.lit(" "), F.lit("_"))), 1, 20))


def parse_order_date(c) -> Column:
    """``month/day/year hour:minute`` text to its date; null for anything else,
    including impossible dates such as 2/30."""
    t = trim_ws(_col(c))
    ts = F.try_to_timestamp(t, F.lit(_ORDER_DATE_FORMAT))
    return F.when(t.rlike(_ORDER_DATE_PATTERN), ts).cast("date")


def parse_json(spark: SparkSession, c) -> Column:
    """A JSON text as VARIANT, null when it is malformed.  Of a repeated key the
    last value counts, as JSON readers usually have it; Spark reads that rule
    from the session, so it is set here for everything that parses JSON."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.try_parse_json(_col(c))
