import datetime as dt

from pyspark.sql import functions as F

from riskharbor.functions import (
    parse_order_date,
    risk_label,
    round_half_up_ratio,
    safe_float,
    safe_int,
    supplier_key,
    week_ending_sunday,
)


def one_column(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_safe_int_truncates_and_defaults(spark):
    values = ["3", "3.7", "abc", None, " 4", "1.2e3", "-2.9", "99999999999", "", "nan", "two", "2.0"]
    got = [r[0] for r in one_column(spark, values).select(safe_int("v")).collect()]
    assert got == [3, 3, 0, 0, 4, 1200, -2, 0, 0, 0, 0, 2]


def test_safe_float_defaults(spark):
    got = [r[0] for r in one_column(spark, ["1.5", "x", None, " 2e1 "]).select(safe_float("v")).collect()]
    assert got == [1.5, 0.0, 0.0, 20.0]


def test_supplier_key_upper_cases_unicode_and_cuts_at_20(spark):
    rows = one_column(spark, ["República del Congo", "Confederación Aurelia del Norte", "Unknown"]).select(
        supplier_key("v")
    )
    got = [r[0] for r in rows.collect()]
    assert got == ["SUP_REPÚBLICA_DEL_CONGO", "SUP_CONFEDERACIÓN_AURELI", "SUP_UNKNOWN"]


def test_parse_order_date(spark):
    values = ["1/31/2018 22:56", " 1/31/2018 2:5\t", "nan", "", "2/30/2018 1:00", "1/31/2018", "2016-03-05 10:22",
              "1/31/12018 1:00", "1/31/2018 24:00", None]
    got = [r[0] for r in one_column(spark, values).select(parse_order_date("v")).collect()]
    assert got == [dt.date(2018, 1, 31), dt.date(2018, 1, 31)] + [None] * 8


def test_risk_label_bands_and_fallback(spark):
    ps = [0.3499, 0.35, 0.55, 0.75, 1.0, 1.01, -0.1, None]
    got = [r[0] for r in one_column(spark, ps, "v double").select(risk_label("v")).collect()]
    assert got == ["LOW", "MEDIUM", "HIGH", "CRITICAL", "CRITICAL", "LOW", "LOW", "LOW"]


def test_round_half_up_ratio_is_exact(spark):
    df = spark.createDataFrame([(1, 8), (5, 8), (1, 3), (-1, 8), (0, 0)], "n long, d long")
    got = [r[0] for r in df.select(round_half_up_ratio("n", "d", 2)).collect()]
    # 0.125 -> 0.13, 0.625 -> 0.63, 0.333 -> 0.33, -0.125 -> -0.13, 0/0 -> null
    assert got == [0.13, 0.63, 0.33, -0.13, None]


def test_week_ending_sunday(spark):
    df = spark.createDataFrame([(dt.date(2018, 1, 28),), (dt.date(2018, 1, 29),)], "d date")
    got = [r[0] for r in df.select(week_ending_sunday(F.col("d"))).collect()]
    assert got == [dt.date(2018, 1, 28), dt.date(2018, 2, 4)]
