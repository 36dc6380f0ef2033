import datetime as dt

from pyspark.sql import functions as F

from tablero.functions import (
    month_key,
    normalize_label,
    parse_dmy_date,
    parse_iso_date,
    parse_locale_number,
    parse_month_or_date,
    parse_number,
    spread_pct,
)


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def test_locale_numbers(spark):
    assert one(spark, parse_locale_number, "1.234,56") == 1234.56
    assert one(spark, parse_locale_number, "1234.56") == 123456.0
    assert one(spark, parse_locale_number, "1.900") == 1900.0
    assert one(spark, parse_locale_number, "s/d") is None
    assert one(spark, parse_locale_number, " 12,5 ") == 12.5
    assert one(spark, parse_locale_number, None) is None


def test_plain_numbers_reject_spark_lenient_forms(spark):
    assert one(spark, parse_number, "12.5") == 12.5
    assert one(spark, parse_number, "1.5E20") == 1.5e20
    assert one(spark, parse_number, "1d") is None
    assert one(spark, parse_number, "NaN") is None
    assert one(spark, parse_number, "12,5") is None


def test_dates(spark):
    assert one(spark, parse_dmy_date, "05-03-2024") == dt.date(2024, 3, 5)
    assert one(spark, parse_dmy_date, "5-3-2024") == dt.date(2024, 3, 5)
    assert one(spark, parse_dmy_date, "31-02-2024") is None
    assert one(spark, parse_iso_date, "2019-02-30") is None
    assert one(spark, parse_iso_date, "31/01/2019") is None
    assert one(spark, parse_iso_date, "2019-2-3") is None
    assert one(spark, parse_iso_date, "") is None
    assert one(spark, parse_month_or_date, "2019-13") is None
    assert one(spark, parse_month_or_date, "2019-01") == dt.date(2019, 1, 1)


def test_dates_are_read_and_cut_without_patterns(spark):
    df = spark.createDataFrame([("2024-02-29",), ("2023-02-29",), ("0000-12-31",), ("2024-2-1",)], "v string")
    months = df.select(month_key(parse_iso_date("v")).alias("m"))
    assert [r["m"] for r in months.collect()] == ["2024-02", None, "0000-12", None]
    assert "yyyy" not in months._jdf.queryExecution().optimizedPlan().toString()


def test_labels_keep_accents(spark):
    assert one(spark, normalize_label, "  ITCRB Japón\t") == "itcrb japón"


def test_spread_guards_zero_divisor(spark):
    df = spark.createDataFrame([(1500.0, 1000.0), (1500.0, 0.0), (None, 1000.0)], "q double, b double")
    got = [r["s"] for r in df.select(spread_pct("q", "b").alias("s")).collect()]
    assert got == [50.0, None, None]
