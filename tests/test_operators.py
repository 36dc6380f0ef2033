import datetime as dt

import pytest

from tablero.operators import (
    chain_index,
    complete_grid,
    dedup_keep_first,
    forward_fill,
    merge_prefer_new,
    pct_change,
    rebase_to_latest,
    resample_last,
    retain_latest,
    shift_periods,
    upsert_keep_last,
)
from pyspark.sql import functions as F


def col(df, name, order="p"):
    return [r[name] for r in df.orderBy(order).collect()]


def test_resample_last_takes_non_null_per_column(spark):
    df = spark.createDataFrame(
        [("k", dt.date(2024, 1, 10), 1.0, 5.0, 0), ("k", dt.date(2024, 1, 20), 2.0, None, 1)],
        "k string, d date, a double, b double, o int",
    )
    out = resample_last(df, ["k"], F.date_format("d", "yyyy-MM"), ["a", "b"], "d").first()
    assert (out["a"], out["b"]) == (2.0, 5.0)


def test_resample_last_by_arrival_or_by_date(spark):
    df = spark.createDataFrame(
        [("k", dt.date(2024, 1, 31), 9.0, 0), ("k", dt.date(2024, 1, 2), 7.0, 1)],
        "k string, d date, v double, o int",
    )
    by_date = resample_last(df, ["k"], F.lit("2024-01"), ["v"], "d").first()["v"]
    by_arrival = resample_last(df, ["k"], F.lit("2024-01"), ["v"], "o").first()["v"]
    assert (by_date, by_arrival) == (9.0, 7.0)


def test_dedup_keeps_first_whole_row(spark):
    df = spark.createDataFrame([("d", None, 2.0, 0), ("d", 1.0, 3.0, 1)], "k string, a double, b double, o int")
    r = dedup_keep_first(df, ["k"], "o", ["a", "b"]).first()
    assert (r["a"], r["b"]) == (None, 2.0)


def test_upsert_keep_last(spark):
    old = spark.createDataFrame([("jan", 300.0), ("feb", 301.0)], "p string, v double")
    new = spark.createDataFrame([("feb", 302.0)], "p string, v double")
    out = {r["p"]: r["v"] for r in upsert_keep_last(old, new, ["p"]).collect()}
    assert out == {"jan": 300.0, "feb": 302.0}


def test_merge_prefer_new_cell_level(spark):
    new = spark.createDataFrame([("feb", "a", None), ("feb", "b", 4.0)], "p string, m string, value double")
    old = spark.createDataFrame(
        [("jan", "a", 1.0), ("jan", "b", 1.0), ("feb", "a", 2.0), ("feb", "b", 3.0)], "p string, m string, value double"
    )
    out = {(r["p"], r["m"]): (r["value"], r["origin"]) for r in merge_prefer_new(new, old, ["p", "m"]).collect()}
    assert out == {
        ("jan", "a"): (1.0, "state"),
        ("jan", "b"): (1.0, "state"),
        ("feb", "a"): (2.0, "state"),
        ("feb", "b"): (4.0, "new"),
    }


def series(spark, values):
    return spark.createDataFrame([("k", i, v) for i, v in enumerate(values)], "k string, p int, v double")


def test_forward_fill_keeps_leading_nulls(spark):
    out = forward_fill(series(spark, [None, 2.0, None, 4.0]), ["k"], "p", ["v"])
    assert col(out, "v") == [None, 2.0, 2.0, 4.0]


def test_chain_index_ignores_first_rate_and_null_rates(spark):
    out = chain_index(series(spark, [50.0, 10.0, None, 20.0]), ["k"], "p", "v", "i")
    assert col(out, "i") == pytest.approx([1.0, 1.1, 1.1, 1.32])


def test_fill_before_chain_repeats_rates(spark):
    filled = forward_fill(series(spark, [50.0, 10.0, None, 20.0]), ["k"], "p", ["v"])
    out = chain_index(filled, ["k"], "p", "v", "i")
    assert col(out, "i") == pytest.approx([1.0, 1.1, 1.21, 1.452])


def test_chain_index_applies_zero_and_negative_factors(spark):
    out = chain_index(series(spark, [0.0, -100.0, -200.0]), ["k"], "p", "v", "i")
    assert col(out, "i") == pytest.approx([1.0, 0.0, -0.0])


def test_deflate_by_rate(spark):
    rates = chain_index(series(spark, [5.0, 25.0, 100.0]), ["k"], "p", "v", "i")
    idx = rebase_to_latest(rates, ["k"], "p", "i", "idx")
    assert col(idx, "idx") == pytest.approx([0.4, 0.5, 1.0])
    real = idx.withColumn("real", F.lit(100.0) / F.col("idx"))
    assert col(real, "real") == pytest.approx([250.0, 200.0, 100.0])


def test_rebase_by_level_with_leading_null(spark):
    out = rebase_to_latest(series(spark, [None, 200.0, 250.0]), ["k"], "p", "v", "idx")
    assert col(out, "idx") == [None, pytest.approx(0.8), 1.0]


def test_pct_change_counts_rows_not_months(spark):
    df = spark.createDataFrame([("k", "2024-01", 100.0), ("k", "2024-02", 110.0), ("k", "2024-04", 121.0)], "k string, p string, v double")
    assert col(pct_change(df, ["k"], "p", "v", "c"), "c") == [None, pytest.approx(10.0), pytest.approx(10.0)]


def test_shift_twelve_rows(spark):
    out = shift_periods(series(spark, [float(i) for i in range(1, 15)]), ["k"], "p", "v", "s", 12)
    assert col(out, "s") == [None] * 12 + [1.0, 2.0]


def test_retain_latest_distinct_periods(spark):
    df = spark.createDataFrame([("k", p, m) for p in range(5) for m in ("a", "b")], "k string, p int, m string")
    out = retain_latest(df, ["k"], "p", 2)
    assert sorted({r["p"] for r in out.collect()}) == [3, 4]
    assert out.count() == 4


def test_complete_grid_is_per_key(spark):
    df = spark.createDataFrame(
        [("x", "jan", "a", 1.0), ("x", "feb", "b", 2.0), ("y", "jan", "c", 3.0)],
        "k string, p string, m string, value double",
    )
    out = {(r["k"], r["p"], r["m"]): r["value"] for r in complete_grid(df, ["k"], "p", "m", ["value"]).collect()}
    assert out == {
        ("x", "jan", "a"): 1.0,
        ("x", "jan", "b"): None,
        ("x", "feb", "a"): None,
        ("x", "feb", "b"): 2.0,
        ("y", "jan", "c"): 3.0,
    }


def test_complete_grid_computes_its_input_once(spark):
    df = spark.createDataFrame([("x", "jan", "a", 1.0), (None, "jan", "a", 2.0)], "k string, p string, m string, value double")
    grid = complete_grid(df, ["k"], "p", "m", ["value"])
    assert grid._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1
    assert [tuple(r) for r in grid.collect()] == [("x", "jan", "a", 1.0)]


def test_deflate_by_rate_golden(spark):
    from tablero.operators.deflate import deflate_by_rate

    df = spark.createDataFrame([("k", i, r, 100.0) for i, r in enumerate([5.0, 25.0, 100.0])], "k string, p int, rate double, v double")
    out = deflate_by_rate(df, ["k"], "p", "rate", ["v"], "idx").orderBy("p").collect()
    assert [r["idx"] for r in out] == pytest.approx([0.4, 0.5, 1.0])
    assert [r["v"] for r in out] == pytest.approx([250.0, 200.0, 100.0])
    assert [r["v_corriente"] for r in out] == [100.0, 100.0, 100.0]


def test_deflate_by_level_golden_and_missing_level(spark):
    from tablero.operators.deflate import deflate_by_level

    rows = [("k", 0, None, 80.0), ("k", 1, 200.0, 80.0), ("k", 2, 250.0, 80.0), ("z", 0, None, 5.0)]
    df = spark.createDataFrame(rows, "k string, p int, level double, v double")
    out = {(r["k"], r["p"]): (r["idx"], r["v"]) for r in deflate_by_level(df, ["k"], "p", "level", ["v"], "idx").collect()}
    assert out[("k", 0)] == (None, None)
    assert out[("k", 1)] == (pytest.approx(0.8), pytest.approx(100.0))
    assert out[("k", 2)] == (1.0, 80.0)
    assert out[("z", 0)] == (None, 5.0)


def test_reshape_helpers(spark):
    from pyspark.sql.types import DoubleType, StringType, StructField, StructType

    from tablero.operators.reshape import append_rows, drop_null_keys, ensure_columns

    a = spark.createDataFrame([("x", 1.0), (None, 2.0)], "k string, v double")
    b = spark.createDataFrame([("y",)], "k string")
    both = append_rows([a, b], ordinal="src")
    assert both.count() == 3 and both.where("v is null").count() == 1
    assert drop_null_keys(a, ["k"]).count() == 1
    schema = StructType([StructField("k", StringType()), StructField("w", DoubleType())])
    assert ensure_columns(b, schema).columns == ["k", "w"]
