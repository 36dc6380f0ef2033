"""Jobs over the small tables with nulls, repeated rows and repeated keys."""

import os

import pytest

from tablero.plans import daily, feeds, monthly, series, state, workbooks


@pytest.fixture(scope="module")
def odd(data_dir):
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        path = os.path.join(data_dir, "sf0.001")
    return path


def unique(df, keys):
    return df.groupBy(*keys).count().where("count > 1").count() == 0


@pytest.mark.parametrize(
    "job,keys",
    [
        (series.catalog_series_monthly, ["panel_id", "series", "month"]),
        (series.catalog_series_daily, ["panel_id", "series", "fecha"]),
        (series.series_page_records, ["panel_id", "series_id", "ord"]),
        (series.page_assembly_status, ["panel_id", "series_id"]),
        (feeds.market_fx_daily, ["panel_id", "fecha"]),
        (feeds.country_risk_daily, ["panel_id", "fecha"]),
        (feeds.policy_rate_monthly, ["panel_id", "month"]),
        (workbooks.real_fx_daily, ["panel_id", "fecha"]),
        (workbooks.fx_bands_daily, ["panel_id", "fecha"]),
        (state.snapshot_rows, ["panel_id", "grain", "period", "measure"]),
        (daily.daily_panel, ["panel_id", "fecha"]),
    ],
    ids=lambda v: getattr(v, "__name__", None),
)
def test_keys_are_unique(spark, odd, job, keys):
    assert unique(job(spark, odd), keys)


def test_monthly_panel_is_one_row_per_month(spark, odd):
    panel = monthly.monthly_panel(spark, odd)
    assert unique(panel, ["panel_id", "month"])
    assert {"ipc_index", "us_cpi_index", "brecha_blue", "m2_corriente"} <= set(panel.columns)


def test_daily_panel_written_in_date_order(spark, odd, scratch):
    target = os.path.join(scratch, "daily")
    daily.write_daily_panel(daily.daily_panel(spark, odd), target)
    back = spark.read.parquet(target)
    assert back.count() == daily.daily_panel(spark, odd).count()
    for part in back.rdd.glom().collect():
        keys = [(r["panel_id"], r["fecha"]) for r in part]
        assert keys == sorted(keys)


def test_quarantine_table_keeps_reasons(spark, odd, scratch):
    from tablero.plans import audit

    target = os.path.join(scratch, "quarantine")
    audit.write_quarantine(spark, odd, target)
    back = spark.read.parquet(target)
    assert back.where("reason is null").count() == 0
    assert back.count() == audit.landing_quarantine(spark, odd).count()
