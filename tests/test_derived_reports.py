"""Imported history, filled days, source agreement and forecast errors against plain Python."""

import json
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tablero.plans import daily, feeds, monthly, state
from tablero.sources.payloads import QUOTE_FEEDS, RISK_FEED


def test_history_of_all_published_documents(spark):
    months = [f"2020-{m:02d}" for m in range(1, 13)] + ["2021-01", "2021-01", "bad"]
    new = {"mensual": {"fecha": months, "m2": [1.0] * 15, "m2_corriente": [*map(float, range(14)), None], "ipc_index": [1.0] * 15,
                       "rem_interanual": [None] * 12 + [5.0, 6.0, 7.0], "brecha_blue": [2.0] * 15},
           "diario": {"fecha": ["2021-01-05"], "riesgo_pais": [None]}}
    old = {"mensual": {"fecha": ["2019-12", "2020-01"], "m2": [8.0, 9.0]}, "diario": {"fecha": ["2021-01-05"], "riesgo_pais": [700]}}
    versions = [(1, "kx-1", "2021-01-01", json.dumps(old)), (2, "kx-1", "2021-02-01", json.dumps(new)), (3, "kx-1", "2021-03-01", "{")]
    frame = spark.createDataFrame(versions, "snapshot_id long, panel_id string, written_at string, body string")
    got = {tuple(r)[1:4]: r["value"] for r in state.published_history(frame.withColumn("written_at", F.to_timestamp("written_at"))).collect()}
    expected = {("month", m, "m2"): float(i) for i, m in enumerate(months[:12])} | {("month", "2021-01", "m2"): 13.0, ("month", "2019-12", "m2"): 8.0}
    expected |= {("month", m, "rem_interanual"): None for m in months[3:14]}
    expected |= {("month", m, "rem_interanual"): v for m, v in zip(months, (5.0, 6.0, 7.0), strict=False)}
    expected[("day", "2021-01-05", "riesgo_pais")] = 700.0
    assert got == expected


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_filled_days_keep_every_known_value(spark, root):
    plain, filled = ({(r["panel_id"], r["fecha"]): r for r in job(spark, root).collect()} for job in (daily.daily_panel, daily.daily_panel_filled))
    assert plain.keys() == filled.keys()
    last = {}
    for panel, fecha in sorted(plain):
        for column in daily.DAILY_COLUMNS:
            value, now = plain[panel, fecha][column], filled[panel, fecha][column]
            known = value if value is not None else last.get((panel, column))
            assert now == known or known is None and (panel, column) not in last
            last[panel, column] = now if now is not None else last.get((panel, column))


def test_sources_are_compared_date_by_date(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")  # smaller tables have no panel with both sources
    payloads = spark.read.parquet(f"{root}/feed_payloads.parquet")
    values = defaultdict(dict)
    for source in ("primary", "fallback"):
        for feed in (*QUOTE_FEEDS, RISK_FEED):
            mine = payloads.where((F.col("source") == source) & (F.col("feed") == feed))
            for r in feeds.daily_feed_values(mine, (feed,)).collect():
                if r[2] is not None:
                    values[r["panel_id"], feed, source][r["fecha"]] = r[2]
    got = {(r["panel_id"], r["feed"]): r for r in feeds.source_agreement(spark, root).collect()}
    both = {k[:2] for k in values if k[2] == "primary"} & {k[:2] for k in values if k[2] == "fallback"}
    assert both and both <= got.keys()
    for key in both:
        p, f = values[*key, "primary"], values[*key, "fallback"]
        shared = p.keys() & f.keys()
        ratios = [f[d] / p[d] for d in shared if p[d]]
        r = got[key]
        assert (r["shared_dates"], r["primary_only"], r["fallback_only"]) == (len(shared), len(p.keys() - f), len(f.keys() - p))
        assert r["differing"] == sum(abs(f[d] - p[d]) > 1e-9 * abs(p[d]) for d in shared)
        assert (r["min_ratio"], r["max_ratio"]) == (min(ratios, default=None), max(ratios, default=None))


def test_forecast_errors(spark, root):
    cells = defaultdict(dict)
    for r in monthly.monthly_state_merge(spark, root).collect():
        cells[r["panel_id"]].setdefault(r["month"], {})[r["measure"]] = r["value"]
    expected = {}
    for panel, by_month in cells.items():
        months = sorted(by_month)
        errors = {}
        for before, month in zip(months, months[12:], strict=False):
            forecast, outcome = by_month[before].get("rem_interanual"), by_month[month].get("ipc_interanual")
            if forecast is not None and outcome is not None:
                errors[month] = forecast - outcome
        if errors:
            expected[panel] = (len(errors), min(errors), max(errors), sum(errors.values()) / len(errors), sum(map(abs, errors.values())) / len(errors))
    got = {r["panel_id"]: tuple(r)[1:] for r in monthly.expectation_accuracy(spark, root).collect()}
    assert got.keys() == expected.keys()
    for panel, row in got.items():
        assert row == pytest.approx(expected[panel])
