"""A refresh without new data changes nothing, and late values still count."""

import math
import os

import pytest
from pyspark.sql import functions as F

from tablero.plans import daily, monthly, prices, refresh, state
from tablero.tables import LANDING_TABLES, Landing


def rows(df, keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


CHECKED = [
    (monthly.monthly_state_merge, ["panel_id", "month", "measure"], ["value"]),
    (monthly.forward_filled_monthly, ["panel_id", "month", "measure"], ["value", "filled"]),
    (monthly.latest_values, ["panel_id", "measure"], ["last_month", "value", "months_behind"]),
    (prices.price_level_monthly, ["panel_id", "month"], None),
    (daily.daily_panel, ["panel_id", "fecha"], None),
]


@pytest.fixture(scope="module")
def refreshed(spark, data_dir, tmp_path_factory):
    """A landing folder whose state was refreshed once, and the results before that."""
    source = Landing(spark, os.path.join(data_dir, "sf0.001"))
    root = str(tmp_path_factory.mktemp("landing"))
    for name in LANDING_TABLES:
        source.table(name).write.parquet(os.path.join(root, f"{name}.parquet"))
    before = [rows(job(spark, root), keys) for job, keys, _ in CHECKED]
    new = refresh.panel_refresh(spark, root, run_id=1_900_000_000_000)
    refresh.store_snapshots(new, os.path.join(root, "snapshots.parquet"))
    return root, before


def test_a_refresh_without_new_data_changes_nothing(spark, refreshed):
    root, before = refreshed
    current = state.snapshot_health(spark, root).where("is_state").select(F.year("written_at")).distinct().collect()
    assert [r[0] for r in current] == [2030]
    for (job, keys, columns), old in zip(CHECKED, before, strict=True):
        new = rows(job(spark, root), keys)
        assert new.keys() == old.keys(), job.__name__
        for key, row in old.items():
            assert all(same(row[c], new[key][c]) for c in columns or row), (job.__name__, key)


def test_state_keeps_all_history_and_every_measure(spark, scratch):
    months = [(1, f"{1900 + i // 12}-{i % 12 + 1:02d}", m, float(i)) for i in range(700) for m in ('old "name"', "m2")]
    cells = spark.createDataFrame(months, "panel_id int, month string, measure string, value double")
    cells = cells.withColumn("panel_id", F.lit("kx-1")).where("not (measure = 'm2' and value < 650)")
    days = spark.createDataFrame([("kx-2", "2020-01-01", "gone", 1.5)], "panel_id string, fecha string, measure string, value double")
    docs = refresh.state_documents(cells, days.withColumn("fecha", F.to_date("fecha")))
    snapshots = docs.select(F.xxhash64("panel_id").alias("snapshot_id"), "panel_id", F.current_timestamp().alias("written_at"), "body")
    back = state.state_rows(snapshots).where("value is not null")
    expected = [("kx-1", "month", m, k, v) for _, m, k, v in months if k != "m2" or v >= 650]
    expected.append(("kx-2", "day", "2020-01-01", "gone", 1.5))
    assert sorted(map(tuple, back.collect())) == sorted(expected)
