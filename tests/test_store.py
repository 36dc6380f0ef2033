"""A store refreshed delivery by delivery equals one that is built at once."""

import json
import os

import pytest
from pyspark.sql import functions as F

from tablero.plans import store as stores
from tablero.plans.daily import merged_daily
from tablero.plans.monthly import merged_monthly
from tablero.plans.store import GROWING, PanelStore, observations_of
from tablero.tables import LANDING_TABLES, Landing


def rows(df):
    return sorted(map(str, df.collect()))


def with_second_panel(table):
    """The table with a copy of each panel's rows under another name and other ids."""
    if "panel_id" not in table.columns:
        return table
    ids = {c: F.col(c) + 1_000_000 for c in ("payload_id", "file_id", "snapshot_id") if c in table.columns}
    return table.union(table.withColumns({**ids, "panel_id": F.concat("panel_id", F.lit("-b"))}))


@pytest.fixture(scope="module")
def landing(spark, data_dir, tmp_path_factory):
    """A landing folder of two panels, without some deliveries for one of them."""
    source = Landing(spark, os.path.join(data_dir, "sf0.001"))
    late = F.col("panel_id").endswith("-b") & (F.col("feed") != "country_risk")
    root = str(tmp_path_factory.mktemp("landing"))
    for name in LANDING_TABLES:
        table = with_second_panel(source.table(name)).coalesce(1)
        (table.where(~late) if name == "feed_payloads" else table).write.parquet(f"{root}/{name}.parquet")
    return root, with_second_panel(source.feed_payloads).where(late)


def test_refreshes_equal_a_full_rebuild(spark, landing, scratch, monkeypatch):
    root, rest = landing
    store = PanelStore(spark, f"{scratch}/store")
    assert store.observations().count() == 0 == store.documents().count()
    assert store.refresh(root) == 2 and store.refresh(root) == 0
    before = rows(store.documents())

    rest.write.mode("append").parquet(f"{root}/feed_payloads.parquet")
    assert list(store.landed_since(root)) == ["feed_payloads"]
    with monkeypatch.context() as broken:
        broken.delattr(stores, "merged_monthly")  # the run breaks off after its first table
        with pytest.raises(NameError):
            store.refresh(root)
    assert rows(store.documents()) == before

    assert store.refresh(root) == 1
    assert rows(store.observations()) == rows(observations_of(merged_monthly(spark, root), merged_daily(Landing(spark, root))))
    after = store.documents().collect()
    assert len(set(before) & set(map(str, after))) == 1
    assert all({"mensual", "diario"} == set(json.loads(r["body"])) for r in after)


def test_a_refresh_parses_new_pages_only(spark, landing, scratch, monkeypatch):
    """A page that is delivered again with other values replaces the earlier one."""
    root = f"{scratch}/landing"
    for name in LANDING_TABLES:
        Landing(spark, landing[0]).table(name).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    store = PanelStore(spark, f"{scratch}/store")
    store.refresh(root)
    before = rows(store.observations())
    pages, monthly = Landing(spark, root).series_pages, Landing(spark, root).series_catalog.where("grain = 'month'")
    again = pages.where("status = 200 and offset = 0 and panel_id like '%-b'").join(monthly, "series_id", "left_semi")
    again = again.withColumns({"fetched_at": F.expr("fetched_at + interval 400 days"), "body": F.regexp_replace("body", r"(\d)\.(\d)", "$1$2")})
    rest = again.select(pages.columns).collect()
    spark.createDataFrame(rest, pages.schema).coalesce(1).write.mode("append").parquet(f"{root}/series_pages.parquet")
    (new,) = store.landed_since(root)["series_pages"]

    parsed = []
    summarize = stores.summarize_pages
    monkeypatch.setattr(stores, "summarize_pages", lambda pages: parsed.extend(pages.inputFiles()) or summarize(pages))
    monkeypatch.setattr("tablero.plans.series.monthly_page_values", None)
    monkeypatch.setattr("tablero.plans.daily.merged_daily", None)  # the documents take the stored observations
    assert store.refresh(root) == 1
    monkeypatch.undo()
    assert [f for f in parsed if "series_pages" in f] == [new]
    after = rows(store.observations())
    assert after != before and after == rows(observations_of(merged_monthly(spark, root), merged_daily(Landing(spark, root))))


def test_a_changed_catalogue_concerns_all_panels(spark, landing, scratch):
    root = landing[0]
    store = PanelStore(spark, f"{scratch}/store")
    seen = {name: Landing(spark, root).table(name).inputFiles() for name in GROWING + ("header_rules",)}
    store.commit(1, {name: list(files) for name, files in seen.items()})
    assert set(GROWING) <= set(store.landed_since(root))
    with pytest.raises(RuntimeError):
        store.commit(1, {})
