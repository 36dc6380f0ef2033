"""Jobs compared with equivalent SQL run by DuckDB over the same tables."""

import math

import duckdb
import pytest

from tablero.plans import audit, feeds, series, workbooks

CASES = [
    (series.catalog_series_monthly, series.CATALOG_SERIES_MONTHLY),
    (series.uncatalogued_series, series.UNCATALOGUED_SERIES),
    (series.duplicate_page_rows, series.DUPLICATE_PAGE_ROWS),
    (feeds.duplicate_deliveries, feeds.DUPLICATE_DELIVERIES),
    (audit.panel_inventory, audit.PANEL_INVENTORY),
    (workbooks.workbook_choice, workbooks.WORKBOOK_CHOICE),
]
TABLES = ["series_catalog", "header_rules", "series_pages", "feed_payloads", "workbooks", "snapshots"]


def normal(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_equivalent_sql(spark, sf001, job, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    df = job(spark, sf001)
    cols = ", ".join(f'"{c}"' for c in df.columns)
    expected = sorted((tuple(normal(x) for x in r) for r in con.execute(f"SELECT {cols} FROM ({sql})").fetchall()), key=repr)
    got = sorted((tuple(normal(x) for x in r) for r in df.collect()), key=repr)
    assert got == expected
