"""Catalogued series rebuilt from the paged series API."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.functions import month_key, order_key
from tablero.operators.resample import last_non_null
from tablero.sources.pages import assemble_pages, monthly_page_values, months_of_summaries, page_status, typed_records
from tablero.tables import Landing

# Series id of the intraday wholesale exchange rate, the heaviest series.
WHOLESALE_FX_SERIES_ID = 7005


def catalog_for_grain(catalog: DataFrame, grain: str) -> DataFrame:
    """``series_id, series, deflator`` of one grain (unique per grain by the catalogue's promise)."""
    return catalog.where(F.col("grain") == grain).select("series_id", "series", "deflator")


def catalog_names(catalog: DataFrame, grain: str) -> list[str]:
    """Names of the series catalogued at ``grain``, sorted.

    They name output columns, so they are read while the plan is built.
    """
    return sorted(r["series"] for r in catalog_for_grain(catalog, grain).select("series").distinct().collect())


def series_records(pages: DataFrame) -> DataFrame:
    """Assembled, typed records: ``panel_id, series_id, ord, fecha, value``."""
    return typed_records(assemble_pages(pages)).select("panel_id", "series_id", "ord", "fecha", "value")


def catalogued_records(pages: DataFrame, catalog: DataFrame, grain: str) -> DataFrame:
    """Records of the series catalogued at ``grain``, named, with a valid date."""
    dim = catalog_for_grain(catalog, grain).select("series_id", "series")
    # Join before assembly so that pages of other series are never parsed.
    kept = pages.join(dim, "series_id", "left_semi")
    return (
        series_records(kept)
        .where(F.col("fecha").isNotNull())
        .join(dim, "series_id")
    )


def monthly_pages(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pages of the series catalogued by month, so that others are never parsed."""
    return pages.join(catalog_for_grain(catalog, "month").select("series_id"), "series_id", "left_semi")


def monthly_series(pages: DataFrame, catalog: DataFrame, summaries: DataFrame | None = None) -> DataFrame:
    """``panel_id, series, month, value``: the non-null value with the latest date.

    With ``summaries`` of all pages (see ``summarize_pages``), the pages aren't parsed.
    """
    dim = catalog_for_grain(catalog, "month").select("series_id", "series")
    kept = monthly_pages(pages, catalog)
    values = monthly_page_values(kept) if summaries is None else months_of_summaries(summaries, kept)
    return values.join(dim, "series_id").select("panel_id", "series", "month", "value")


def daily_series(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """``panel_id, series, fecha, value``: the non-null value with the highest record number."""
    recs = catalogued_records(pages, catalog, "day")
    return recs.groupBy("panel_id", "series", "fecha").agg(last_non_null("value", "ord").alias("value"))


def series_page_records(spark: SparkSession, root: str) -> DataFrame:
    """Assembled records of every landed series, catalogued or not."""
    return series_records(Landing(spark, root).series_pages)


def catalog_series_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Every catalogued month-grain series of every panel, one value per month."""
    t = Landing(spark, root)
    return monthly_series(t.series_pages, t.series_catalog)


def catalog_series_daily(spark: SparkSession, root: str) -> DataFrame:
    """Every catalogued day-grain series of every panel, one value per day."""
    t = Landing(spark, root)
    return daily_series(t.series_pages, t.series_catalog)


def page_assembly_status(spark: SparkSession, root: str) -> DataFrame:
    """Pages and records used per landed series, and why assembly stopped."""
    return page_status(Landing(spark, root).series_pages)


def wholesale_fx_daily(spark: SparkSession, root: str, series_id: int = WHOLESALE_FX_SERIES_ID) -> DataFrame:
    """The intraday wholesale exchange rate reduced to one closing value per day."""
    pages = Landing(spark, root).series_pages.where(F.col("series_id") == series_id)
    recs = series_records(pages).where(F.col("fecha").isNotNull())
    return recs.groupBy("panel_id", "fecha").agg(
        last_non_null("value", "ord").alias("value"),
        F.count(F.lit(1)).cast("int").alias("records"),
    )


def series_record_defects(spark: SparkSession, root: str) -> DataFrame:
    """Per series: records with unusable dates or values, and repeated dates."""
    recs = series_page_records(spark, root)
    per_date = recs.where(F.col("fecha").isNotNull()).groupBy("panel_id", "series_id", "fecha").agg(
        F.count(F.lit(1)).alias("_n")
    )
    repeated = per_date.groupBy("panel_id", "series_id").agg(
        F.count(F.when(F.col("_n") > 1, 1)).alias("repeated_dates")
    )
    totals = recs.groupBy("panel_id", "series_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("fecha").isNull(), 1)).alias("bad_dates"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
        F.min("fecha").alias("first_date"),
        F.max("fecha").alias("last_date"),
    )
    return totals.join(repeated, ["panel_id", "series_id"], "left").select(
        "panel_id",
        "series_id",
        "records",
        "bad_dates",
        "null_values",
        F.coalesce("repeated_dates", F.lit(0)).cast("bigint").alias("repeated_dates"),
        "first_date",
        "last_date",
    )


def catalog_coverage(spark: SparkSession, root: str) -> DataFrame:
    """First and last month with data for every panel and catalogued monthly series."""
    t = Landing(spark, root)
    monthly = monthly_series(t.series_pages, t.series_catalog)
    has = F.col("value").isNotNull()
    cov = monthly.groupBy("panel_id", "series").agg(
        F.min(F.when(has, F.col("month"))).alias("first_month"),
        F.max(F.when(has, F.col("month"))).alias("last_month"),
        F.count(F.when(has, 1)).cast("int").alias("months"),
    )
    names = catalog_names(t.series_catalog, "month")
    # Every panel gets a row per catalogued series, expanded from the fixed name list.
    grid = t.series_pages.select("panel_id").distinct().select(
        "panel_id", F.explode(F.array(*[F.lit(n) for n in names])).alias("series")
    )
    return grid.join(cov, ["panel_id", "series"], "left").select(
        "panel_id",
        "series",
        "first_month",
        "last_month",
        F.coalesce("months", F.lit(0)).cast("int").alias("months"),
    )


def uncatalogued_series(spark: SparkSession, root: str) -> DataFrame:
    """Series ids landing without any catalogue row, with how widely they occur."""
    t = Landing(spark, root)
    known = t.series_catalog.select("series_id").distinct()
    return (
        t.series_pages.join(known, "series_id", "left_anti")
        .groupBy("series_id")
        .agg(F.countDistinct("panel_id").alias("panels"), F.count(F.lit(1)).alias("page_rows"))
    )


def duplicate_page_rows(spark: SparkSession, root: str) -> DataFrame:
    """Series pages that landed more than once as exactly the same row."""
    pages = Landing(spark, root).series_pages
    cols = pages.columns
    # Group by a fingerprint of the body rather than the body itself; the body is
    # kept as a check column so a fingerprint collision cannot merge rows.
    groups = pages.groupBy(
        *[c for c in cols if c != "body"], F.xxhash64("body").alias("_h"), F.sha2(F.coalesce("body", F.lit("")), 256).alias("_s"), F.col("body").isNull().alias("_null")
    ).agg(F.count(F.lit(1)).cast("int").alias("copies"))
    return groups.where(F.col("copies") >= 2).select(
        "panel_id", "series_id", "offset", "status", "fetched_at", "copies"
    )


# Equivalent SQL (DuckDB, landing tables as views) stating what the query of the same name returns.

UNCATALOGUED_SERIES = """
SELECT p.series_id, COUNT(DISTINCT p.panel_id) AS panels, COUNT(*) AS page_rows
FROM series_pages p
WHERE p.series_id NOT IN (SELECT series_id FROM series_catalog)
GROUP BY p.series_id
"""

DUPLICATE_PAGE_ROWS = """
SELECT panel_id, series_id, "offset", status, fetched_at, CAST(COUNT(*) AS INTEGER) AS copies
FROM series_pages
GROUP BY panel_id, series_id, "offset", status, fetched_at, body
HAVING COUNT(*) >= 2
"""

# Page assembly and monthly reduction of catalogued series, stated with
# window functions over the decoded records.
CATALOG_SERIES_MONTHLY = """
WITH usable AS (
  SELECT panel_id, series_id, "offset", fetched_at, body,
         TRY_CAST(body AS JSON) AS j
  FROM series_pages
  WHERE status = 200 AND "offset" >= 0 AND "offset" % 3000 = 0 AND "offset" < 15000
),
usable2 AS (
  SELECT * FROM usable
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(j, '$.results') = 'ARRAY'
),
chosen AS (
  SELECT panel_id, series_id, "offset", j FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY panel_id, series_id, "offset" ORDER BY fetched_at DESC, hash(body) DESC) AS rn
    FROM usable2
  ) WHERE rn = 1
),
pages AS (
  SELECT panel_id, series_id, "offset", j,
         COALESCE(json_array_length(j, '$.results[0].detalle'), 0) AS n
  FROM chosen
),
seq0 AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY panel_id, series_id ORDER BY "offset") - 1 AS s
  FROM pages
),
seq AS (
  SELECT *,
    MAX(CASE WHEN n = 0 OR "offset" // 3000 <> s THEN 1 ELSE 0 END)
      OVER (PARTITION BY panel_id, series_id ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS broken
  FROM seq0
),
seq2 AS (
  SELECT *,
    COALESCE(MAX(CASE WHEN n < 3000 THEN 1 ELSE 0 END) OVER (PARTITION BY panel_id, series_id ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS short_before,
    COALESCE(SUM(n) OVER (PARTITION BY panel_id, series_id ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS cum_before
  FROM seq
),
used AS (
  SELECT *, CAST(LEAST(n, 15000 - cum_before) AS BIGINT) AS take FROM seq2
  WHERE broken = 0 AND short_before = 0 AND cum_before < 15000
),
recs AS (
  SELECT u.panel_id, u.series_id, u."offset" + r.pos AS ord,
         json_extract_string(u.j, '$.results[0].detalle[' || r.pos || '].fecha') AS fecha_text,
         json_extract(u.j, '$.results[0].detalle[' || r.pos || '].valor') AS valor_json
  FROM used u, LATERAL (SELECT UNNEST(range(u.take)) AS pos) r
),
typed AS (
  SELECT panel_id, series_id, ord,
    CASE WHEN regexp_full_match(fecha_text, '\\d{4}-\\d{2}-\\d{2}') THEN TRY_STRPTIME(fecha_text, '%Y-%m-%d')::DATE END AS fecha,
    CASE
      WHEN json_type(valor_json) IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(valor_json AS DOUBLE)
      WHEN json_type(valor_json) = 'VARCHAR' AND regexp_full_match(json_extract_string(valor_json, '$'), '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?')
        THEN TRY_CAST(json_extract_string(valor_json, '$') AS DOUBLE)
    END AS value
  FROM recs
)
SELECT t.panel_id, c.series, strftime(t.fecha, '%Y-%m') AS month,
       arg_max(t.value, epoch_ms(t.fecha::TIMESTAMP) * 100000 + t.ord) FILTER (WHERE t.value IS NOT NULL) AS value
FROM typed t
JOIN (SELECT DISTINCT series_id, series FROM series_catalog WHERE grain = 'month') c USING (series_id)
WHERE t.fecha IS NOT NULL
GROUP BY t.panel_id, c.series, strftime(t.fecha, '%Y-%m')
"""
