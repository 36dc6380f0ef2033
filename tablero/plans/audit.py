"""Landing-quality reports: inventory, quarantine and parse audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.functions import parse_dmy_date, parse_iso_date
from tablero.plans.feeds import header_rows_of
from tablero.sources.pages import parse_page_body, page_is_usable
from tablero.sources.payloads import decode_envelope, decode_records, delivery_health
from tablero.sources.snapshots import parsed_snapshots
from tablero.sources.workbooks import decode_workbooks, status_of
from tablero.tables import Landing


def panel_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per panel: landed series, page rows, deliveries, feeds, workbooks and snapshots."""
    t = Landing(spark, root)
    zero = F.lit(0).cast("bigint")
    parts = [
        t.series_pages.groupBy("panel_id").agg(
            F.countDistinct("series_id").alias("series"), F.count(F.lit(1)).alias("page_rows")
        ).select("panel_id", "series", "page_rows", zero.alias("deliveries"), F.lit(0).cast("bigint").alias("feeds"), zero.alias("workbooks"), zero.alias("snapshots")),
        t.feed_payloads.groupBy("panel_id").agg(
            F.count(F.lit(1)).alias("deliveries"), F.countDistinct("feed").alias("feeds")
        ).select("panel_id", zero.alias("series"), zero.alias("page_rows"), "deliveries", "feeds", zero.alias("workbooks"), zero.alias("snapshots")),
        t.workbooks.groupBy("panel_id").agg(F.count(F.lit(1)).alias("workbooks")).select(
            "panel_id", zero.alias("series"), zero.alias("page_rows"), zero.alias("deliveries"), zero.alias("feeds"), "workbooks", zero.alias("snapshots")
        ),
        t.snapshots.groupBy("panel_id").agg(F.count(F.lit(1)).alias("snapshots")).select(
            "panel_id", zero.alias("series"), zero.alias("page_rows"), zero.alias("deliveries"), zero.alias("feeds"), zero.alias("workbooks"), "snapshots"
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("panel_id").agg(
        F.sum("series").cast("int").alias("series"),
        F.sum("page_rows").cast("bigint").alias("page_rows"),
        F.sum("deliveries").cast("bigint").alias("deliveries"),
        F.sum("feeds").cast("int").alias("feeds"),
        F.sum("workbooks").cast("bigint").alias("workbooks"),
        F.sum("snapshots").cast("bigint").alias("snapshots"),
    )


def _quarantine_columns(source_table, panel_id, ref_id, series_id, offset, fetched_at, reason):
    return [
        F.lit(source_table).alias("source_table"),
        panel_id.alias("panel_id"),
        ref_id.cast("bigint").alias("ref_id"),
        series_id.cast("int").alias("series_id"),
        offset.cast("bigint").alias("offset"),
        fetched_at.alias("fetched_at"),
        reason.alias("reason"),
    ]


def select_where(df: DataFrame, condition, columns) -> DataFrame:
    """``df.where(condition).select(columns)`` for conditions that read a parse.

    A plain filter would be pushed below the projection that parses each body
    and parse it a second time; selecting through a one-element explode keeps
    the parse in one projection.
    """
    picked = df.select(F.explode(F.array(F.when(condition, F.struct(*columns)))).alias("_row"))
    return picked.where(F.col("_row").isNotNull()).select("_row.*")


def quarantine_of(t: Landing) -> DataFrame:
    """Every landed row that fails validation, with a reason."""
    null = F.lit(None)
    pages = t.series_pages.withColumn("_p", parse_page_body(F.col("body")))
    bad_pages = select_where(
        pages,
        ~page_is_usable(F.col("status"), F.col("_p")),
        _quarantine_columns(
            "series_pages",
            F.col("panel_id"),
            null,
            F.col("series_id"),
            F.col("offset"),
            F.col("fetched_at"),
            F.when(F.coalesce(F.col("status") != 200, F.lit(True)), F.concat(F.lit("status "), F.coalesce(F.col("status").cast("string"), F.lit("missing"))))
            .otherwise(F.lit("body is not an object with a results list")),
        ),
    )
    bad_deliveries = select_where(
        delivery_health(t.feed_payloads),
        ~F.col("_healthy"),
        _quarantine_columns(
            "feed_payloads",
            F.col("panel_id"),
            F.col("payload_id"),
            null,
            null,
            F.col("fetched_at"),
            F.when(F.coalesce(F.col("status") != 200, F.lit(True)), F.concat(F.lit("status "), F.coalesce(F.col("status").cast("string"), F.lit("missing"))))
            .otherwise(F.concat(F.lit("body does not match the "), F.col("source"), F.lit(" "), F.col("feed"), F.lit(" shape"))),
        ),
    )
    status = status_of(decode_workbooks(t.workbooks))
    bad_workbooks = status.where(~F.col("readable")).select(
        *_quarantine_columns("workbooks", F.col("panel_id"), F.col("file_id"), null, null, null, F.col("reason"))
    )
    snaps = parsed_snapshots(t.snapshots)
    bad_snaps = select_where(
        snaps,
        ~F.col("readable"),
        _quarantine_columns("snapshots", F.col("panel_id"), F.col("snapshot_id"), null, null, null, F.lit("body is not a JSON object")),
    )
    return bad_pages.unionByName(bad_deliveries).unionByName(bad_workbooks).unionByName(bad_snaps).dropDuplicates(
        ["source_table", "panel_id", "ref_id", "series_id", "offset", "fetched_at"]
    )


def landing_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Landed pages, deliveries, workbooks and snapshots that fail validation."""
    return quarantine_of(Landing(spark, root))


def write_quarantine(spark: SparkSession, root: str, path: str) -> None:
    """Write failing rows to a quarantine table; passing rows stay for the feed jobs."""
    quarantine_of(Landing(spark, root)).write.mode("overwrite").partitionBy("source_table").parquet(path)


def date_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct date text of every JSON feed, parsed with its feed's format."""
    t = Landing(spark, root)
    pages = t.series_pages.where(F.col("status") == 200).withColumn("_p", parse_page_body(F.col("body")))
    usable = page_is_usable(F.col("status"), F.col("_p"))
    page_texts = pages.select(
        F.explode(F.when(usable, F.get(F.col("_p.results"), 0)["detalle"])).alias("_d")
    ).select(F.col("_d.fecha").alias("text"))
    primary = t.feed_payloads.where(F.col("source") == "primary")
    quote_texts = decode_records(primary.where(F.col("feed") != "policy_rate"), ["feed"]).select(F.col("fecha_text").alias("text"))
    policy_texts = decode_envelope(t.feed_payloads.where(F.col("feed") == "policy_rate"), ["feed"]).select(
        F.col("fecha_text").alias("text")
    )
    iso = page_texts.unionByName(quote_texts).unionByName(policy_texts).select(F.lit("iso").alias("format"), "text")
    dmy = header_rows_of(t.feed_payloads).select(F.lit("dmy").alias("format"), F.col("fecha_text").alias("text"))
    texts = iso.unionByName(dmy).where(F.col("text").isNotNull())
    return texts.groupBy("format", "text").agg(F.count(F.lit(1)).alias("uses")).select(
        "format",
        "text",
        F.when(F.col("format") == "iso", parse_iso_date("text")).otherwise(parse_dmy_date("text")).alias("fecha"),
        "uses",
    )


# Equivalent SQL (DuckDB, landing tables as views) stating what the query of the same name returns.

PANEL_INVENTORY = """
WITH panels AS (
  SELECT panel_id FROM series_pages UNION SELECT panel_id FROM feed_payloads
  UNION SELECT panel_id FROM workbooks UNION SELECT panel_id FROM snapshots
)
SELECT p.panel_id,
  CAST((SELECT COUNT(DISTINCT series_id) FROM series_pages s WHERE s.panel_id = p.panel_id) AS INTEGER) AS series,
  (SELECT COUNT(*) FROM series_pages s WHERE s.panel_id = p.panel_id) AS page_rows,
  (SELECT COUNT(*) FROM feed_payloads f WHERE f.panel_id = p.panel_id) AS deliveries,
  CAST((SELECT COUNT(DISTINCT feed) FROM feed_payloads f WHERE f.panel_id = p.panel_id) AS INTEGER) AS feeds,
  (SELECT COUNT(*) FROM workbooks w WHERE w.panel_id = p.panel_id) AS workbooks,
  (SELECT COUNT(*) FROM snapshots n WHERE n.panel_id = p.panel_id) AS snapshots
FROM panels p
"""
