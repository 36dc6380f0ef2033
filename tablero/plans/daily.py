"""The daily panel: two interest rates, the currency bands and country risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.operators.windows import forward_fill, retain_latest
from tablero.plans.feeds import daily_feed_values
from tablero.plans.series import daily_series
from tablero.plans.workbooks import BAND_COLUMNS, fx_bands_daily_of
from tablero.sources.payloads import RISK_FEED
from tablero.sources.snapshots import state_rows
from tablero.tables import Landing

RATE_COLUMNS = ["badlar_tea", "tamar_tea"]
DAILY_COLUMNS = RATE_COLUMNS + BAND_COLUMNS + ["riesgo_pais"]
DAILY_RETENTION = 1000


def daily_sources(t: Landing) -> DataFrame:
    """New daily observations as long rows ``panel_id, fecha, measure, value``."""
    rates = daily_series(t.series_pages, t.series_catalog).where(F.col("series").isin(*RATE_COLUMNS))
    bands = fx_bands_daily_of(t.workbooks, t.header_rules)
    risk = daily_feed_values(t.feed_payloads, (RISK_FEED,))
    return (
        rates.select("panel_id", "fecha", F.col("series").alias("measure"), "value")
        .unionByName(bands.unpivot(["panel_id", "fecha"], BAND_COLUMNS, "measure", "value"))
        .unionByName(risk.unpivot(["panel_id", "fecha"], ["riesgo_pais"], "measure", "value"))
    )


def stored_daily(state: DataFrame) -> DataFrame:
    return state.where(F.col("grain") == "day").select(
        "panel_id", F.to_date("period").alias("fecha"), "measure", "value"
    )


def merged_daily(t: Landing) -> DataFrame:
    """``panel_id, fecha, measure, value`` over all dates and measures: new values unless NULL, else stored."""
    none = F.lit(None).cast("double")
    new = daily_sources(t).select("panel_id", "fecha", "measure", F.col("value").alias("_new"), none.alias("_old"))
    old = stored_daily(state_rows(t.snapshots)).select(
        "panel_id", "fecha", "measure", none.alias("_new"), F.col("value").alias("_old")
    )
    return new.unionByName(old).groupBy("panel_id", "fecha", "measure").agg(
        F.coalesce(F.max("_new"), F.max("_old")).alias("value")
    )


def daily_panel_of(t: Landing, fill: bool = False, merged: DataFrame | None = None) -> DataFrame:
    """Wide daily panel: new values unless NULL, else stored; newest 1000 dates.

    With ``fill=True`` each column also carries its last value forward.  ``merged`` has the
    observations where they are at hand.
    """
    cells = (merged_daily(t) if merged is None else merged).where(F.col("measure").isin(*DAILY_COLUMNS))
    wide = cells.groupBy("panel_id", "fecha").agg(
        *[F.max(F.when(F.col("measure") == c, F.col("value"))).alias(c) for c in DAILY_COLUMNS]
    )
    if fill:
        wide = forward_fill(wide, ["panel_id"], "fecha", DAILY_COLUMNS)
    return retain_latest(wide, ["panel_id"], "fecha", DAILY_RETENTION)


def daily_panel(spark: SparkSession, root: str) -> DataFrame:
    """Each panel's daily panel, patched from stored state, newest 1000 dates."""
    return daily_panel_of(Landing(spark, root))


def daily_panel_filled(spark: SparkSession, root: str) -> DataFrame:
    """The daily panel with each column's last known value carried over later empty days.

    Values carry forward over all dates, before the newest 1000 are kept.
    """
    return daily_panel_of(Landing(spark, root), fill=True)


def write_daily_panel(panel: DataFrame, path: str) -> None:
    """Write the daily panel clustered by panel and sorted by date within each file."""
    (
        panel.repartition("panel_id")
        .sortWithinPartitions("panel_id", "fecha")
        .write.mode("overwrite")
        .parquet(path)
    )
