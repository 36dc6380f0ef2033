"""Publishing: panel documents and the scheduled refresh that stores the next state."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.operators.align import complete_grid
from tablero.plans.daily import daily_panel_of, merged_daily
from tablero.plans.monthly import is_derived, merged_monthly, monthly_panel_of
from tablero.tables import Landing


def _grain_document(wide: DataFrame, period: str, fmt: str | None) -> DataFrame:
    """``panel_id, doc``: one JSON object of date-ordered column lists per panel."""
    cols = [c for c in wide.columns if c not in ("panel_id", period)]
    key = F.col(period) if fmt is None else F.date_format(period, fmt)
    rows = wide.groupBy("panel_id").agg(
        F.array_sort(F.collect_list(F.struct(key.alias("_k"), *cols))).alias("_rows")
    )
    def field(name: str):
        return lambda r: r[name]

    doc = F.struct(
        F.transform("_rows", field("_k")).alias("fecha"),
        *[F.transform("_rows", field(c)).alias(c) for c in cols],
    )
    return rows.select("panel_id", F.to_json(doc).alias("doc"))


def export_documents(monthly: DataFrame, daily: DataFrame) -> DataFrame:
    """``panel_id, body`` with body ``{"mensual": {...}, "diario": {...}}``; a missing grain is ``{}``."""
    m = _grain_document(monthly, "month", None).withColumnRenamed("doc", "_m")
    d = _grain_document(daily, "fecha", "yyyy-MM-dd").withColumnRenamed("doc", "_d")
    return m.join(d, "panel_id", "full").select(
        "panel_id",
        F.concat(
            F.lit('{"mensual": '),
            F.coalesce("_m", F.lit("{}")),
            F.lit(', "diario": '),
            F.coalesce("_d", F.lit("{}")),
            F.lit("}"),
        ).alias("body"),
    )


def snapshot_export(spark: SparkSession, root: str) -> DataFrame:
    """One document per panel with the monthly and daily panels as column lists."""
    t = Landing(spark, root)
    return export_documents(monthly_panel_of(spark, root), daily_panel_of(t))


def _observation_lists(cells: DataFrame, period: str, alias: str) -> DataFrame:
    """``panel_id`` and one JSON object of its aligned lists, from ``panel_id, period, measure, value``."""
    grid = complete_grid(cells, ["panel_id"], period, "measure", ["value"])
    lists = grid.groupBy("panel_id", "measure").agg(
        F.array_sort(F.collect_list(F.struct(F.col(period).cast("string").alias("period"), "value"))).alias("rows")
    )
    name = F.regexp_extract(F.to_json(F.array("measure")), r"^\[(.*)\]$", 1)
    columns = lists.select(
        "panel_id",
        F.to_json("rows.period").alias("periods"),
        F.concat(name, F.lit(": "), F.to_json("rows.value")).alias("column"),
    )
    dates = F.concat(F.lit('"fecha": '), F.min("periods"))
    return columns.groupBy("panel_id").agg(
        F.concat(F.lit("{"), F.concat_ws(", ", dates, F.array_sort(F.collect_list("column"))), F.lit("}")).alias(alias)
    )


def state_documents(monthly: DataFrame, daily: DataFrame) -> DataFrame:
    """``panel_id, body``: all observations of a panel, as a snapshot document that later runs read back.

    ``monthly`` has ``panel_id, month, measure, value`` and ``daily`` has ``fecha`` in place
    of ``month``.  Values are stored as given, whatever their age.
    """
    m, d = _observation_lists(monthly, "month", "_m"), _observation_lists(daily, "fecha", "_d")
    body = F.concat(
        F.lit('{"mensual": '), F.coalesce("_m", F.lit("{}")), F.lit(', "diario": '), F.coalesce("_d", F.lit("{}")), F.lit("}")
    )
    return m.join(d, "panel_id", "full").select("panel_id", body.alias("body"))


def panel_refresh(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    """The next state of every panel: stored observations merged with newly landed data.

    Returns ``snapshot_id, panel_id, written_at, body`` ready to be appended to
    the snapshots table (see :func:`store_snapshots`).  The state holds nominal values
    as observed, for all dates and all measures that it ever had.  Filling, deflation and
    the limits on a panel's length belong to the published panels, which every run
    derives anew, so a refresh without new data changes nothing.
    """
    run = int(time.time() * 1000) if run_id is None else run_id
    observed = merged_monthly(spark, root).where(~is_derived(F.col("measure")))
    docs = state_documents(observed.select("panel_id", "month", "measure", "value"), merged_daily(Landing(spark, root)))
    return docs.select(
        F.abs(F.xxhash64(F.lit(run), "panel_id")).alias("snapshot_id"),
        "panel_id",
        F.lit(run / 1000.0).cast("timestamp").alias("written_at"),
        "body",
    )


def store_snapshots(rows: DataFrame, path: str) -> None:
    """Append new snapshot versions; earlier versions are never overwritten."""
    rows.write.mode("append").parquet(path)
