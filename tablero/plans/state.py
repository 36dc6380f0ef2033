"""Stored state: snapshot versions read back, checked, folded and compared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablero.operators.resample import last_non_null
from tablero.plans.monthly import EXPECTATION_LEAD, SHIFTED_MEASURE, is_derived
from tablero.sources.snapshots import (
    BARE_NAN,
    dedupe_positions,
    grain_lists,
    latest_readable,
    list_cells,
    parsed_snapshots,
    snapshot_cells,
    snapshot_period,
    state_rows,
)
from tablero.tables import Landing


def snapshot_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each panel's newest readable snapshot as long rows per grain, period and column."""
    return state_rows(Landing(spark, root).snapshots)


def snapshot_health(spark: SparkSession, root: str) -> DataFrame:
    """Every stored version: readable or not, rows per grain, measures, and which is the state."""
    parsed = parsed_snapshots(Landing(spark, root).snapshots)

    def readable_rows(grain_col: str, grain: str):
        fechas = F.col(grain_col)["fecha"]
        ok = F.filter(fechas, lambda x: snapshot_period(F.lit(grain), x).isNotNull())
        return F.when(F.col("readable"), F.coalesce(F.size(ok), F.lit(0))).otherwise(0).cast("int")

    keys = F.array_union(
        F.coalesce(F.map_keys("mensual"), F.array().cast("array<string>")),
        F.coalesce(F.map_keys("diario"), F.array().cast("array<string>")),
    )
    measures = F.when(
        F.col("readable"), F.size(F.array_remove(keys, "fecha"))
    ).otherwise(0).cast("int")
    state = latest_readable(parsed).select("snapshot_id", F.lit(True).alias("_state"))
    return (
        parsed.select(
            "snapshot_id",
            "panel_id",
            "written_at",
            "readable",
            readable_rows("mensual", "month").alias("month_rows"),
            readable_rows("diario", "day").alias("day_rows"),
            measures.alias("measures"),
        )
        .join(state, "snapshot_id", "left")
        .withColumn("is_state", F.coalesce("_state", F.lit(False)))
        .drop("_state")
    )


def snapshot_history_fold(spark: SparkSession, root: str) -> DataFrame:
    """All readable versions folded in time order; newer non-null cells win."""
    parsed = parsed_snapshots(Landing(spark, root).snapshots)
    cells = dedupe_positions(snapshot_cells(parsed))
    version = F.struct("written_at", "snapshot_id")
    return cells.groupBy("panel_id", "grain", "period", "measure").agg(
        last_non_null("value", version).alias("value"),
        F.coalesce(
            F.max_by("snapshot_id", F.when(F.col("value").isNotNull(), version)),
            F.max_by("snapshot_id", version),
        ).alias("version"),
    )


def snapshot_nan_cells(spark: SparkSession, root: str) -> DataFrame:
    """Per readable snapshot and grain: cells, bare NaN tokens and JSON nulls."""
    lists = grain_lists(parsed_snapshots(Landing(spark, root).snapshots)).where(F.col("fechas").isNotNull())
    per_list = lists.select(
        "snapshot_id",
        "panel_id",
        "grain",
        F.coalesce(F.size("vals"), F.lit(0)).alias("_cells"),
        F.size(F.filter("vals", lambda v: v == F.lit(BARE_NAN))).alias("_nan"),
        F.size(F.filter("vals", lambda v: v.isNull())).alias("_null"),
    )
    agg = per_list.groupBy("snapshot_id", "panel_id", "grain").agg(
        F.sum("_cells").cast("bigint").alias("cells"),
        F.sum("_nan").cast("bigint").alias("nan_cells"),
        F.sum("_null").cast("bigint").alias("null_cells"),
    )
    # A grain with a fecha list but no other column still gets a row of zeros.
    parsed = parsed_snapshots(Landing(spark, root).snapshots)
    readable = F.col("readable")
    grains = parsed.select(
        "snapshot_id",
        "panel_id",
        F.explode(
            F.array(
                F.when(readable & F.col("mensual")["fecha"].isNotNull(), F.lit("month")),
                F.when(readable & F.col("diario")["fecha"].isNotNull(), F.lit("day")),
            )
        ).alias("grain"),
    ).where(F.col("grain").isNotNull())
    return grains.join(agg, ["snapshot_id", "panel_id", "grain"], "left").select(
        "snapshot_id",
        "panel_id",
        "grain",
        F.coalesce("cells", F.lit(0)).cast("bigint").alias("cells"),
        F.coalesce("nan_cells", F.lit(0)).cast("bigint").alias("nan_cells"),
        F.coalesce("null_cells", F.lit(0)).cast("bigint").alias("null_cells"),
    )


def unshifted(values: Column, rows: int) -> Column:
    """Move every list value to where it was observed, ``rows`` positions earlier; the last ones become NULL."""
    return F.transform(values, lambda _, i: F.get(values, i + rows))


def published_history(snapshots: DataFrame) -> DataFrame:
    """All observations that any published document of a panel holds.

    Returns ``panel_id, grain, period, measure, value``.  Published monthly columns are
    deflated beside a nominal ``_corriente`` copy, which is what counts, and the
    expectation stands at the month it forecasts, so it is moved back.  A value is that of
    the newest document that has one, so history that newer documents no longer reach stays.
    """
    lists = grain_lists(parsed_snapshots(snapshots))
    base = F.regexp_replace("measure", "_corriente$", "")
    monthly = (
        lists.where("grain = 'month'")
        .withColumn("_nominal", F.col("measure").endswith("_corriente"))
        .withColumn("measure", base)
        .where(~is_derived(F.col("measure")) | (F.col("measure") == SHIFTED_MEASURE))
    )
    has_nominal = F.max("_nominal").over(Window.partitionBy("snapshot_id", "measure"))
    observed = (
        monthly.withColumn("_has_nominal", has_nominal)
        .where(F.col("_nominal") == F.col("_has_nominal"))
        .withColumn(
            "vals",
            F.when(F.col("measure") == SHIFTED_MEASURE, unshifted(F.col("vals"), EXPECTATION_LEAD)).otherwise(F.col("vals")),
        )
        .select(*lists.columns)
    )
    cells = dedupe_positions(list_cells(observed.unionByName(lists.where("grain = 'day'"))))
    version = F.when(F.col("value").isNotNull(), F.struct("written_at", "snapshot_id"))
    return cells.groupBy("panel_id", "grain", "period", "measure").agg(F.max_by("value", version).alias("value"))


def published_history_import(spark: SparkSession, root: str) -> DataFrame:
    """Nominal, unshifted observations of all published documents, to start a stored state from."""
    return published_history(Landing(spark, root).snapshots)
