"""US consumer prices: stored history revised by the newest price-level workbook."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.plans.workbooks import PRICE_LEVEL, chosen_files, price_matrix_rows
from tablero.sources.snapshots import state_rows
from tablero.tables import Landing


def workbook_prices(workbooks: DataFrame) -> DataFrame:
    """``panel_id, month, us_cpi`` from each panel's chosen price-level workbook, if it counts."""
    return price_matrix_rows(chosen_files(workbooks, PRICE_LEVEL)).select("panel_id", "month", "us_cpi")


def stored_prices(state: DataFrame) -> DataFrame:
    """``panel_id, month, us_cpi``: non-null stored values of the state."""
    return state.where(
        (F.col("grain") == "month") & (F.col("measure") == "us_cpi") & F.col("value").isNotNull()
    ).select("panel_id", F.col("period").alias("month"), F.col("value").alias("us_cpi"))


def revised_prices(workbooks: DataFrame, state: DataFrame) -> DataFrame:
    """Stored history with workbook values replacing stored ones, one row per month."""
    wb = workbook_prices(workbooks).withColumnRenamed("us_cpi", "_wb")
    st = stored_prices(state).withColumnRenamed("us_cpi", "_st")
    return wb.join(st, ["panel_id", "month"], "full").select(
        "panel_id", "month", F.coalesce("_wb", "_st").alias("us_cpi")
    )


def price_level_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Each panel's US consumer price history revised by its newest workbook."""
    t = Landing(spark, root)
    return revised_prices(t.workbooks, state_rows(t.snapshots))


def price_level_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Months whose stored US consumer price the newest workbook adds or changes."""
    t = Landing(spark, root)
    wb = workbook_prices(t.workbooks).withColumnRenamed("us_cpi", "revised")
    st = stored_prices(state_rows(t.snapshots)).withColumnRenamed("us_cpi", "stored")
    return (
        wb.join(st, ["panel_id", "month"], "left")
        .where(F.col("stored").isNull() | (F.col("stored") != F.col("revised")))
        .select("panel_id", "month", "stored", "revised")
    )
