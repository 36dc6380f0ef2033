"""Stored panel snapshots: column-oriented JSON documents.

A snapshot body is ``{"mensual": {"fecha": [...], col: [...]}, "diario": {...}}``
with position-aligned lists; numbers may be bare ``NaN`` tokens.  Lists are read
as text so that the date list and the measure lists share one schema; a bare NaN
token comes back as the quoted text ``"NaN"`` and a JSON null as NULL, which is
what lets :func:`snapshot_cells` tell the missing-value forms apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablero.functions import month_key, nan_to_null, parse_iso_date, parse_json, parse_month_or_date, parse_number

SNAPSHOT_SCHEMA = "struct<mensual:map<string,array<string>>,diario:map<string,array<string>>>"
GRAINS = (("mensual", "month"), ("diario", "day"))
BARE_NAN = '"NaN"'


def parse_snapshot(body: Column) -> Column:
    return parse_json(body, SNAPSHOT_SCHEMA)


def snapshot_readable(parsed: Column, body: Column) -> Column:
    """The body parses as a JSON object (bare NaN tokens allowed)."""
    return body.rlike(r"^\s*\{") & parsed.isNotNull()


def snapshot_period(grain: Column, text: Column) -> Column:
    """Period key of a stored date: ``yyyy-MM`` for months, ``yyyy-MM-dd`` for days."""
    return F.when(grain == "month", month_key(parse_month_or_date(text))).otherwise(
        F.date_format(parse_iso_date(text), "yyyy-MM-dd")
    )


def stored_value(text: Column) -> Column:
    """A stored list element as a number; NULL for null, NaN or text."""
    return nan_to_null(parse_number(text))


def parsed_snapshots(snapshots: DataFrame) -> DataFrame:
    """``snapshot_id, panel_id, written_at, readable, mensual, diario``."""
    p = parse_snapshot(F.col("body"))
    return snapshots.select(
        "snapshot_id", "panel_id", "written_at", p.alias("_p"), "body"
    ).select(
        "snapshot_id",
        "panel_id",
        "written_at",
        snapshot_readable(F.col("_p"), F.col("body")).alias("readable"),
        F.col("_p.mensual").alias("mensual"),
        F.col("_p.diario").alias("diario"),
    )


def grain_lists(parsed: DataFrame) -> DataFrame:
    """One row per readable snapshot, grain and stored column other than ``fecha``.

    Returns ``snapshot_id, panel_id, written_at, grain, fechas, measure, vals``.
    """
    # No filter on the parse: unreadable snapshots contribute NULL maps, which
    # explode to nothing, so each body is parsed exactly once.
    per_grain = parsed.select(
        "snapshot_id",
        "panel_id",
        "written_at",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(g).alias("grain"), F.when(F.col("readable"), F.col(src)).alias("m"))
                    for src, g in GRAINS
                ]
            )
        ).alias("_g"),
    )
    return per_grain.select(
        "snapshot_id",
        "panel_id",
        "written_at",
        F.col("_g.grain").alias("grain"),
        F.col("_g.m")["fecha"].alias("fechas"),
        F.explode(F.map_filter(F.col("_g.m"), lambda k, v: k != "fecha")).alias("measure", "vals"),
    )


def snapshot_cells(parsed: DataFrame) -> DataFrame:
    """Every stored cell at a readable date.

    Returns ``snapshot_id, panel_id, written_at, grain, period, measure, pos,
    value``; one row per list position whose date reads for its grain.
    """
    return list_cells(grain_lists(parsed))


def list_cells(lists: DataFrame) -> DataFrame:
    """The cells of :func:`grain_lists` rows, as :func:`snapshot_cells` gives them."""
    cells = lists.where(F.col("fechas").isNotNull()).select(
        "snapshot_id",
        "panel_id",
        "written_at",
        "grain",
        "measure",
        "fechas",
        F.posexplode("vals").alias("pos", "_v"),
    )
    return cells.select(
        "snapshot_id",
        "panel_id",
        "written_at",
        "grain",
        snapshot_period(F.col("grain"), F.get(F.col("fechas"), F.col("pos"))).alias("period"),
        "measure",
        "pos",
        stored_value(F.col("_v")).alias("value"),
    ).where(F.col("period").isNotNull())


def latest_readable(parsed: DataFrame) -> DataFrame:
    """``panel_id, snapshot_id`` of each panel's state: the newest readable version."""
    newest = F.max_by("snapshot_id", F.when(F.col("readable"), F.struct("written_at", "snapshot_id")))
    return parsed.groupBy("panel_id").agg(newest.alias("snapshot_id")).where(F.col("snapshot_id").isNotNull())


def dedupe_positions(cells: DataFrame) -> DataFrame:
    """Within one version, a repeated period keeps its later position (even if NULL)."""
    return cells.groupBy("snapshot_id", "panel_id", "written_at", "grain", "period", "measure").agg(
        F.max_by("value", "pos").alias("value")
    )


def state_rows(snapshots: DataFrame) -> DataFrame:
    """Each panel's stored state as long rows ``panel_id, grain, period, measure, value``.

    The state is the newest readable snapshot by (written_at, snapshot_id); a
    panel without one has no rows, and a grain that is ``{}`` or absent adds none.
    """
    parsed = parsed_snapshots(snapshots)
    state = latest_readable(parsed)
    chosen = parsed.join(state, ["panel_id", "snapshot_id"], "left_semi")
    return dedupe_positions(snapshot_cells(chosen)).select(
        "panel_id", "grain", "period", "measure", "value"
    )
