"""Aligning many series of a panel on a shared period axis.

Series are kept long (``keys, period, measure, value``) until they need to be
side by side.  :func:`complete_grid` gives every period of a panel a row for
every measure of that panel: each panel-period row carries a map of its values,
and is expanded over the panel's measure list.  Both the map and the list are
bounded (by the measure catalogue), so no group grows with raw volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def complete_grid(
    df: DataFrame,
    keys: Sequence[str],
    period: str,
    item: str,
    values: Sequence[str],
) -> DataFrame:
    """Every (keys, period, item) where the period and the item occur for the keys.

    ``df`` must be unique on ``keys, period, item``.  Value columns are NULL on
    rows the input lacks.
    """
    keys = list(keys)
    cells = (
        df.where(" and ".join(f"`{k}` is not null" for k in keys))
        .groupBy(*keys, period)
        .agg(F.map_from_entries(F.collect_list(F.struct(F.col(item), F.struct(*values)))).alias("_cells"))
    )
    # One row holds a panel's periods while its items are listed.  A join of the two would compute ``df`` twice.
    panels = cells.groupBy(*keys).agg(F.collect_list(F.struct(F.col(period).alias("period"), F.col("_cells").alias("cells"))).alias("_rows"))
    listed = panels.select(*keys, "_rows", F.array_distinct(F.flatten(F.transform("_rows", lambda r: F.map_keys(r["cells"])))).alias("_items"))
    expanded = (
        listed.select(*keys, "_items", F.explode("_rows").alias("_row"))
        .select(*keys, F.col("_row.period").alias(period), F.col("_row.cells").alias("_cells"), F.explode("_items").alias(item))
    )
    return expanded.select(
        *keys,
        period,
        item,
        *[F.element_at(F.col("_cells"), F.col(item))[v].alias(v) for v in values],
    )


def merge_prefer_new(
    new: DataFrame,
    old: DataFrame,
    keys: Sequence[str],
    value: str = "value",
) -> DataFrame:
    """Cell-level merge of long rows: the new value unless NULL, else the old.

    Returns ``keys, value, origin`` with ``origin`` 'new', 'state' or NULL.
    """
    keys = list(keys)
    both = new.select(*keys, F.col(value).alias("_new"), F.lit(None).cast("double").alias("_old")).unionByName(
        old.select(*keys, F.lit(None).cast("double").alias("_new"), F.col(value).alias("_old"))
    )
    merged = both.groupBy(*keys).agg(F.max("_new").alias("_new"), F.max("_old").alias("_old"))
    return merged.select(
        *keys,
        F.coalesce("_new", "_old").alias(value),
        F.when(F.col("_new").isNotNull(), F.lit("new"))
        .when(F.col("_old").isNotNull(), F.lit("state"))
        .alias("origin"),
    )


def pivot_measures(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], item: str = "measure", value: str = "value"
) -> DataFrame:
    """Long to wide with a fixed measure list, as one conditional aggregation."""
    return df.groupBy(*keys).agg(
        *[F.max(F.when(F.col(item) == m, F.col(value))).alias(m) for m in measures]
    )


def unpivot_measures(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], item: str = "measure", value: str = "value"
) -> DataFrame:
    """Wide to long; NULL cells are kept."""
    return df.unpivot(list(keys), list(measures), item, value)
