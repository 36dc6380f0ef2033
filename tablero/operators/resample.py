"""Grouped "last value" reductions and row-level de-duplication.

Spark rows have no order, so every "last" takes an explicit ordering column.
Reductions are grouped aggregates with map-side partial aggregation: a key that
holds a large share of the raw rows is reduced inside each task before the
shuffle, so raw-volume skew never reaches one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def last_non_null(value: ColumnOrName, order: ColumnOrName) -> Column:
    """Aggregate: the non-null ``value`` with the greatest ``order``; NULL if all are NULL."""
    v = _col(value)
    return F.max_by(v, F.when(v.isNotNull(), _col(order)))


def resample_last(
    df: DataFrame,
    keys: Sequence[str],
    period: ColumnOrName,
    cols: Sequence[str],
    order: ColumnOrName,
    period_name: str = "period",
) -> DataFrame:
    """One row per key and period; each column is its last non-null value by ``order``.

    Columns may come from different rows; an all-null period keeps a NULL row.
    """
    return df.groupBy(*keys, _col(period).alias(period_name)).agg(
        *[last_non_null(c, order).alias(c) for c in cols]
    )


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order: ColumnOrName, cols: Sequence[str]) -> DataFrame:
    """The first whole row per key by ``order`` (NULLs included)."""
    first = F.min_by(F.struct(*cols), _col(order)).alias("_first")
    return df.groupBy(*keys).agg(first).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in cols])


def upsert_keep_last(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Row-level revision: a key present in ``new`` takes the ``new`` row whole."""
    tagged = old.withColumn("_rank", F.lit(0)).unionByName(new.withColumn("_rank", F.lit(1)))
    cols = [c for c in old.columns if c not in keys]
    latest = F.max_by(F.struct(*cols), F.col("_rank")).alias("_row")
    return tagged.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])


def coverage(df: DataFrame, keys: Sequence[str], period: str, value: str) -> DataFrame:
    """First and last period with a non-null value, and how many periods have one."""
    has = F.col(value).isNotNull()
    return df.groupBy(*keys).agg(
        F.min(F.when(has, F.col(period))).alias("first_" + period),
        F.max(F.when(has, F.col(period))).alias("last_" + period),
        F.count(F.when(has, 1)).alias("periods"),
    )


def latest_value(df: DataFrame, keys: Sequence[str], period: str, value: str) -> DataFrame:
    """Most recent non-null value per key, with its period."""
    has = F.col(value).isNotNull()
    return df.groupBy(*keys).agg(
        F.max(F.when(has, F.col(period))).alias("last_" + period),
        last_non_null(value, period).alias(value),
    )


def keep_top(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row per key in ``order`` (window ``row_number() == 1``)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
