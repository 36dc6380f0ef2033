"""Deflation of wide panels to the prices of the latest period.

Both operators keep a ``<col>_corriente`` nominal copy and overwrite ``<col>``
with the real value.  A key with no price information at all keeps nominal
values; periods before the first price level get NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablero.functions import ratio
from tablero.operators.windows import chain_index, rebase_to_latest


def _apply(df: DataFrame, keys: Sequence[str], index: str, present: F.Column, cols: Sequence[str]) -> DataFrame:
    has = F.max(present).over(Window.partitionBy(*keys))
    df = df.withColumn("_has_index", has)
    copies = {f"{c}_corriente": F.col(c) for c in cols}
    real = {c: F.when(~F.col("_has_index"), F.col(c)).otherwise(ratio(F.col(c), F.col(index))) for c in cols}
    return df.withColumns(copies).withColumns(real).drop("_has_index")


def deflate_by_level(
    df: DataFrame, keys: Sequence[str], period: str, level: str, cols: Sequence[str], index: str = "level_index"
) -> DataFrame:
    """Deflate by a price level rebased so its last non-null value is 1 (kept as ``index``)."""
    df = rebase_to_latest(df, keys, period, level, index)
    return _apply(df, keys, index, F.col(level).isNotNull(), cols)


def deflate_by_rate(
    df: DataFrame,
    keys: Sequence[str],
    period: str,
    rate: str,
    cols: Sequence[str],
    index: str = "rate_index",
    has_rate: F.Column | None = None,
) -> DataFrame:
    """Deflate by an index chained from period rates and rebased to the last row (kept as ``index``).

    ``has_rate`` tells whether a row's key holds the rate series at all (default:
    any non-null rate); keys without it keep nominal values.
    """
    chained = chain_index(df, keys, period, rate, "_chain")
    last = F.last("_chain").over(
        Window.partitionBy(*keys).orderBy(period).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    df = chained.withColumn(index, ratio(F.col("_chain"), last)).drop("_chain")
    present = F.col(rate).isNotNull() if has_rate is None else has_rate
    return _apply(df, keys, index, present, cols)
