"""The first rows of each group, without gathering a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARES = 64


def first_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int) -> DataFrame:
    """``df`` with ``rank``, for the first ``n`` rows of each group of ``keys``.

    ``order`` has to decide between any two rows that differ.  Groups are ranked in shares
    first, of which each hands on ``n`` rows at most.
    """
    share = F.pmod(F.xxhash64(*df.columns), F.lit(SHARES))
    rank = F.row_number()
    firsts = df.withColumn("rank", rank.over(Window.partitionBy(*keys, share).orderBy(*order))).where(F.col("rank") <= n)
    return firsts.withColumn("rank", rank.over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= n)
