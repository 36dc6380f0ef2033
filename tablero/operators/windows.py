"""Time-ordered window operators over resampled panels.

They run after resampling, where a key holds at most one row per period, so a
window partition is bounded by the calendar (months or days covered), not by
raw volume.  Lags count rows, not calendar steps: a period absent from the
panel is skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablero.functions import pct_change_expr, ratio


def _w(keys: Sequence[str], period: str):
    return Window.partitionBy(*keys).orderBy(period)


def forward_fill(df: DataFrame, keys: Sequence[str], period: str, cols: Sequence[str]) -> DataFrame:
    """Carry the last non-null value forward without limit; leading NULLs stay."""
    w = _w(keys, period).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})


def chain_index(df: DataFrame, keys: Sequence[str], period: str, rate: str, out: str) -> DataFrame:
    """``I[0] = 1``, ``I[t] = I[t-1] * (1 + rate[t] / 100)``.

    The first row's rate is ignored and a NULL rate is a factor of 1.  The
    running product multiplies in period order, so zero and negative factors
    are applied as they are.
    """
    w = _w(keys, period)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.row_number().over(w) == 1
    factor = F.when(first | F.col(rate).isNull(), F.lit(1.0)).otherwise(1 + F.col(rate) / 100)
    return df.withColumn("_factor", factor).withColumn(out, F.product("_factor").over(run)).drop("_factor")


def rebase_to_latest(df: DataFrame, keys: Sequence[str], period: str, col: str, out: str) -> DataFrame:
    """Divide by the last non-null value, so the latest value equals 1 (NULL if it is 0)."""
    w_all = _w(keys, period).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return df.withColumn(out, ratio(F.col(col), F.last(col, ignorenulls=True).over(w_all)))


def pct_change(df: DataFrame, keys: Sequence[str], period: str, col: str, out: str) -> DataFrame:
    """``(x[t] / x[t-1] - 1) * 100`` over rows; NULL on the first row or a zero divisor."""
    return df.withColumn(out, pct_change_expr(F.col(col), F.lag(col).over(_w(keys, period))))


def shift_periods(df: DataFrame, keys: Sequence[str], period: str, col: str, out: str, n: int = 12) -> DataFrame:
    """The value ``n`` rows earlier; adds no rows, NULL on the first ``n`` rows."""
    return df.withColumn(out, F.lag(col, n).over(_w(keys, period)))


def retain_latest(df: DataFrame, keys: Sequence[str], period: str, n: int) -> DataFrame:
    """Keep rows whose period is among the key's ``n`` newest distinct periods."""
    w = Window.partitionBy(*keys).orderBy(F.col(period).desc())
    return df.withColumn("_rank", F.dense_rank().over(w)).where(F.col("_rank") <= n).drop("_rank")
