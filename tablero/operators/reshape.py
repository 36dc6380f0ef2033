"""Small projections and set operations shared by the feeds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def select_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep the named columns, renamed (``{source: target}``)."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove rows with a missing key (such as an unparseable date)."""
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    return df.where(cond) if cond is not None else df


def drop_null_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove rows where any of ``cols`` is missing."""
    return df.dropna(subset=list(cols))


def ensure_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add every column of ``schema`` the frame lacks, as typed NULLs, in schema order."""
    present = set(df.columns)
    extra = [c for c in df.columns if c not in schema.fieldNames()]
    cols = [
        F.col(f.name) if f.name in present else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields
    ]
    return df.select(*cols, *extra)


def append_rows(frames: Sequence[DataFrame], ordinal: str | None = None) -> DataFrame:
    """Union by name, keeping duplicates; missing columns become NULL.

    With ``ordinal`` each row records the position of its input frame.
    """
    out = None
    for i, f in enumerate(frames):
        f = f.withColumn(ordinal, F.lit(i)) if ordinal else f
        out = f if out is None else out.unionByName(f, allowMissingColumns=True)
    return out


def sort_by_period(df: DataFrame, keys: Sequence[str], period: str) -> DataFrame:
    """Ascending period order within each key, without a global sort."""
    return df.repartition(*keys).sortWithinPartitions(*keys, period)
