"""Cutting the lineage of shared inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame


def materialize(df: DataFrame) -> DataFrame:
    """Cut a long lineage that several branches read, with a reliable checkpoint.

    The data goes to the shared folder named by the session's checkpoint
    directory (``spark.checkpoint.dir``), so a lost executor never forces the
    upstream stages to rerun.  Without a checkpoint directory the plan is
    returned unchanged (correct, only recomputed per branch).
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            return df
        spark.sparkContext.setCheckpointDir(configured)
    return df.checkpoint(eager=True)
