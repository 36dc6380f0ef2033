"""Intermediate tables in the folder that the driver and all executors share."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """A new path below ``spark.checkpoint.dir``.

    Only a local session may do without that setting; it then gets a temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="corpus-")
    return f"{base.rstrip('/')}/{uuid.uuid4().hex}"


def write(df: DataFrame, path: str, *folders: str) -> None:
    """Write ``df`` as Parquet and delete the shuffle files that this took.

    Spark would keep them until the driver's memory is cleaned up, though nobody reads them again.
    """
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.partitionBy(*folders).parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)


def stored(df: DataFrame, *folders: str) -> DataFrame:
    """Write ``df`` once and read it from there, so no later step or retry computes it again.

    Each value of the columns ``folders`` gets a folder of its own.
    """
    path = shared_folder(df.sparkSession)
    write(df, path, *folders)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Gives a function like ``stored`` for tables that are deleted at the end of the block.

    What the block leaves has to be stored by then.
    """
    folder = shared_folder(spark)

    def keep(df: DataFrame) -> DataFrame:
        path = f"{folder}/{uuid.uuid4().hex}"
        write(df, path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield keep
    finally:
        target = spark._jvm.org.apache.hadoop.fs.Path(folder)
        target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
