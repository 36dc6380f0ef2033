import os

from pyspark.sql import functions as F

from tablero.llm.storage import SHUFFLE_CLEANUP, stored


def shuffle_files(spark):
    """The shuffle files in the folders of the session's block manager."""
    manager = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {f for folder in manager.localDirs() for _, _, files in os.walk(folder.getPath()) for f in files if f.endswith(".data")}


def test_stored_tables_leave_no_shuffle_files(spark):
    before, setting = shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP)
    got = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    for _ in range(50):
        left = shuffle_files(spark) - before
        if not left:
            break
        spark.range(1).count()
    assert not {f for f in left if f.startswith("shuffle_")}
    assert got.agg(F.sum("count")).first()[0] == 1000
    assert spark.conf.get(SHUFFLE_CLEANUP) == setting
