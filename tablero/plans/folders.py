"""Spreadsheets taken from the folders that people save them in.

A folder holds ``<panel_id>/<feed>/<name>.xlsx``.  Files are chosen by name, folder and
modification time from Spark's file listing, and only the chosen ones are opened::

    files = workbooks_in(spark, ["/data/downloads", "/data/repository"])
    real_fx_daily(spark, Landing(spark, "/data/landing", tables={"workbooks": files}))
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.plans.workbooks import choose_workbooks

FILE = "file_id long, panel_id string, feed string, folder string, priority int, name string, modified timestamp"


def listed_workbooks(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """All spreadsheets of ``folders``, the preferred one first, without reading any.

    Returns ``file_id, panel_id, feed, folder, priority, name, modified, path``; the id is a
    hash of the path.  Folders that don't exist and files at another depth are skipped.
    """
    parts = []
    for priority, folder in enumerate(folders, 1):
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        if fs.exists(path):
            base = fs.makeQualified(path).toString()
            files = _read(spark, [base]).where(F.substring_index("path", "/", base.count("/") + 1) == base)
            files = files.where(F.size(F.split("path", "/")) == base.count("/") + 4)
            parts.append(_described(files, folder, priority).drop("content"))
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], f"{FILE}, path string")


def workbooks_in(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """The chosen spreadsheet of each panel and feed, in the layout of the ``workbooks`` table.

    ``choose_workbooks`` says which one that is.  The chosen paths come to the driver, as
    Spark's own file listing, which is longer, does anyway.
    """
    files = listed_workbooks(spark, folders)
    chosen = files.join(choose_workbooks(files).select("file_id"), "file_id", "left_semi")
    paths: dict[int, list[str]] = {}
    for r in chosen.select("priority", "path").toLocalIterator():
        paths.setdefault(r["priority"], []).append(r["path"])
    parts = [_described(_read(spark, found), folders[priority - 1], priority).drop("path") for priority, found in sorted(paths.items())]
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], f"{FILE}, content binary")


def _read(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Spark's binary files at ``paths``, which are taken literally."""
    literal = [re.sub(r"([\\{}\[\]*?])", r"\\\1", p) for p in paths]
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.option("pathGlobFilter", "*.[xX][lL][sS][xX]").load(literal)


def _described(files: DataFrame, folder: str, priority: int) -> DataFrame:
    def part(place: int) -> F.Column:
        return F.element_at(F.split("path", "/"), place)

    return files.select(
        F.xxhash64("path").alias("file_id"),
        part(-3).alias("panel_id"),
        part(-2).alias("feed"),
        F.lit(folder).alias("folder"),
        F.lit(priority).alias("priority"),
        part(-1).alias("name"),
        F.col("modificationTime").alias("modified"),
        "path",
        "content",
    )
