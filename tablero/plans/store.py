"""A store of panels that each refresh brings up to date with what has landed since.

A refresh looks for landed files that no earlier one has seen, rebuilds only the panels that
have rows in them, and writes their observations and documents to a folder of its own::

    <folder>/commits/<run>          the landed files of the run, written last
    <folder>/panels/run=<run>       which panels the run has rebuilt
    <folder>/page_months/run=<run>  newly landed pages of monthly series, each reduced to its months
    <folder>/observations/run=<run> their monthly and daily observations
    <folder>/documents/run=<run>    a text file for each of them

A page is parsed only by the run that first sees its file; later ones use what it left.
Readers take every panel from the latest run that has a commit.  So all panels of a run
become visible at once, and one that broke off leaves no trace in what is read.
"""

from __future__ import annotations

import hashlib
import json
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.operators.joins import materialize
from tablero.plans.daily import daily_panel_of, merged_daily
from tablero.plans.monthly import is_derived, merged_monthly, monthly_panel_of
from tablero.plans.refresh import export_documents
from tablero.plans.series import monthly_pages
from tablero.sources.pages import summarize_pages
from tablero.streaming.upsert import checkpoint_root
from tablero.tables import Landing

#: Tables whose new files call for a refresh.  The catalogue and the header rules concern all panels.
GROWING = ("series_pages", "feed_payloads", "workbooks", "snapshots")
SHARED = ("series_catalog", "header_rules")
OBSERVATION = "panel_id string, grain string, period string, measure string, value double"


class PanelStore:
    """Panels kept in ``folder``, which the driver and all executors reach."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.folder).getFileSystem(spark._jsc.hadoopConfiguration())

    def commits(self) -> list[dict]:
        """The committed runs, oldest first: ``run`` and its ``files`` by table."""
        if not self._fs.exists(self._path(f"{self.folder}/commits")):
            return []
        texts = self.spark.read.text(f"{self.folder}/commits", wholetext=True).collect()
        return sorted((json.loads(r["value"]) for r in texts), key=lambda c: c["run"])

    def commit(self, run: int, files: dict[str, list[str]]) -> None:
        """Make a run visible: its file gets its name once it is complete."""
        written = self._path(f"{self.folder}/unfinished/{run}")
        out = self._fs.create(written, True)
        out.write(bytearray(json.dumps({"run": run, "files": files}).encode()))
        out.close()
        target = self._path(f"{self.folder}/commits/{run}")
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(written, target):
            raise RuntimeError(f"run {run} exists already in {self.folder}")

    def _latest(self, part: str, schema: str) -> DataFrame:
        runs = [c["run"] for c in self.commits()]
        if not runs:
            return self.spark.createDataFrame([], schema)
        run = F.col("run").isin(runs)
        panels = self.spark.read.schema("panel_id string, run long").parquet(f"{self.folder}/panels").where(run)
        newest = panels.groupBy("panel_id").agg(F.max("run").alias("run"))
        reader = self.spark.read.schema(f"{schema}, run long")
        rows = reader.parquet(f"{self.folder}/{part}") if part == "observations" else reader.text(f"{self.folder}/{part}", wholetext=True)
        return rows.where(run).join(newest, ["panel_id", "run"], "left_semi").drop("run")

    def observations(self) -> DataFrame:
        """``panel_id, grain, period, measure, value``: all values of every panel, as observed."""
        return self._latest("observations", OBSERVATION)

    def documents(self) -> DataFrame:
        """``panel_id, body``: the published document of every panel, read from its file."""
        files = self._latest("documents", "body string, panel_id string")
        return files.select("panel_id", F.regexp_replace("body", r"\n\z", "").alias("body"))

    def landed_since(self, root: str) -> dict[str, list[str]]:
        """Files of each landing table that no committed run has seen; all, if a shared table has changed."""
        landed = {name: sorted(Landing(self.spark, root).table(name).inputFiles()) for name in GROWING + SHARED}
        seen = {name: {f for c in self.commits() for f in c["files"].get(name, ())} for name in landed}
        if any(set(landed[name]) - seen[name] for name in SHARED):
            return landed
        return {name: new for name, files in landed.items() if (new := [f for f in files if f not in seen[name]])}

    def _page_months(self, root: str, run: int, files: dict[str, list[str]]) -> DataFrame:
        """Summaries of all landed pages of monthly series, after adding those in new ``files``."""
        landing = Landing(self.spark, root)
        new = files.get("series_pages")
        pages = self.spark.read.parquet(*new) if new else landing.series_pages.where("false")
        months = summarize_pages(monthly_pages(pages, landing.series_catalog))
        months.write.parquet(f"{self.folder}/page_months/run={run}")
        runs = [run]
        if not set(files) & set(SHARED):
            for commit in reversed(self.commits()):
                runs.append(commit["run"])
                if set(commit["files"]) & set(SHARED):  # it has read all pages that had landed
                    break
        return self.spark.read.schema(months.schema).parquet(*(f"{self.folder}/page_months/run={r}" for r in runs))

    def refresh(self, root: str, run: int | None = None) -> int:
        """Rebuild the panels that new files have rows of; returns how many there are.

        Without new files nothing is read or written.  The result is the same as if all
        panels were rebuilt.  A run that fails has to be started again.
        """
        files = self.landed_since(root)
        if not files:
            return 0
        run = time.time_ns() // 1000 if run is None else run
        touched = None
        for name in set(files) & set(GROWING):
            panels = self.spark.read.parquet(*files[name]).select("panel_id")
            touched = panels if touched is None else touched.union(panels)
        if touched is None:
            touched = self.spark.createDataFrame([], "panel_id string")
        touched = touched.where("panel_id is not null").distinct()
        touched.write.parquet(f"{self.folder}/panels/run={run}")
        touched = self.spark.read.schema("panel_id string").parquet(f"{self.folder}/panels/run={run}")
        months = self._page_months(root, run, files)
        landing = Landing(self.spark, root, touched, {"page_months": months})
        merged = materialize(merged_monthly(self.spark, landing))
        daily = materialize(merged_daily(landing))
        observations_of(merged, daily).write.parquet(f"{self.folder}/observations/run={run}")
        documents = export_documents(monthly_panel_of(self.spark, landing, merged), daily_panel_of(landing, merged=daily))
        documents.repartition("panel_id").write.partitionBy("panel_id").text(f"{self.folder}/documents/run={run}")
        self.commit(run, files)
        return touched.count()


def observations_of(monthly: DataFrame, daily: DataFrame) -> DataFrame:
    """``panel_id, grain, period, measure, value``: all non-null observations of both grains."""
    nominal = monthly.where(~is_derived(F.col("measure")))
    months = nominal.select("panel_id", F.lit("month").alias("grain"), F.col("month").alias("period"), "measure", "value")
    days = daily.select("panel_id", F.lit("day"), F.col("fecha").cast("string"), "measure", "value")
    return months.union(days).where("value is not null")


def store_of(spark: SparkSession, root: str) -> PanelStore:
    """The store of a landing folder below the session's shared folder, the same on every call."""
    return PanelStore(spark, f"{checkpoint_root(spark)}/panels-{hashlib.sha256(root.encode()).hexdigest()[:16]}")


def refreshed_observations(spark: SparkSession, root: str) -> DataFrame:
    """All observations of every panel, after a refresh with what has landed since the last one."""
    store = store_of(spark, root)
    store.refresh(root)
    return store.observations()


def published_documents(spark: SparkSession, root: str) -> DataFrame:
    """The published document of every panel, after a refresh with what has landed since the last one."""
    store = store_of(spark, root)
    store.refresh(root)
    return store.documents()
