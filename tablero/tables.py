"""Access to the landing tables of one deployment root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDING_TABLES = (
    "series_catalog",
    "header_rules",
    "series_pages",
    "feed_payloads",
    "workbooks",
    "snapshots",
)


class Landing:
    """Reads the landing tables stored as ``<root>/<name>.parquet``.

    With ``panels`` (``panel_id``), only rows of those panels.  ``tables`` has DataFrames to
    take in place of stored tables, by name.  Every job takes a ``Landing`` in place of a
    folder, and then works on what it reads.
    """

    def __init__(
        self, spark: SparkSession, root: str | Landing, panels: DataFrame | None = None, tables: dict[str, DataFrame] | None = None
    ):
        self.spark = spark
        self.tables = root.tables if isinstance(root, Landing) else tables or {}
        self.root = root.root if isinstance(root, Landing) else root.rstrip("/")
        self.panels = root.panels if isinstance(root, Landing) else panels

    def table(self, name: str) -> DataFrame:
        rows = self.tables[name] if name in self.tables else self.spark.read.parquet(f"{self.root}/{name}.parquet")
        if self.panels is None or "panel_id" not in rows.columns:
            return rows
        return rows.join(self.panels, "panel_id", "left_semi")

    @property
    def series_catalog(self) -> DataFrame:
        return self.table("series_catalog")

    @property
    def header_rules(self) -> DataFrame:
        return self.table("header_rules")

    @property
    def series_pages(self) -> DataFrame:
        return self.table("series_pages")

    @property
    def feed_payloads(self) -> DataFrame:
        return self.table("feed_payloads")

    @property
    def workbooks(self) -> DataFrame:
        return self.table("workbooks")

    @property
    def snapshots(self) -> DataFrame:
        return self.table("snapshots")
