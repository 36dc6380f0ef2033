"""Spreadsheet feeds: real exchange rates, currency bands and US consumer prices.

Files are chosen per panel and feed on metadata alone (no content is read for
files that lose), decoded once into cells, and reshaped with joins and grouped
aggregations.  Header rules come from the ``header_rules`` table, a fixed
dimension that is broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablero.functions import (
    excel_serial_to_date,
    month_key,
    normalize_label,
    parse_iso_date,
    parse_number,
    strip_ws,
)
from tablero.operators.resample import last_non_null, resample_last
from tablero.sources.workbooks import cell_label_text, cells_of, decode_rows, decode_workbooks
from tablero.tables import Landing

REAL_FX = "real_fx"
FX_BANDS = "fx_bands"
PRICE_LEVEL = "price_level"
# Sheet row of the header: after 1, 6 and 11 skipped rows respectively.
HEADER_ROW = {REAL_FX: 2, FX_BANDS: 7, PRICE_LEVEL: 12}
REAL_FX_COLUMNS = [
    "itcrm",
    "tcr_brasil",
    "tcr_canada",
    "tcr_chile",
    "tcr_usa",
    "tcr_mexico",
    "tcr_uruguay",
    "tcr_china",
    "tcr_india",
    "tcr_japon",
    "tcr_reino_unido",
    "tcr_suiza",
    "tcr_zona_euro",
    "tcr_vietnam",
]
BAND_COLUMNS = ["banda_inferior", "banda_superior"]
REQUIRED = {REAL_FX: ["fecha"], FX_BANDS: ["banda_inferior", "banda_superior", "fecha"]}
# Month headers of the price-level matrix, January first.
MONTH_HEADERS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
PRICE_LEVEL_REQUIRED = ["Jan", "Year"]


def header_row_of(feed: Column) -> Column:
    expr = None
    for f, r in HEADER_ROW.items():
        expr = F.when(feed == f, F.lit(r)) if expr is None else expr.when(feed == f, F.lit(r))
    return expr


def is_price_report(name: Column) -> Column:
    """Price-level candidates: names like ``SeriesReport*.xlsx`` in any case."""
    low = F.lower(name)
    return low.startswith("seriesreport") & low.endswith(".xlsx")


def choose_workbooks(files: DataFrame) -> DataFrame:
    """One file per panel and feed: lowest priority, newest, smallest name, smallest id.

    Readability plays no part.  Returns ``panel_id, feed, file_id, name, folder``.
    """
    candidates = files.where((F.col("feed") != PRICE_LEVEL) | is_price_report(F.col("name")))
    order = F.struct(
        F.col("priority"), (-F.unix_micros("modified")).alias("m"), F.col("name"), F.col("file_id")
    )
    best = candidates.groupBy("panel_id", "feed").agg(
        F.min_by(F.struct("file_id", "name", "folder"), order).alias("_b")
    )
    return best.select("panel_id", "feed", "_b.file_id", "_b.name", "_b.folder")


def chosen_files(files: DataFrame, feed: str) -> DataFrame:
    """Rows (with content) of the chosen file of ``feed`` for each panel."""
    meta = files.where(F.col("feed") == feed).drop("content")
    chosen = choose_workbooks(meta).select("file_id")
    return files.where(F.col("feed") == feed).join(chosen, "file_id", "left_semi")


def header_cells(cells: DataFrame) -> DataFrame:
    """Header-row cells: ``file_id, panel_id, feed, col, header, label``."""
    return cells.where(F.col("row") == header_row_of(F.col("feed"))).select(
        "file_id",
        "panel_id",
        "feed",
        "col",
        cell_label_text(F.col("text"), F.col("number")).alias("header"),
    ).withColumn("label", normalize_label("header"))


def header_rule_expression(rules: DataFrame, feed: Column, label: Column) -> Column:
    """The ordered header rules as one expression: the lowest matching ``rule_no`` wins.

    ``header_rules`` is a short, hand-kept table.  It is read at planning time and
    compiled into one CASE chain, so files and cells need no join for it.
    """
    rows = rules.orderBy("rule_no").collect()
    expr = None
    for r in rows:
        hit = label == F.lit(r["pattern"]) if r["match"] == "equals" else F.instr(label, F.lit(r["pattern"])) > 0
        cond = (feed == F.lit(r["feed"])) & hit
        expr = F.when(cond, F.lit(r["target"])) if expr is None else expr.when(cond, F.lit(r["target"]))
    return expr if expr is not None else F.lit(None).cast("string")


def map_headers(headers: DataFrame, rules: DataFrame) -> DataFrame:
    """Apply ordered header rules: the lowest matching ``rule_no`` names the column.

    ``kept`` is true when a target exists and no column further left in the same
    file got it.  Returns ``file_id, panel_id, feed, col, header, label, target, kept``.
    """
    mapped = headers.withColumn("target", header_rule_expression(rules, F.col("feed"), F.col("label")))
    leftmost = F.min("col").over(Window.partitionBy("file_id", "target"))
    return mapped.withColumn("kept", F.col("target").isNotNull() & (F.col("col") == leftmost))


def column_positions(cells: Column, rules: DataFrame, feed: str, columns: list[str]) -> Column:
    """Where a header row, a list of ``cells``, has each of ``columns``: the leftmost cell that the rules map to it."""
    labels = F.transform(
        cells, lambda c: F.struct(c["col"].alias("col"), normalize_label(cell_label_text(c["text"], c["number"])).alias("label"))
    )
    targets = F.transform(
        labels, lambda c: F.struct(c["col"].alias("col"), header_rule_expression(rules, F.lit(feed), c["label"]).alias("target"))
    )

    def leftmost(name: str) -> Column:
        return F.array_min(F.transform(F.filter(targets, lambda t: t["target"] == name), lambda t: t["col"]))

    return F.struct(*[leftmost(c).alias(c) for c in columns])


def cell_date(text: Column, number: Column) -> Column:
    """A date cell (serial number) or ISO date text."""
    return F.coalesce(
        F.when(number.isNotNull(), excel_serial_to_date(number)), parse_iso_date(strip_ws(text))
    )


def cell_number(text: Column, number: Column) -> Column:
    """A numeric cell or numeric text."""
    return F.coalesce(number, parse_number(strip_ws(text)))


def mapped_sheet(files: DataFrame, rules: DataFrame, feed: str, columns: list[str]) -> DataFrame:
    """``panel_id, file_id, row, fecha, columns...``: the rows below the header of each file's sheet.

    Files lacking a column that the feed requires have none.  Sheets are decoded and moved
    by row, and a file's header row tells all its rows where the columns are.
    """
    names = ["fecha", *columns]
    header = F.when(F.col("row") == HEADER_ROW[feed], column_positions(F.col("cells"), rules, feed, names))
    rows = decode_rows(files).withColumn("_at", F.max(header).over(Window.partitionBy("file_id")))
    data = rows.where(F.col("row") > HEADER_ROW[feed]).where(" and ".join(f"_at.{c} is not null" for c in REQUIRED[feed]))

    def value(name: str) -> Column:
        read = cell_date if name == "fecha" else cell_number
        own = F.filter("cells", lambda c: c["col"] == F.col(f"_at.{name}"))
        return F.array_max(F.transform(own, lambda c: read(c["text"], c["number"])))

    return data.groupBy("panel_id", "file_id", "row").agg(*[F.max(value(c)).alias(c) for c in names])


def real_fx_daily_of(files: DataFrame, rules: DataFrame) -> DataFrame:
    rows = mapped_sheet(chosen_files(files, REAL_FX), rules, REAL_FX, REAL_FX_COLUMNS)
    return (
        rows.where(F.col("fecha").isNotNull())
        .groupBy("panel_id", "fecha")
        .agg(*[last_non_null(c, "row").alias(c) for c in REAL_FX_COLUMNS])
    )


def fx_bands_daily_of(files: DataFrame, rules: DataFrame) -> DataFrame:
    rows = mapped_sheet(chosen_files(files, FX_BANDS), rules, FX_BANDS, BAND_COLUMNS)
    first = F.min_by(F.struct(*BAND_COLUMNS), F.col("row")).alias("_r")
    return (
        rows.where(F.col("fecha").isNotNull())
        .groupBy("panel_id", "fecha")
        .agg(first)
        .select("panel_id", "fecha", *[F.col(f"_r.{c}").alias(c) for c in BAND_COLUMNS])
    )


def price_matrix_rows(files: DataFrame) -> DataFrame:
    """Year-by-month matrices to ``file_id, panel_id, month, us_cpi``.

    A file counts only if its header row holds cells exactly ``Year`` and ``Jan``.
    """
    # Cells are decoded once and clustered by file; header names travel down their columns.
    cells = cells_of(decode_workbooks(files)).repartition("file_id")
    is_name = (F.col("row") == HEADER_ROW[PRICE_LEVEL]) & F.col("text").isin("Year", *MONTH_HEADERS)
    name = F.when(is_name, F.col("text"))
    named = (
        cells.withColumn("_names", F.collect_set(name).over(Window.partitionBy("file_id")))
        .withColumn("name", F.max(name).over(Window.partitionBy("file_id", "col")))
        .where(F.array_contains("_names", "Year") & F.array_contains("_names", "Jan"))
        .where((F.col("row") > HEADER_ROW[PRICE_LEVEL]) & F.col("name").isNotNull())
    )
    per_row = Window.partitionBy("file_id", "row")
    year = F.max(F.when(F.col("name") == "Year", cell_number(F.col("text"), F.col("number")))).over(per_row)
    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTH_HEADERS]), F.col("name"))
    values = (
        named.withColumn("_year", year)
        .where((F.col("name") != "Year") & F.col("number").isNotNull() & F.col("_year").isNotNull())
        .where(F.col("_year").between(1, 9999))
        .withColumn("month", month_key(F.make_date(F.floor("_year").cast("int"), month_no.cast("int"), F.lit(1))))
    )
    return values.groupBy("file_id", "panel_id", "month").agg(F.max_by("number", "row").alias("us_cpi"))


# Queries ---------------------------------------------------------------------


def workbook_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every non-empty cell of the first sheet of every readable workbook."""
    cells = cells_of(decode_workbooks(Landing(spark, root).workbooks, carry=()))
    return cells.select("file_id", "row", "col", "text", "number")


def workbook_choice(spark: SparkSession, root: str) -> DataFrame:
    """The one workbook per panel and feed that the feed jobs read."""
    return choose_workbooks(Landing(spark, root).workbooks.drop("content"))


def mapped_headers(spark: SparkSession, root: str) -> DataFrame:
    """How each header of the real-FX and band workbooks maps through the rules."""
    t = Landing(spark, root)
    files = t.workbooks.where(F.col("feed").isin(REAL_FX, FX_BANDS))
    cells = cells_of(decode_workbooks(files))
    return map_headers(header_cells(cells), t.header_rules).select(
        "file_id", "col", "header", "label", "target", "kept"
    )


def rejected_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Readable workbooks lacking a header their feed requires."""
    t = Landing(spark, root)
    decoded = decode_workbooks(t.workbooks.where(F.col("feed").isin(REAL_FX, FX_BANDS, PRICE_LEVEL)))
    label = normalize_label(cell_label_text(F.col("text"), F.col("number")))
    target = header_rule_expression(t.header_rules, F.col("feed"), label)
    found = F.when(F.col("feed") == PRICE_LEVEL, F.col("text")).otherwise(target)
    is_header = F.col("row") == header_row_of(F.col("feed"))
    # One pass over the decoded cells: a file's status row and its header row tell all.
    checked = (
        decoded.where((F.col("row") == 0) | is_header)
        .groupBy("file_id", "panel_id", "feed")
        .agg(
            F.max((F.col("row") == 0) & (F.col("number") == 1)).alias("readable"),
            F.collect_set(F.when(is_header, found)).alias("_found"),
        )
    )
    required = (
        F.when(F.col("feed") == REAL_FX, F.array(*[F.lit(c) for c in REQUIRED[REAL_FX]]))
        .when(F.col("feed") == FX_BANDS, F.array(*[F.lit(c) for c in REQUIRED[FX_BANDS]]))
        .otherwise(F.array(*[F.lit(c) for c in PRICE_LEVEL_REQUIRED]))
    )
    missing = F.array_sort(F.array_except(required, "_found"))
    return (
        checked.where("readable").select("file_id", "panel_id", "feed", missing.alias("missing")).where(F.size("missing") > 0)
    )


def cpi_matrix_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every price-level workbook's matrix as one row per year and month with a value."""
    files = Landing(spark, root).workbooks.where(F.col("feed") == PRICE_LEVEL)
    return price_matrix_rows(files)


def real_fx_daily(spark: SparkSession, root: str) -> DataFrame:
    """Each panel's real exchange rate workbook as one row per date."""
    t = Landing(spark, root)
    return real_fx_daily_of(t.workbooks, t.header_rules)


def real_fx_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Last available real exchange rate indices of each month."""
    daily = real_fx_daily(spark, root)
    return resample_last(daily, ["panel_id"], month_key("fecha"), REAL_FX_COLUMNS, "fecha", period_name="month")


def fx_bands_daily(spark: SparkSession, root: str) -> DataFrame:
    """Each panel's currency-band workbook as the lower and upper band per date."""
    t = Landing(spark, root)
    return fx_bands_daily_of(t.workbooks, t.header_rules)


def fx_bands_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Last available lower and upper band of each month."""
    daily = fx_bands_daily(spark, root)
    return resample_last(daily, ["panel_id"], month_key("fecha"), BAND_COLUMNS, "fecha", period_name="month")


# Equivalent SQL (DuckDB, landing tables as views) stating what the query of the same name returns.

WORKBOOK_CHOICE = """
SELECT panel_id, feed, file_id, name, folder FROM (
  SELECT panel_id, feed, file_id, name, folder,
         ROW_NUMBER() OVER (PARTITION BY panel_id, feed ORDER BY priority, modified DESC, name, file_id) AS rn
  FROM workbooks
  WHERE feed <> 'price_level'
     OR (lower(name) LIKE 'seriesreport%' AND lower(name) LIKE '%.xlsx')
) WHERE rn = 1
"""
