"""Paged series API responses: decoding and page assembly.

A series is delivered as pages of ``page_size`` records at offsets 0, page_size,
2*page_size, ...  Pages may fail, be retried later or land twice.  Assembly walks
the offsets in order and stops before a missing, failed or empty page, after a
short page, or once ``max_records`` records are taken.

Scale: pages at offsets at or beyond ``max_records`` can never be used (every
earlier page would have to be full), so they are pruned in the scan.  Bodies are
parsed in the scan tasks and reduced to one page per (panel, series, offset) by
a grouped aggregate with map-side partial aggregation, so retries and landed
copies collapse before the shuffle; the assembly windows then see at most
``max_records / page_size`` rows per series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablero.functions import month_key, order_key, parse_iso_date, parse_json, parse_number
from tablero.operators.joins import materialize

PAGE_SIZE = 3000
MAX_RECORDS = 15000
PAGE_KEYS = ("panel_id", "series_id")
# What tells a landed page from others of its series, and from earlier versions of itself.
VERSION = ("offset", "fetched_at", "_h")

PAGE_BODY_SCHEMA = "struct<results:array<struct<detalle:array<struct<fecha:string,valor:string>>>>>"


def parse_page_body(body: Column) -> Column:
    """A parsed page body, NULL when it is not a JSON object."""
    return parse_json(body, PAGE_BODY_SCHEMA)


def page_is_usable(status: Column, parsed: Column) -> Column:
    """Status 200 and a body that is a JSON object holding a ``results`` list; never null."""
    return (
        F.coalesce(status == 200, F.lit(False))
        & parsed.isNotNull()
        & parsed["results"].isNotNull()
    )


def page_records(parsed: Column) -> Column:
    """The ``detalle`` list of the first ``results`` item, empty when absent."""
    first = F.get(parsed["results"], 0)
    return F.coalesce(first["detalle"], F.array().cast("array<struct<fecha:string,valor:string>>"))


def _parsed_pages(pages: DataFrame, keys: list[str], page_size: int, max_records: int) -> DataFrame:
    """Pages that could be used, each body parsed once: ``keys, offset, fetched_at, _h, _usable, records``."""
    return (
        pages.where(
            (F.col("status") == 200)
            & (F.col("offset") >= 0)
            & (F.col("offset") < max_records)
            & (F.col("offset") % page_size == 0)
        )
        .select(*keys, "offset", "fetched_at", "status", F.xxhash64("body").alias("_h"), parse_page_body(F.col("body")).alias("_p"))
        .select(
            *keys,
            "offset",
            "fetched_at",
            "_h",
            page_is_usable(F.col("status"), F.col("_p")).alias("_usable"),
            page_records(F.col("_p")).alias("records"),
        )
    )


def _used_prefix(pages: Column, page_size: int, max_records: int) -> Column:
    """How far a series' pages, an array of ``offset, n``, are used: the next offset and the records up to it."""
    start = F.struct(F.lit(0).cast("long").alias("next"), F.lit(0).cast("long").alias("records"), F.lit(True).alias("open"))

    def step(state: Column, page: Column) -> Column:
        used = state["open"] & (page["offset"] == state["next"]) & (page["n"] > 0) & (state["records"] < max_records)
        return F.when(
            used,
            F.struct(
                (state["next"] + page_size).alias("next"),
                (state["records"] + page["n"]).alias("records"),
                (page["n"] >= page_size).alias("open"),
            ),
        ).otherwise(F.struct(state["next"].alias("next"), state["records"].alias("records"), F.lit(False).alias("open")))

    return F.aggregate(F.array_sort(pages), start, step)


def _by_month(records: DataFrame, group: list[str]) -> DataFrame:
    """``group, month, value, _at``: the non-null value with the latest date, and its place in time and order."""
    fecha = parse_iso_date("_rec.fecha")
    typed = records.withColumns(
        {"month": month_key(fecha), "value": parse_number("_rec.valor"), "_at": order_key(fecha, F.col("offset") + F.col("_pos"))}
    )
    known = F.when(F.col("value").isNotNull(), F.col("_at"))
    return typed.groupBy(*group, "month").agg(F.max_by("value", known).alias("value"), F.max(known).alias("_at"))


def summarize_pages(
    pages: DataFrame,
    keys: Sequence[str] = PAGE_KEYS,
    page_size: int = PAGE_SIZE,
    max_records: int = MAX_RECORDS,
) -> DataFrame:
    """Each usable page by month: ``keys, offset, fetched_at, _h, n, month, value, _at``.

    ``n`` is the page's number of records and ``_h`` tells its versions apart.  A page depends
    on no other one, so summaries can be kept and those of later pages added to them.
    """
    keys = list(keys)
    # One more, empty record keeps a row for pages without any.
    listed = F.when(F.col("_usable"), F.array_append("records", F.lit(None)))
    size = F.size("records").cast("long").alias("n")
    parsed = _parsed_pages(pages, keys, page_size, max_records)
    exploded = parsed.select(*keys, *VERSION, size, F.posexplode(listed).alias("_pos", "_rec"))
    return _by_month(exploded, [*keys, *VERSION, "n"])


def months_of_summaries(
    summaries: DataFrame,
    pages: DataFrame,
    keys: Sequence[str] = PAGE_KEYS,
    page_size: int = PAGE_SIZE,
    max_records: int = MAX_RECORDS,
    is_stored: bool = True,
) -> DataFrame:
    """``keys, month, value`` from the summaries of all ``pages``; repeated ones change nothing.

    The latest version of each page counts.  ``pages`` are read only where the cap cuts a
    page short, which takes one with more than ``page_size`` records.  Looking for such
    pages beforehand pays only if the summaries are stored.
    """
    keys = list(keys)
    newest = F.max(F.struct("fetched_at", "_h", "n")).alias("_newest")
    landed = summaries.groupBy(*keys, "offset").agg(newest).select(*keys, F.struct("offset", "_newest.n", "_newest.fetched_at", "_newest._h").alias("_page"))
    # A series has few pages, so how far they are used is found before any month is looked at.
    used = (
        landed.groupBy(*keys)
        .agg(F.collect_list("_page").alias("_pages"))
        .select(*keys, "_pages", _used_prefix(F.col("_pages"), page_size, max_records).alias("_prefix"))
        .select(*keys, "_prefix", F.explode("_pages").alias("_page"))
        .select(*keys, "_prefix", "_page.*")
        .where(F.col("offset") < F.col("_prefix.next"))
        .withColumn(
            "_take",
            F.when(F.col("offset") == F.col("_prefix.next") - page_size, F.col("n") - (F.col("_prefix.records") - max_records)),
        )
        .withColumn("_cut", F.coalesce(F.col("_take") < F.col("n"), F.lit(False)))
    )
    cut = used.where("_cut").select(*keys, *VERSION, "_take")
    whole = used.where(~F.col("_cut")).select(*[F.col(c).alias(f"_used_{c}") for c in (*keys, *VERSION)])
    same_page = [F.col(c).eqNullSafe(F.col(f"_used_{c}")) for c in (*keys, *VERSION)]
    values = summaries.join(whole, same_page, "left_semi").select(*keys, "month", "value", "_at")
    if not is_stored or not cut.isEmpty():
        again = (
            _parsed_pages(pages, keys, page_size, max_records)
            .join(cut, [*keys, *VERSION])
            .select(*keys, *VERSION, "_take", F.posexplode("records").alias("_pos", "_rec"))
            .where(F.col("_pos") < F.col("_take"))
        )
        values = values.unionByName(_by_month(again, keys))
    return values.where(F.col("month").isNotNull()).groupBy(*keys, "month").agg(F.max_by("value", "_at").alias("value"))


def monthly_page_values(
    pages: DataFrame,
    keys: Sequence[str] = PAGE_KEYS,
    page_size: int = PAGE_SIZE,
    max_records: int = MAX_RECORDS,
) -> DataFrame:
    """``keys, month, value``: per month the non-null value with the latest date in the assembled records.

    The same as reducing :func:`assemble_pages` by month, but each page is reduced to its
    months inside the scan task, and only those few rows are stored and shuffled.
    """
    reduced = summarize_pages(pages, keys, page_size, max_records)
    months = materialize(reduced)
    return months_of_summaries(months, pages, keys, page_size, max_records, months is not reduced)


def assemble_pages(
    pages: DataFrame,
    keys: Sequence[str] = PAGE_KEYS,
    page_size: int = PAGE_SIZE,
    max_records: int = MAX_RECORDS,
) -> DataFrame:
    """Assemble landed pages into ordered records.

    ``pages`` needs ``keys``, ``offset``, ``status``, ``fetched_at`` and ``body``.
    Returns ``keys, ord, fecha_text, valor_text`` with ``ord = offset + position``.
    """
    keys = list(keys)
    seq = Window.partitionBy(*keys).orderBy("offset")
    upto = seq.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = seq.rowsBetween(Window.unboundedPreceding, -1)

    # Parse each body once, in the scan tasks, then keep one page per offset
    # with a grouped max_by: partial aggregation collapses retries and exact
    # copies inside each task, so even a group of copies holding a large share
    # of the table never reaches one reducer whole.
    parsed = _parsed_pages(pages, keys, page_size, max_records)
    latest_usable = F.when(F.col("_usable"), F.struct("fetched_at", "_h"))
    candidates = (
        parsed.groupBy(*keys, "offset")
        .agg(F.max_by("records", latest_usable).alias("records"), F.max("_usable").alias("_any"))
        .where(F.col("_any"))
        .select(*keys, "offset", "records")
        .withColumn("n", F.size("records"))
    )
    used = (
        candidates.withColumn("_seq", F.row_number().over(seq) - 1)
        .withColumn(
            "_broken",
            F.max((F.col("n") == 0) | (F.col("offset") / page_size != F.col("_seq"))).over(upto),
        )
        .withColumn("_short_before", F.coalesce(F.max(F.col("n") < page_size).over(before), F.lit(False)))
        .withColumn("_cum_before", F.coalesce(F.sum("n").over(before), F.lit(0)))
        .where(~F.col("_broken") & ~F.col("_short_before") & (F.col("_cum_before") < max_records))
        .withColumn("_take", F.least(F.col("n"), F.lit(max_records) - F.col("_cum_before")))
    )
    return (
        used.select(*keys, "offset", "_take", F.posexplode("records").alias("_pos", "_rec"))
        .where(F.col("_pos") < F.col("_take"))
        .select(
            *keys,
            (F.col("offset") + F.col("_pos")).cast("bigint").alias("ord"),
            F.col("_rec.fecha").alias("fecha_text"),
            F.col("_rec.valor").alias("valor_text"),
        )
    )


def typed_records(records: DataFrame) -> DataFrame:
    """Type assembled records: ``fecha`` a valid date or NULL, ``value`` a number or NULL."""
    return records.withColumn("fecha", parse_iso_date("fecha_text")).withColumn(
        "value", parse_number("valor_text")
    )


def page_status(
    pages: DataFrame,
    keys: Sequence[str] = PAGE_KEYS,
    page_size: int = PAGE_SIZE,
    max_records: int = MAX_RECORDS,
) -> DataFrame:
    """How far assembly gets per series and why it stops.

    Returns ``keys, pages_used, records_used, stop, failed_rows``.  ``stop`` is
    ``short``, ``cap``, or the state of the next offset: ``missing``, ``failed``
    or ``empty``.
    """
    keys = list(keys)
    failed = pages.groupBy(*keys).agg(
        F.count(F.when(F.coalesce(F.col("status"), F.lit(-1)) != 200, 1)).alias("failed_rows")
    )
    parsed = (
        pages.where((F.col("offset") >= 0) & (F.col("offset") < max_records) & (F.col("offset") % page_size == 0))
        .select(*keys, "offset", "fetched_at", "status", F.xxhash64("body").alias("_h"), parse_page_body(F.col("body")).alias("_p"))
        .select(
            *keys,
            "offset",
            "fetched_at",
            "_h",
            page_is_usable(F.col("status"), F.col("_p")).alias("_usable"),
            F.size(page_records(F.col("_p"))).alias("_size"),
        )
        .withColumn("_n", F.when(F.col("_usable"), F.col("_size")))
        .withColumn("_key", F.when(F.col("_usable"), F.struct("fetched_at", "_h")))
    )
    per_offset = parsed.groupBy(*keys, "offset").agg(
        F.max_by("_n", "_key").alias("n"),
        F.max("_usable").alias("any_usable"),
    )
    seq = Window.partitionBy(*keys).orderBy("offset")
    upto = seq.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = seq.rowsBetween(Window.unboundedPreceding, -1)
    staged = (
        per_offset.withColumn("_seq", F.row_number().over(seq) - 1)
        .withColumn("_page_no", (F.col("offset") / page_size).cast("int"))
        .withColumn("_ok", F.col("any_usable") & (F.col("n") > 0) & (F.col("_page_no") == F.col("_seq")))
        .withColumn("_bad_upto", F.max(~F.col("_ok")).over(upto))
        .withColumn("_short_before", F.coalesce(F.max(F.col("n") < page_size).over(before), F.lit(False)))
        .withColumn("_cum_before", F.coalesce(F.sum(F.when(F.col("_ok"), F.col("n"))).over(before), F.lit(0)))
        .withColumn(
            "_used",
            ~F.col("_bad_upto") & ~F.col("_short_before") & (F.col("_cum_before") < max_records),
        )
    )
    used = staged.groupBy(*keys).agg(
        F.count(F.when(F.col("_used"), 1)).cast("int").alias("pages_used"),
        F.sum(F.when(F.col("_used"), F.least(F.col("n"), F.lit(max_records) - F.col("_cum_before")))).cast("bigint").alias("records_used"),
        F.max(F.when(F.col("_used"), F.struct(F.col("offset"), F.col("n")))).alias("_last"),
        F.collect_list(
            F.when(~F.col("_used"), F.struct("offset", "any_usable", "n"))
        ).alias("_rest"),
    )
    # The first offset after the used prefix decides the reason.
    next_offset = F.coalesce(F.col("_last.offset") + page_size, F.lit(0))
    nxt = F.filter("_rest", lambda r: r["offset"] == next_offset)
    nxt_row = F.get(nxt, 0)
    stop = (
        F.when(F.col("_last").isNotNull() & (F.col("_last.n") < page_size), F.lit("short"))
        .when(F.coalesce(F.col("records_used"), F.lit(0)) >= max_records, F.lit("cap"))
        .when(nxt_row.isNull(), F.lit("missing"))
        .when(~nxt_row["any_usable"], F.lit("failed"))
        .otherwise(F.lit("empty"))
    )
    status = used.select(
        *keys,
        "pages_used",
        F.coalesce("records_used", F.lit(0)).cast("bigint").alias("records_used"),
        stop.alias("stop"),
    )
    series = pages.select(*keys).distinct()
    return (
        series.join(status, keys, "left")
        .join(failed, keys, "left")
        .select(
            *keys,
            F.coalesce("pages_used", F.lit(0)).cast("int").alias("pages_used"),
            F.coalesce("records_used", F.lit(0)).cast("bigint").alias("records_used"),
            F.coalesce("stop", F.lit("missing")).alias("stop"),
            F.coalesce("failed_rows", F.lit(0)).cast("bigint").alias("failed_rows"),
        )
    )
