"""Quote, country-risk and policy-rate feeds from landed deliveries.

Deliveries of all sources are reduced to dated values in one pass.  Failover is then
decided per panel and feed among those few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablero.functions import month_key, parse_dmy_date, parse_iso_date, parse_locale_number, parse_number
from tablero.operators.resample import last_non_null, resample_last
from tablero.sources.payloads import (
    FEED_COLUMNS,
    POLICY_FEED,
    QUOTE_FEEDS,
    RISK_FEED,
    choose_source,
    decode_any,
    decode_envelope,
    decode_header_rows,
    decode_records,
)
from tablero.tables import Landing

CARRY = ("payload_id", "panel_id", "feed", "source", "fetched_at")


def quote_records_of(payloads: DataFrame) -> DataFrame:
    """Primary quote and risk deliveries decoded into dated rows (the row stays if the date is bad)."""
    primary = payloads.where(
        (F.col("source") == "primary") & F.col("feed").isin(*QUOTE_FEEDS, RISK_FEED)
    )
    return decode_records(primary, ["payload_id", "panel_id", "feed"]).select(
        "payload_id",
        "panel_id",
        "feed",
        "ord",
        parse_iso_date("fecha_text").alias("fecha"),
        parse_number("value_text").alias("value"),
    )


def header_rows_of(payloads: DataFrame) -> DataFrame:
    """Fallback deliveries decoded into raw date and value text per data row."""
    fallback = payloads.where(F.col("source") == "fallback")
    return decode_header_rows(fallback, ["payload_id", "panel_id", "feed"])


def source_choice(payloads: DataFrame) -> DataFrame:
    """``panel_id, feed, used, priority, deliveries`` for every delivered feed."""
    return choose_source(payloads, ["panel_id", "feed"])


def dated_values(payloads: DataFrame, feeds: tuple[str, ...]) -> DataFrame:
    """``panel_id, feed, priority, fecha, value``: the value of each date by every source.

    Each body is parsed once, and its records are reduced to one value a date in the scan
    tasks.  A record without a usable date, or a fallback row whose value does not parse,
    counts for a null date: it only shows that the source delivered.
    """
    recs = decode_any(payloads.where(F.col("feed").isin(*feeds)), [*CARRY, "priority"], healthy_only=True)
    is_fallback = F.col("source") == "fallback"
    value = F.when(is_fallback, parse_locale_number("value_text")).otherwise(parse_number("value_text"))
    fecha = F.when(is_fallback, parse_dmy_date("fecha_text")).otherwise(parse_iso_date("fecha_text"))
    typed = recs.select(*CARRY, "priority", "ord", value.alias("value"), fecha.alias("fecha"))
    usable = ~is_fallback | F.col("value").isNotNull()
    order = delivery_order(F.col("fetched_at"), F.col("payload_id"), F.col("value"), F.col("ord"))
    return typed.groupBy("panel_id", "feed", "priority", F.when(usable, F.col("fecha")).alias("fecha")).agg(
        F.max_by("value", order).alias("value")
    )


def delivery_order(fetched_at: Column, payload_id: Column, value: Column, ord_: Column) -> Column:
    """Latest delivery first, then within it the last non-null record in list order."""
    return F.struct(fetched_at, payload_id, value.isNotNull(), ord_)


def daily_feed_values(payloads: DataFrame, feeds: tuple[str, ...], presence: bool = False) -> DataFrame:
    """``panel_id, fecha`` and one column per feed (see ``FEED_COLUMNS``).

    For each panel and feed, only the most preferred source with a healthy delivery counts.
    It is chosen among the dated values, of which a source has one a day.

    With ``presence=True`` a boolean ``_has_<column>`` per feed tells whether the
    feed has a record on that date, so several feeds can share one pass and
    still be split into their own rows.
    """
    preferred = F.min("priority").over(Window.partitionBy("panel_id", "feed"))
    values = dated_values(payloads, feeds).withColumn("_preferred", preferred)
    chosen = values.where((F.col("priority") == F.col("_preferred")) & F.col("fecha").isNotNull())
    aggs = []
    for feed in feeds:
        mine = F.col("feed") == feed
        aggs.append(F.max(F.when(mine, F.col("value"))).alias(FEED_COLUMNS[feed]))
        if presence:
            aggs.append(F.max(mine).alias("_has_" + FEED_COLUMNS[feed]))
    return chosen.groupBy("panel_id", "fecha").agg(*aggs)


def policy_rate_daily(payloads: DataFrame) -> DataFrame:
    """``panel_id, fecha, rate``: per date the latest delivery's last non-null rate."""
    deliveries = payloads.where(F.col("feed") == POLICY_FEED)
    recs = decode_envelope(deliveries, list(CARRY), healthy_only=True).select(
        *CARRY, "ord", parse_iso_date("fecha_text").alias("fecha"), parse_number("value_text").alias("rate")
    ).where(F.col("fecha").isNotNull())
    order = delivery_order(F.col("fetched_at"), F.col("payload_id"), F.col("rate"), F.col("ord"))
    return recs.groupBy("panel_id", "fecha").agg(F.max_by("rate", order).alias("rate"))


def to_monthly(daily: DataFrame, cols: list[str]) -> DataFrame:
    """Last non-null daily value of each column per month (``yyyy-MM``)."""
    return resample_last(daily, ["panel_id"], month_key("fecha"), cols, "fecha", period_name="month")


# Queries ---------------------------------------------------------------------


def quote_records(spark: SparkSession, root: str) -> DataFrame:
    """Primary quote and country-risk deliveries as one dated row per record."""
    return quote_records_of(Landing(spark, root).feed_payloads)


def header_row_records(spark: SparkSession, root: str) -> DataFrame:
    """Fallback deliveries as raw date and value text per data row."""
    return header_rows_of(Landing(spark, root).feed_payloads)


def policy_rate_records(spark: SparkSession, root: str) -> DataFrame:
    """Policy-rate deliveries as one dated rate per ``refRates`` record."""
    payloads = Landing(spark, root).feed_payloads.where(F.col("feed") == POLICY_FEED)
    return decode_envelope(payloads, ["payload_id", "panel_id"]).select(
        "payload_id",
        "panel_id",
        "ord",
        parse_iso_date("fecha_text").alias("fecha"),
        parse_number("value_text").alias("rate"),
    )


def feed_source_choice(spark: SparkSession, root: str) -> DataFrame:
    """Per panel and delivered feed: primary, fallback or nothing."""
    return source_choice(Landing(spark, root).feed_payloads).select("panel_id", "feed", "used", "deliveries")


def failover_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per feed, how many panels each source (or nothing) serves."""
    return (
        feed_source_choice(spark, root)
        .groupBy("feed", "used")
        .agg(F.count(F.lit(1)).alias("panels"))
    )


def market_fx_daily(spark: SparkSession, root: str) -> DataFrame:
    """MEP, blue and CCL selling quotes with failover, one row per panel and day."""
    return daily_feed_values(Landing(spark, root).feed_payloads, QUOTE_FEEDS)


def country_risk_daily(spark: SparkSession, root: str) -> DataFrame:
    """Country risk with failover, one value per panel and day."""
    return daily_feed_values(Landing(spark, root).feed_payloads, (RISK_FEED,))


def policy_rate_monthly(spark: SparkSession, root: str) -> DataFrame:
    """The last effective federal funds rate of each month per panel."""
    daily = policy_rate_daily(Landing(spark, root).feed_payloads)
    return daily.groupBy("panel_id", month_key("fecha").alias("month")).agg(
        last_non_null("rate", "fecha").alias("tasa_fed")
    )


def fx_quotes_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Last available MEP, blue and CCL quote of each month."""
    return to_monthly(market_fx_daily(spark, root), ["dolar_mep", "dolar_blue", "dolar_ccl"])


def country_risk_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Last available country-risk value of each month."""
    return to_monthly(country_risk_daily(spark, root), ["riesgo_pais"])


def conflicting_quote_dates(spark: SparkSession, root: str) -> DataFrame:
    """Dates one primary delivery reports more than once with different values."""
    recs = quote_records(spark, root).where(F.col("fecha").isNotNull())
    groups = recs.groupBy("payload_id", "panel_id", "feed", "fecha").agg(
        F.count(F.lit(1)).cast("int").alias("records"),
        F.countDistinct("value").cast("int").alias("values"),
        last_non_null("value", "ord").alias("kept"),
    )
    return groups.where((F.col("records") >= 2) & (F.col("values") >= 2))


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries that landed more than once with identical content under different ids."""
    p = Landing(spark, root).feed_payloads
    groups = p.groupBy(
        "panel_id",
        "feed",
        "source",
        "status",
        "fetched_at",
        F.col("body").isNull().alias("_null"),
        F.sha2(F.coalesce("body", F.lit("")), 256).alias("_sha"),
        F.xxhash64("body").alias("_h"),
    ).agg(F.count(F.lit(1)).cast("int").alias("copies"), F.min("payload_id").alias("first_id"))
    return groups.where(F.col("copies") >= 2).select(
        "panel_id", "feed", "source", "fetched_at", "copies", "first_id"
    )


def fallback_value_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct fallback value text parsed with the locale rule."""
    rows = header_row_records(spark, root).where(F.col("value_text").isNotNull())
    return rows.groupBy(F.col("value_text").alias("text")).agg(F.count(F.lit(1)).alias("uses")).select(
        "text", parse_locale_number("text").alias("value"), "uses"
    )



def source_agreement_of(payloads: DataFrame) -> DataFrame:
    """How daily values of the fallback source compare with the primary's, per panel and feed.

    Each source is read as if the other had never delivered.  Returns ``panel_id, feed,
    shared_dates, primary_only, fallback_only, differing, min_ratio, max_ratio`` for panels
    and feeds with a healthy delivery of both.
    """
    feeds = (*QUOTE_FEEDS, RISK_FEED)
    names = {FEED_COLUMNS[feed]: feed for feed in feeds}

    def values(source: str) -> DataFrame:
        daily = daily_feed_values(payloads.where(F.col("source") == source), feeds)
        long = daily.select("panel_id", "fecha", *[F.col(c).alias(f) for c, f in names.items()])
        return long.unpivot(["panel_id", "fecha"], list(names.values()), "feed", source).where(F.col(source).isNotNull())

    def healthy(source: str) -> DataFrame:
        mine = payloads.where((F.col("source") == source) & F.col("feed").isin(*feeds))
        return source_choice(mine).where(F.col("used") != "none").select("panel_id", "feed")

    p, f = F.col("primary"), F.col("fallback")
    both = p.isNotNull() & f.isNotNull()
    ratio_ = F.when(both & (p != 0), f / F.nullif(p, F.lit(0.0)))
    compared = (
        values("primary")
        .join(values("fallback"), ["panel_id", "feed", "fecha"], "full")
        .groupBy("panel_id", "feed")
        .agg(
            F.count_if(both).alias("shared_dates"),
            F.count_if(f.isNull()).alias("primary_only"),
            F.count_if(p.isNull()).alias("fallback_only"),
            F.count_if(both & (F.abs(f - p) > 1e-9 * F.abs(p))).alias("differing"),
            F.min(ratio_).alias("min_ratio"),
            F.max(ratio_).alias("max_ratio"),
        )
    )
    joined = healthy("primary").join(healthy("fallback"), ["panel_id", "feed"]).join(compared, ["panel_id", "feed"], "left")
    return joined.fillna(0, ["shared_dates", "primary_only", "fallback_only", "differing"])


def source_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Whether the fallback source can stand in for the primary without breaking a series."""
    return source_agreement_of(Landing(spark, root).feed_payloads)

# Equivalent SQL (DuckDB, landing tables as views) stating what the query of the same name returns.

DUPLICATE_DELIVERIES = """
SELECT panel_id, feed, source, fetched_at, CAST(COUNT(*) AS INTEGER) AS copies, MIN(payload_id) AS first_id
FROM feed_payloads
GROUP BY panel_id, feed, source, status, fetched_at, body
HAVING COUNT(*) >= 2
"""
