"""Feed deliveries: JSON records, header-first rows and enveloped records.

Three body shapes land in ``feed_payloads``:

* primary quotes and country risk: a JSON array of objects;
* fallback quotes and risk: a JSON array of arrays whose first row names the columns;
* the policy rate: an object holding the ``refRates`` list.

Each decoder is a projection plus one ``posexplode``; health checks are column
expressions so the failover choice can run on a light projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablero.functions import parse_json

QUOTE_FEEDS = ("quote_mep", "quote_blue", "quote_ccl")
RISK_FEED = "country_risk"
POLICY_FEED = "policy_rate"
# Output column of each quote and risk feed.
FEED_COLUMNS = {
    "quote_mep": "dolar_mep",
    "quote_blue": "dolar_blue",
    "quote_ccl": "dolar_ccl",
    "country_risk": "riesgo_pais",
}

RECORDS_SCHEMA = "array<struct<fecha:string,venta:string,valor:string>>"
ROWS_SCHEMA = "array<array<string>>"
ENVELOPE_SCHEMA = "struct<refRates:array<struct<effectiveDate:string,percentRate:string>>>"


def _starts_array(body: Column) -> Column:
    return body.rlike(r"^\s*\[")


def _starts_object(body: Column) -> Column:
    return body.rlike(r"^\s*\{")


def value_field(feed: Column) -> Column:
    """Name of the value field: ``venta`` for quotes, ``valor`` for risk."""
    return F.when(feed == RISK_FEED, F.lit("valor")).otherwise(F.lit("venta"))


def header_value_name(feed: Column) -> Column:
    """Header of the value column in header-first rows: ``Venta`` or ``Valor``."""
    return F.when(feed == RISK_FEED, F.lit("Valor")).otherwise(F.lit("Venta"))


def parse_records(body: Column) -> Column:
    """A JSON array of objects, NULL if the body is anything else."""
    return F.when(_starts_array(body), parse_json(body, RECORDS_SCHEMA))


def parse_rows(body: Column) -> Column:
    """A JSON array of arrays of text, NULL if the body is anything else."""
    return F.when(_starts_array(body), parse_json(body, ROWS_SCHEMA))


def parse_envelope(body: Column) -> Column:
    """The ``refRates`` list of an object body; NULL unless the body is an object."""
    return F.when(_starts_object(body), parse_json(body, ENVELOPE_SCHEMA)["refRates"])


def with_parsed(deliveries: DataFrame) -> DataFrame:
    """Parse each body once, with the shape its source and feed promise.

    Adds ``_rec`` (array of objects), ``_rows`` (header-first rows) and ``_env``
    (the ``refRates`` list); only the one matching the delivery is filled.
    Downstream expressions read these columns, so no filter re-inlines a parse.
    """
    body, feed, source = F.col("body"), F.col("feed"), F.col("source")
    is_policy = feed == POLICY_FEED
    return deliveries.withColumns(
        {
            "_rec": F.when(~is_policy & (source != "fallback"), parse_records(body)),
            "_rows": F.when(~is_policy & (source == "fallback"), parse_rows(body)),
            "_env": F.when(is_policy, parse_envelope(body)),
        }
    )


def health_of_parsed() -> Column:
    """Whether a delivery (with :func:`with_parsed` columns) can be used."""
    ok = F.coalesce(F.col("status") == 200, F.lit(False))
    header = F.get(F.col("_rows"), 0)
    fallback_ok = (
        F.coalesce(F.array_contains(header, F.lit("Fecha")), F.lit(False))
        & F.coalesce(F.array_contains(header, header_value_name(F.col("feed"))), F.lit(False))
        & (F.coalesce(F.size("_rows"), F.lit(0)) >= 2)
    )
    shape_ok = (
        F.when(F.col("feed") == POLICY_FEED, F.coalesce(F.size("_env"), F.lit(0)) > 0)
        .when(F.col("source") == "fallback", fallback_ok)
        .otherwise(F.coalesce(F.size("_rec"), F.lit(0)) > 0)
    )
    return ok & F.coalesce(shape_ok, F.lit(False))


def delivery_health(deliveries: DataFrame) -> DataFrame:
    """``deliveries`` with parsed bodies and a ``_healthy`` flag."""
    parsed = with_parsed(deliveries)
    return parsed.select(*parsed.columns, health_of_parsed().alias("_healthy"))


def decode_records(deliveries: DataFrame, carry: Sequence[str], healthy_only: bool = False) -> DataFrame:
    """One row per element of a JSON array of objects (status-200 deliveries only).

    Returns ``carry, ord, fecha_text, value_text``; the value is ``venta`` for
    quotes and ``valor`` for country risk.  Bodies that do not parse yield nothing.
    """
    parsed = delivery_health(deliveries.where(F.col("status") == 200))
    records = F.when(F.col("_healthy"), F.col("_rec")) if healthy_only else F.col("_rec")
    return parsed.select(*carry, F.posexplode(records).alias("ord", "_r")).select(
        *carry,
        F.col("ord").cast("int").alias("ord"),
        F.col("_r.fecha").alias("fecha_text"),
        F.when(F.col("feed") == RISK_FEED, F.col("_r.valor")).otherwise(F.col("_r.venta")).alias("value_text"),
    )


def decode_header_rows(deliveries: DataFrame, carry: Sequence[str], healthy_only: bool = False) -> DataFrame:
    """Data rows of header-first JSON arrays, keyed by the header names.

    Returns ``carry, ord, fecha_text, value_text`` with ``ord`` counting data rows
    from 1.  A header alone, or one lacking ``Fecha`` or the value name, yields nothing.
    """
    parsed = delivery_health(deliveries.where(F.col("status") == 200))
    rows = F.when(F.col("_healthy"), F.col("_rows")) if healthy_only else F.col("_rows")
    header = F.get(F.col("_rows"), 0)
    located = parsed.select(
        *carry,
        rows.alias("_use"),
        F.array_position(header, F.lit("Fecha")).alias("_ifecha"),
        F.array_position(header, header_value_name(F.col("feed"))).alias("_ivalue"),
    )
    usable = F.when((F.col("_ifecha") > 0) & (F.col("_ivalue") > 0), F.col("_use"))
    return (
        located.select(*carry, "_ifecha", "_ivalue", F.posexplode(usable).alias("ord", "_row"))
        .where(F.col("ord") >= 1)
        .select(
            *carry,
            F.col("ord").cast("int").alias("ord"),
            F.get(F.col("_row"), F.col("_ifecha") - 1).alias("fecha_text"),
            F.get(F.col("_row"), F.col("_ivalue") - 1).alias("value_text"),
        )
    )


def decode_envelope(deliveries: DataFrame, carry: Sequence[str], healthy_only: bool = False) -> DataFrame:
    """Records under the ``refRates`` envelope of status-200 object bodies.

    Returns ``carry, ord, fecha_text, value_text`` (``effectiveDate``, ``percentRate``).
    """
    parsed = delivery_health(deliveries.where(F.col("status") == 200))
    env = F.when(F.col("_healthy"), F.col("_env")) if healthy_only else F.col("_env")
    return parsed.select(*carry, F.posexplode(env).alias("ord", "_r")).select(
        *carry,
        F.col("ord").cast("int").alias("ord"),
        F.col("_r.effectiveDate").alias("fecha_text"),
        F.col("_r.percentRate").alias("value_text"),
    )


def decode_any(deliveries: DataFrame, carry: Sequence[str], healthy_only: bool = False) -> DataFrame:
    """Records of primary and fallback quote or risk deliveries in one pass.

    Each body is parsed once with its own shape and turned into one list of
    ``(ord, fecha_text, value_text)``; a single explode follows.  Primary
    positions count from 0, fallback data rows from 1.
    """
    parsed = delivery_health(deliveries.where(F.col("status") == 200))
    header = F.get(F.col("_rows"), 0)
    ifecha = F.array_position(header, F.lit("Fecha"))
    ivalue = F.array_position(header, header_value_name(F.col("feed")))
    is_risk = F.col("feed") == RISK_FEED
    primary = F.transform(
        F.col("_rec"),
        lambda r, i: F.struct(
            i.alias("ord"),
            r["fecha"].alias("fecha_text"),
            F.when(is_risk, r["valor"]).otherwise(r["venta"]).alias("value_text"),
        ),
    )
    fallback = F.when(
        (ifecha > 0) & (ivalue > 0),
        F.filter(
            F.transform(
                F.col("_rows"),
                lambda row, i: F.struct(
                    i.alias("ord"),
                    F.get(row, ifecha - 1).alias("fecha_text"),
                    F.get(row, ivalue - 1).alias("value_text"),
                ),
            ),
            lambda x: x["ord"] >= 1,
        ),
    )
    records = F.coalesce(primary, fallback)
    if healthy_only:
        records = F.when(F.col("_healthy"), records)
    return parsed.select(*carry, F.explode(records).alias("_r")).select(
        *carry, F.col("_r.ord").cast("int").alias("ord"), "_r.fecha_text", "_r.value_text"
    )


def choose_source(deliveries: DataFrame, keys: Sequence[str] = ("panel_id", "feed")) -> DataFrame:
    """Failover decision per key: the most preferred source with a healthy delivery.

    Returns ``keys, used, priority, deliveries`` where ``used`` is the source name
    (``none`` when nothing is healthy) and ``deliveries`` counts healthy deliveries
    of that source.  Runs on a light projection with partial aggregation, so a hot
    panel does not concentrate in one task.
    """
    keys = list(keys)
    healthy = delivery_health(deliveries).select(*keys, "source", "priority", F.col("_healthy").alias("_ok"))
    per_source = healthy.groupBy(*keys, "priority", "source").agg(
        F.count(F.when(F.col("_ok"), 1)).alias("_healthy")
    )
    best = per_source.groupBy(*keys).agg(
        F.min_by(
            F.struct("source", "priority", "_healthy"),
            F.when(F.col("_healthy") > 0, F.col("priority")),
        ).alias("_b")
    )
    return best.select(
        *keys,
        F.coalesce(F.col("_b.source"), F.lit("none")).alias("used"),
        F.col("_b.priority").alias("priority"),
        F.coalesce(F.col("_b._healthy"), F.lit(0)).cast("int").alias("deliveries"),
    )
