"""The monthly panel: every feed aligned by month, patched from state, filled and derived.

Flow (all per panel, in long form ``panel_id, month, measure, value``):

1. each feed is resampled to months at its own source (partial aggregation
   absorbs raw volume and hot keys);
2. the feeds are unioned and completed to the panel's month-by-measure grid;
3. the stored state fills cells the new data leaves empty;
4. measures are forward filled and the derived series are computed.

After step 1 a panel holds at most one row per month and measure, so every
window below is bounded by the calendar, not by raw volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablero.functions import ratio, spread_pct
from tablero.operators.align import complete_grid
from tablero.operators.deflate import deflate_by_level, deflate_by_rate
from tablero.operators.joins import materialize
from tablero.operators.windows import chain_index, forward_fill, pct_change, retain_latest, shift_periods
from tablero.plans.feeds import daily_feed_values, policy_rate_monthly, to_monthly
from tablero.sources.payloads import QUOTE_FEEDS, RISK_FEED
from tablero.plans.prices import revised_prices
from tablero.plans.series import catalog_for_grain, catalog_names, monthly_series
from tablero.plans.workbooks import BAND_COLUMNS, REAL_FX_COLUMNS, fx_bands_monthly, real_fx_monthly
from tablero.sources.snapshots import state_rows
from tablero.tables import Landing

KEYS = ["panel_id"]
QUOTE_COLUMNS = ["dolar_mep", "dolar_blue", "dolar_ccl"]
# Measures that state never supplies: derived series and the shifted expectation.
DERIVED_SUFFIXES = ("_corriente", "_index", "_var")
DERIVED_PREFIXES = ("brecha_",)
SHIFTED_MEASURE = "rem_interanual"
OUTCOME_MEASURE = "ipc_interanual"
INFLATION_MEASURE = "ipc_mensual"
US_PRICE_MEASURE = "us_cpi"
WHOLESALE_FX = "tc_mayorista"
RETAIL_FX = "tc_minorista"
MONTHLY_RETENTION = 600
EXPECTATION_LEAD = 12


def _long(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.unpivot(["panel_id", "month"], cols, "measure", "value")


def monthly_sources(spark: SparkSession, root: str, state: DataFrame | None = None) -> DataFrame:
    """All monthly feeds as long rows ``panel_id, month, measure, value``.

    A wide feed row contributes every one of its columns, NULLs included.
    """
    t = Landing(spark, root)
    state = state_rows(t.snapshots) if state is None else state
    summaries = t.table("page_months") if "page_months" in t.tables else None
    catalog = monthly_series(t.series_pages, t.series_catalog, summaries).select(
        "panel_id", "month", F.col("series").alias("measure"), "value"
    )
    # Quotes and risk share one pass over the deliveries; each keeps its own rows.
    delivered = daily_feed_values(t.feed_payloads, QUOTE_FEEDS + (RISK_FEED,), presence=True)
    has_quote = F.col("_has_dolar_mep") | F.col("_has_dolar_blue") | F.col("_has_dolar_ccl")
    quotes = to_monthly(delivered.where(has_quote), QUOTE_COLUMNS)
    risk = to_monthly(delivered.where(F.col("_has_riesgo_pais")), ["riesgo_pais"])
    parts = [
        catalog,
        _long(quotes, QUOTE_COLUMNS),
        _long(risk, ["riesgo_pais"]),
        _long(fx_bands_monthly(spark, root), BAND_COLUMNS),
        _long(real_fx_monthly(spark, root), REAL_FX_COLUMNS),
        _long(policy_rate_monthly(spark, root), ["tasa_fed"]),
        _long(revised_prices(t.workbooks, state), [US_PRICE_MEASURE]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def is_derived(measure: Column) -> Column:
    cond = measure == SHIFTED_MEASURE
    for s in DERIVED_SUFFIXES:
        cond = cond | measure.endswith(s)
    for p in DERIVED_PREFIXES:
        cond = cond | measure.startswith(p)
    return cond


def stored_nominal(state: DataFrame) -> DataFrame:
    """Month rows of the state as nominal observations ``panel_id, month, measure, value``.

    A measure stored with a ``_corriente`` copy is read from the copy (the base
    column holds deflated values); derived columns are not taken.
    """
    is_copy = F.col("measure").endswith("_corriente")
    name = F.when(is_copy, F.regexp_replace("measure", "_corriente$", "")).otherwise(F.col("measure"))
    month = state.where(F.col("grain") == "month")
    both = month.select("panel_id", F.col("period").alias("month"), name.alias("measure"), "value", is_copy.alias("_corr")).where(
        ~is_derived(F.col("measure"))
    )
    # Prefer the nominal copy when the state holds that column at all.
    has_corr = F.max("_corr").over(Window.partitionBy("panel_id", "measure"))
    return (
        both.withColumn("_has_corr", has_corr)
        .where(F.col("_corr") == F.col("_has_corr"))
        .select("panel_id", "month", "measure", "value")
    )


def grid_of(sources: DataFrame) -> DataFrame:
    return complete_grid(sources, KEYS, "month", "measure", ["value"])


def merge_with_state(sources: DataFrame, stored: DataFrame) -> DataFrame:
    """``panel_id, month, measure, value, origin`` over the union grid of both sides."""
    both = sources.select(
        "panel_id", "month", "measure", F.col("value").alias("new"), F.lit(None).cast("double").alias("old")
    ).unionByName(
        stored.select(
            "panel_id", "month", "measure", F.lit(None).cast("double").alias("new"), F.col("value").alias("old")
        )
    )
    cells = both.groupBy("panel_id", "month", "measure").agg(F.max("new").alias("new"), F.max("old").alias("old"))
    grid = complete_grid(cells, KEYS, "month", "measure", ["new", "old"])
    return grid.select(
        "panel_id",
        "month",
        "measure",
        F.coalesce("new", "old").alias("value"),
        F.when(F.col("new").isNotNull(), F.lit("new")).when(F.col("old").isNotNull(), F.lit("state")).alias("origin"),
    )


def merged_monthly(spark: SparkSession, root: str) -> DataFrame:
    state = state_rows(Landing(spark, root).snapshots)
    return merge_with_state(monthly_sources(spark, root, state), stored_nominal(state))


def filled_of(merged: DataFrame) -> DataFrame:
    filled = forward_fill(
        merged.withColumn("_in", F.col("value")), ["panel_id", "measure"], "month", ["value"]
    )
    return filled.select(
        "panel_id", "month", "measure", "value", (F.col("_in").isNull() & F.col("value").isNotNull()).alias("filled")
    )


def filled_monthly(spark: SparkSession, root: str) -> DataFrame:
    return filled_of(merged_monthly(spark, root))


def measure_rows(filled: DataFrame, measure: str) -> DataFrame:
    return filled.where(F.col("measure") == measure).select("panel_id", "month", "value")


def ipc_index_of(filled: DataFrame) -> DataFrame:
    """``panel_id, month, ipc_index`` for panels holding the monthly inflation rate."""
    rates = measure_rows(filled, INFLATION_MEASURE)
    chained = chain_index(rates, KEYS, "month", "value", "_i")
    last_i = F.last("_i").over(
        Window.partitionBy(*KEYS).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return chained.select("panel_id", "month", ratio(F.col("_i"), last_i).alias("ipc_index"))


def us_cpi_index_of(filled: DataFrame) -> DataFrame:
    """``panel_id, month, us_cpi_index`` for panels with any US price level."""
    levels = measure_rows(filled, US_PRICE_MEASURE)
    w_all = Window.partitionBy(*KEYS).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    base = F.last("value", ignorenulls=True).over(w_all)
    return (
        levels.withColumn("_base", base)
        .where(F.col("_base").isNotNull())
        .select("panel_id", "month", ratio(F.col("value"), F.col("_base")).alias("us_cpi_index"))
    )


def real_values(filled: DataFrame, measures: list[str], index: DataFrame, index_col: str) -> DataFrame:
    """``panel_id, month, measure, nominal, real``; a panel without index rows keeps real = nominal."""
    rows = filled.where(F.col("measure").isin(*measures)).select(
        "panel_id", "month", "measure", F.col("value").alias("nominal")
    )
    panels = index.select("panel_id").distinct().withColumn("_has", F.lit(True))
    joined = rows.join(index, ["panel_id", "month"], "left").join(panels, "panel_id", "left")
    real = F.when(F.col("_has").isNull(), F.col("nominal")).otherwise(ratio(F.col("nominal"), F.col(index_col)))
    return joined.select("panel_id", "month", "measure", "nominal", real.alias("real"))


def deflator_measures(catalog: DataFrame, deflator: str) -> list[str]:
    names = catalog_names(catalog.join(catalog_for_grain(catalog, "month").where(F.col("deflator") == deflator).select("series_id"), "series_id", "left_semi"), "month")
    return names


def usd_measures(catalog: DataFrame) -> list[str]:
    return deflator_measures(catalog, "USD")


def ars_measures(catalog: DataFrame) -> list[str]:
    return deflator_measures(catalog, "ARS") + QUOTE_COLUMNS + BAND_COLUMNS


def wholesale_change_of(filled: DataFrame) -> DataFrame:
    rows = measure_rows(filled, WHOLESALE_FX)
    return pct_change(rows, KEYS, "month", "value", "tc_mayorista_var").select(
        "panel_id", "month", "tc_mayorista_var"
    )


def spreads_of(filled: DataFrame) -> DataFrame:
    wanted = filled.where(F.col("measure").isin(RETAIL_FX, *QUOTE_COLUMNS))
    wide = wanted.groupBy("panel_id", "month").agg(
        F.max(F.col("measure") == RETAIL_FX).alias("_has_base"),
        *[F.max(F.when(F.col("measure") == m, F.col("value"))).alias(m) for m in [RETAIL_FX, *QUOTE_COLUMNS]],
    )
    return wide.where("_has_base").select(
        "panel_id",
        "month",
        *[spread_pct(F.col(q), F.col(RETAIL_FX)).alias("brecha_" + q.split("_")[1]) for q in QUOTE_COLUMNS],
    )


def expectation_of(filled: DataFrame) -> DataFrame:
    rows = measure_rows(filled, SHIFTED_MEASURE)
    return shift_periods(rows, KEYS, "month", "value", SHIFTED_MEASURE, EXPECTATION_LEAD).select(
        "panel_id", "month", SHIFTED_MEASURE
    )


# Queries ---------------------------------------------------------------------


def monthly_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every monthly feed of a panel on the union of its months, as long rows."""
    return grid_of(monthly_sources(spark, root))


def monthly_state_merge(spark: SparkSession, root: str) -> DataFrame:
    """New monthly values patched from stored state, with the origin of each cell."""
    return merged_monthly(spark, root)


def forward_filled_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Last known monthly values carried forward, marking filled cells."""
    return filled_monthly(spark, root)


def ars_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Monthly inflation chained into a price index equal to 1 in the latest month."""
    return ipc_index_of(filled_monthly(spark, root))


def us_cpi_index(spark: SparkSession, root: str) -> DataFrame:
    """The US price level rebased so its latest known value equals 1."""
    return us_cpi_index_of(filled_monthly(spark, root))


def usd_real_values(spark: SparkSession, root: str) -> DataFrame:
    """Dollar series in constant dollars of the latest month, beside the nominal value."""
    filled = materialize(filled_monthly(spark, root))
    measures = usd_measures(Landing(spark, root).series_catalog)
    return real_values(filled, measures, us_cpi_index_of(filled), "us_cpi_index")


def ars_real_values(spark: SparkSession, root: str) -> DataFrame:
    """Peso series in pesos of the latest month, beside the nominal value."""
    filled = materialize(filled_monthly(spark, root))
    measures = ars_measures(Landing(spark, root).series_catalog)
    return real_values(filled, measures, ipc_index_of(filled), "ipc_index")


def official_fx_change(spark: SparkSession, root: str) -> DataFrame:
    """Monthly percentage change of the nominal wholesale exchange rate."""
    return wholesale_change_of(filled_monthly(spark, root))


def fx_spreads(spark: SparkSession, root: str) -> DataFrame:
    """Gap of the MEP, blue and CCL quotes over the official retail rate, in percent."""
    return spreads_of(filled_monthly(spark, root))


def expectation_alignment(spark: SparkSession, root: str) -> DataFrame:
    """The twelve-month-ahead inflation expectation moved to the month it forecasts."""
    return expectation_of(filled_monthly(spark, root))


def monthly_retention(spark: SparkSession, root: str) -> DataFrame:
    """Each panel's newest 600 months of the filled panel."""
    return retain_latest(filled_monthly(spark, root), KEYS, "month", MONTHLY_RETENTION)


def latest_values(spark: SparkSession, root: str) -> DataFrame:
    """Each panel's latest known value of every measure and its lag behind the newest month."""
    merged = merged_monthly(spark, root)
    has = F.col("value").isNotNull()
    per = merged.groupBy("panel_id", "measure").agg(
        F.max(F.when(has, F.col("month"))).alias("last_month"),
        F.max_by("value", F.when(has, F.col("month"))).alias("value"),
        F.max("month").alias("_max"),
    )
    newest = F.max("_max").over(Window.partitionBy("panel_id"))
    behind = F.months_between(
        F.to_date(F.concat(newest, F.lit("-01"))), F.to_date(F.concat(F.col("last_month"), F.lit("-01")))
    ).cast("int")
    return per.select("panel_id", "measure", "last_month", "value", behind.alias("months_behind"))


def panel_month_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Calendar months missing between a panel's first and last month."""
    months = merged_monthly(spark, root).select("panel_id", "month").distinct()
    d = F.to_date(F.concat(F.col("month"), F.lit("-01")))
    nxt = F.lead(d).over(Window.partitionBy("panel_id").orderBy("month"))
    gaps = (
        months.withColumn("_d", d)
        .withColumn("_next", nxt)
        .where(F.col("_next") > F.add_months("_d", 1))
        .select(
            "panel_id",
            F.explode(
                F.sequence(F.add_months("_d", 1), F.add_months("_next", -1), F.expr("interval 1 month"))
            ).alias("_m"),
        )
    )
    return gaps.select("panel_id", F.date_format("_m", "yyyy-MM").alias("month"))


def revision_audit(spark: SparkSession, root: str) -> DataFrame:
    """Monthly cells where newly landed data disagrees with the stored state."""
    t = Landing(spark, root)
    state = state_rows(t.snapshots)
    new = grid_of(monthly_sources(spark, root, state)).where(F.col("value").isNotNull())
    stored = stored_nominal(state).where(F.col("value").isNotNull())
    j = new.withColumnRenamed("value", "new").join(
        stored.withColumnRenamed("value", "stored"), ["panel_id", "month", "measure"]
    )
    differs = F.abs(F.col("new") - F.col("stored")) > F.lit(1e-9) * F.abs(F.col("stored"))
    return j.where(differs).select(
        "panel_id",
        "month",
        "measure",
        "stored",
        "new",
        ((ratio(F.col("new"), F.col("stored")) - 1) * 100).alias("change_pct"),
    )


def spread_quantiles_approx(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the blue spread across panels, per month."""
    spreads = spreads_of(filled_monthly(spark, root)).where(F.col("brecha_blue").isNotNull())
    q = F.percentile_approx("brecha_blue", [0.5, 0.9], accuracy)
    return spreads.groupBy("month").agg(F.count(F.lit(1)).alias("panels"), q.alias("_q")).select(
        "month", "panels", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def expectation_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """How far each panel's inflation expectations were from the inflation that followed.

    The forecast for a month was made twelve rows earlier.  Errors are forecast minus
    outcome, in percentage points, over the months that have both.
    """
    cells = merged_monthly(spark, root).where(F.col("measure").isin(SHIFTED_MEASURE, OUTCOME_MEASURE))
    wide = cells.groupBy("panel_id", "month").agg(
        *[F.max(F.when(F.col("measure") == m, F.col("value"))).alias(m) for m in (SHIFTED_MEASURE, OUTCOME_MEASURE)]
    )
    shifted = shift_periods(wide, KEYS, "month", SHIFTED_MEASURE, "_forecast", EXPECTATION_LEAD)
    scored = shifted.withColumn("_error", F.col("_forecast") - F.col(OUTCOME_MEASURE)).where(F.col("_error").isNotNull())
    return scored.groupBy("panel_id").agg(
        F.count("*").cast("int").alias("months"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.avg("_error").alias("mean_error"),
        F.avg(F.abs("_error")).alias("mean_abs_error"),
    )


def monthly_panel_of(spark: SparkSession, root: str, merged: DataFrame | None = None) -> DataFrame:
    """The wide monthly panel, newest 600 months; ``merged`` has the observations where they are at hand.

    Columns: ``panel_id, month``; every base measure (real terms for deflated
    measures, as published); ``<m>_corriente`` nominal copies of deflated
    measures; ``us_cpi_index``, ``ipc_index``, ``tc_mayorista_var``,
    ``brecha_mep/blue/ccl``; ``rem_interanual`` shifted to the month it forecasts.

    After the pivot a panel is one partition of at most one row per month, so
    every derivation is a window over that one exchange; there are no joins.
    """
    t = Landing(spark, root)
    catalog = t.series_catalog
    filled = filled_of(merged_monthly(spark, root) if merged is None else merged)
    usd, ars = usd_measures(catalog), ars_measures(catalog)
    base = sorted(
        set(catalog_names(catalog, "month"))
        | set(QUOTE_COLUMNS)
        | {"riesgo_pais", "tasa_fed", US_PRICE_MEASURE}
        | set(BAND_COLUMNS)
        | set(REAL_FX_COLUMNS)
    )
    long = filled.select("panel_id", "month", "measure", "value")
    wide = long.groupBy("panel_id", "month").agg(
        *[F.max(F.when(F.col("measure") == m, F.col("value"))).alias(m) for m in base],
        F.max(F.col("measure") == INFLATION_MEASURE).alias("_has_ipc"),
    ).repartition("panel_id")
    spreads = {
        "brecha_" + q.split("_")[1]: spread_pct(F.col(q), F.col(RETAIL_FX)) for q in QUOTE_COLUMNS
    }
    derived = (
        wide.withColumns(spreads)
        .transform(lambda d: pct_change(d, KEYS, "month", WHOLESALE_FX, "tc_mayorista_var"))
        .transform(lambda d: shift_periods(d, KEYS, "month", SHIFTED_MEASURE, SHIFTED_MEASURE, EXPECTATION_LEAD))
        .transform(lambda d: deflate_by_level(d, KEYS, "month", US_PRICE_MEASURE, [c for c in base if c in usd], "us_cpi_index"))
        .transform(
            lambda d: deflate_by_rate(
                d, KEYS, "month", INFLATION_MEASURE, [c for c in base if c in ars], "ipc_index", has_rate=F.col("_has_ipc")
            )
        )
        .drop("_has_ipc")
    )
    return retain_latest(derived, KEYS, "month", MONTHLY_RETENTION)


def monthly_panel(spark: SparkSession, root: str) -> DataFrame:
    """Each panel's monthly panel: aligned, patched, filled, deflated and derived."""
    return monthly_panel_of(spark, root)
