"""Historical price/earnings ratios.

``L(y, m)`` is the latest date in calendar month (y, m) with a cleaned bar of *any*
watched stock: the month end is market-wide, not per stock.  Each cleaned statement
dated in (y, m) yields a row when the same stock has a cleaned bar dated exactly
``L(y, m)``; the ratio is the bar's mid price ``(high + low) / 2`` divided by diluted EPS,
null when EPS is null or zero and negative for losses.  The price may be dated after
the statement, and two statements of one stock in one month give two rows.

Plan shape: the bars are scanned twice.  The first pass reads only times and symbols and
finds the month ends, one row per calendar month.  They are broadcast, so the second pass
shuffles only bars of those days, of which the first landing counts (the row that
deduplication would keep).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.operators.dedup import keep_first
from tickframe.operators.joins import sized_for_join
from tickframe.plans import cleaning, ingest, quotes
from tickframe.plans.ingest import DEFAULT_START, watched_stocks, watchlist_symbols
from tickframe.plans.tables import store_version
from tickframe.sources import landed

PE_COLUMNS = ["stock", "high", "low", "average_value", "diluted_eps", "pe_ratio", "formatted_date"]


def mid_price():
    return (F.col("high") + F.col("low")) / F.lit(2)


def month_last_trading_day(prices: DataFrame) -> DataFrame:
    """Latest bar date of each calendar month over all stocks: (year, month, last_date)."""
    return prices.groupBy(
        F.year("date").alias("year"), F.month("date").alias("month")
    ).agg(F.max("date").alias("last_date"))


def on_month_ends(prices: DataFrame, month_last: DataFrame) -> DataFrame:
    """Bars dated on their month's market-wide last trading day."""
    ends = F.broadcast(month_last.select(F.col("last_date").alias("date")))
    return prices.join(ends, "date")


def month_end_prices(clean_prices: DataFrame, month_last: DataFrame) -> DataFrame:
    """Each cleaned bar on a month's last trading day, with its mid price."""
    return on_month_ends(clean_prices, month_last).select(
        "stock", "date", "high", "low", "close", mid_price().alias("average_value")
    )


def pe_ratios(month_end: DataFrame, statements: DataFrame) -> DataFrame:
    """P/E rows from month-end bars and cleaned statements, ordered by stock and date.

    ``month_end`` holds the cleaned bars dated on their month's market-wide last trading
    day, with ``average_value``: at most one per stock and month, so a statement finds
    its bar by (stock, year, month) and the month-end table is read only once.
    ``statements`` holds cleaned statements with ``date`` and ``diluted_eps``.
    """
    stmts = statements.select(
        "stock", F.year("date").alias("year"), F.month("date").alias("month"), "diluted_eps")
    bars = month_end.select(
        "stock", F.year("date").alias("year"), F.month("date").alias("month"),
        F.col("date").alias("last_date"), "high", "low", "average_value")
    joined = stmts.join(bars, ["stock", "year", "month"])
    return joined.select(
        "stock", "high", "low", "average_value", "diluted_eps",
        F.try_divide(F.col("average_value"), F.col("diluted_eps")).alias("pe_ratio"),
        F.col("last_date").alias("formatted_date"),
    ).orderBy("stock", "formatted_date")


def watched_bars(spark: SparkSession, tables_dir: str, symbols: DataFrame,
                 start: str | None = DEFAULT_START) -> DataFrame:
    """Landed bars of watched stocks from ``start``; ``symbols`` as from ``sized_for_join``."""
    bars = ingest.bars_in_range(landed.price_bars(spark, tables_dir), start, None)
    return bars.join(symbols, "stock", "left_semi")


def month_end_bars(bars: DataFrame, prices: tuple[str, ...] = ("high", "low", "close")) -> DataFrame:
    """Cleaned month-end bars from landed ones: the earliest landing per stock and date.

    The last trading days (one row per calendar month) are found first and broadcast, so
    only bars of those days are shuffled, by stock and date, and combined map-side.
    """
    ends = on_month_ends(bars, month_last_trading_day(bars))
    return (
        ends.groupBy("stock", "date").agg(F.min_by(F.struct(*prices), "bar_seq").alias("b"))
        .select("stock", "date", *[f"b.{c}" for c in prices])
        .withColumn("average_value", mid_price())
    )


def cleaned_statements(lines: DataFrame, symbols: DataFrame, freq: str) -> DataFrame:
    """Cleaned income rows straight from landed lines: empty periods dropped, then the
    earliest response per (stock, period), which is the lowest id of the numbered table.
    ``symbols`` as from ``sized_for_join``."""
    watched = lines.where(F.col("freq") == freq).join(symbols, "stock", "left_semi")
    metrics = cleaning.drop_empty_metrics(ingest.statement_metrics(watched))
    first = keep_first(metrics, ["stock", "period_end"], ["fetched_at", "fetch_no"])
    return first.select("stock", F.col("period_end").alias("date"), *cleaning.METRICS)


def pe_ratios_for(spark: SparkSession, tables_dir: str, freq: str) -> DataFrame:
    symbols = sized_for_join(watched_stocks(spark, tables_dir))
    bars = watched_bars(spark, tables_dir, symbols)
    statements = cleaned_statements(landed.statement_lines(spark, tables_dir), symbols, freq)
    return pe_ratios(month_end_bars(bars, ("high", "low")), statements)


def latest_pe_per_stock(pe: DataFrame) -> DataFrame:
    """Each stock's row with the greatest date; ties go to the larger EPS, nulls last."""
    return keep_first(
        pe, ["stock"], [F.col("formatted_date").desc(), F.col("diluted_eps").desc_nulls_last()]
    ).select(*PE_COLUMNS)


def scraped_vs_computed_pe(snapshot: DataFrame, latest_pe: DataFrame) -> DataFrame:
    """Latest scraped P/E next to the latest computed one, per stock in either."""
    scraped = keep_first(snapshot, ["stock"], [F.col("date").desc(), F.col("id").desc()]).select(
        "stock", F.col("date").alias("scraped_date"), F.col("pe_ratio").alias("scraped_pe"))
    computed = latest_pe.select(
        "stock", F.col("formatted_date").alias("computed_date"), F.col("pe_ratio").alias("computed_pe"))
    return scraped.join(computed, "stock", "full_outer").select(
        "stock", "scraped_date", "scraped_pe", "computed_date", "computed_pe",
        F.try_divide(F.col("scraped_pe"), F.col("computed_pe")).alias("ratio"),
    )


def approx_pe_quantiles(pe: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate median and 90th percentile of P/E per year.

    ``percentile_approx`` returns values present in the data with a rank error of at
    most n / accuracy, and merges partial sketches, so no year is gathered in one place.
    """
    q = F.percentile_approx("pe_ratio", [0.5, 0.9], accuracy)
    return (
        pe.where(F.col("pe_ratio").isNotNull())
        .groupBy(F.year("formatted_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("year", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def trailing_eps(quarterly: DataFrame) -> DataFrame:
    """Trailing-twelve-month diluted EPS per cleaned quarterly statement.

    The sum over the stock's statement and its three preceding ones, when all four have
    an EPS and are consecutive quarters (each 70 to 115 days after the one before);
    otherwise null.  The window is per stock and ordered by period: after
    cleaning a stock has at most one row per period, so a partition holds a few rows per
    year of history however often the stock was landed.
    """
    last4 = Window.partitionBy("stock").orderBy("date").rowsBetween(-3, 0)
    last3 = Window.partitionBy("stock").orderBy("date").rowsBetween(-2, 0)
    gap = F.datediff(F.col("date"), F.lag("date").over(Window.partitionBy("stock").orderBy("date")))
    complete = (F.count("diluted_eps").over(last4) == 4) & (
        F.count(F.when(F.col("_gap").between(70, 115), True)).over(last3) == 3)
    return quarterly.withColumn("_gap", gap).select(
        "stock", "date", "diluted_eps",
        F.when(complete, F.sum("diluted_eps").over(last4)).alias("ttm_eps"),
    )


def trailing_pe_ratios(month_end: DataFrame, quarterly: DataFrame) -> DataFrame:
    """P/E on trailing-twelve-month EPS at each fiscal quarter's market-wide month end."""
    ttm = trailing_eps(quarterly).select(
        "stock", F.year("date").alias("year"), F.month("date").alias("month"),
        F.col("date").alias("period_end"), "ttm_eps")
    bars = month_end.select(
        "stock", F.year("date").alias("year"), F.month("date").alias("month"),
        F.col("date").alias("formatted_date"), "average_value")
    return ttm.join(bars, ["stock", "year", "month"]).select(
        "stock", "period_end", "average_value", "ttm_eps",
        F.try_divide(F.col("average_value"), F.col("ttm_eps")).alias("ttm_pe_ratio"),
        "formatted_date",
    ).orderBy("stock", "period_end")


def _known(price: str):
    return F.col(price).isNotNull() & ~F.isnan(price)


def price_history_by_month(prices: DataFrame) -> DataFrame:
    """Monthly bars per stock from cleaned daily bars: first open, highest high, lowest
    low, last close (days without that price are passed over), total volume and trading days.  Plain aggregates (``min_by`` and
    ``max_by`` on the date) combine map-side, so a heavily landed stock is reduced
    inside each task before the shuffle."""
    return prices.groupBy(
        "stock", F.year("date").alias("year"), F.month("date").alias("month")
    ).agg(
        F.min_by("open", F.when(_known("open"), F.col("date"))).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", F.when(_known("close"), F.col("date"))).alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("days"),
    )


# ---------------------------------------------------------------- jobs

def pe_ratios_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Computes the P/E table and stores it as the newest version; returns it in order."""
    stored = store_version(spark, pe_ratios_for(spark, tables_dir, "yearly"), "pe_ratios")
    return stored.orderBy("stock", "formatted_date")


def quarterly_pe_ratios_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pe_ratios_for(spark, tables_dir, "quarterly")


def month_last_trading_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    symbols = sized_for_join(watched_stocks(spark, tables_dir))
    return month_last_trading_day(watched_bars(spark, tables_dir, symbols))


def month_end_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    symbols = sized_for_join(watched_stocks(spark, tables_dir))
    return month_end_bars(watched_bars(spark, tables_dir, symbols))


def latest_pe_per_stock_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_pe_per_stock(pe_ratios_for(spark, tables_dir, "yearly"))


def scraped_vs_computed_pe_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    symbols = watchlist_symbols(spark, tables_dir)
    snapshot = cleaning.clean(
        quotes.quote_statistics(landed.quote_pages(spark, tables_dir), symbols), drop_empty=False)
    return scraped_vs_computed_pe(snapshot, latest_pe_per_stock(pe_ratios_for(spark, tables_dir, "yearly")))


def approx_pe_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_pe_quantiles(pe_ratios_for(spark, tables_dir, "yearly"))


# ---------------------------------------------------------------- the same results in SQL
# Written from the cleaned tables exactly as the rule reads, without the plan shortcuts.

MONTH_LAST_TRADING_DAY_SQL = f"""
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, max(date) AS last_date
FROM ({cleaning.CLEAN_PRICE_HISTORY_SQL})
GROUP BY 1, 2
"""

MONTH_END_PRICES_SQL = f"""
WITH cp AS ({cleaning.CLEAN_PRICE_HISTORY_SQL}), l AS ({MONTH_LAST_TRADING_DAY_SQL})
SELECT cp.stock, cp.date, cp.high, cp.low, cp.close, (cp.high + cp.low) / 2 AS average_value
FROM cp JOIN l ON cp.date = l.last_date
"""


def _pe_sql(clean_income_sql: str) -> str:
    return f"""
WITH cp AS ({cleaning.CLEAN_PRICE_HISTORY_SQL}),
     ci AS ({clean_income_sql}),
     l AS (SELECT year(date) AS y, month(date) AS m, max(date) AS last_date FROM cp GROUP BY 1, 2)
SELECT cp.stock, cp.high, cp.low, (cp.high + cp.low) / 2 AS average_value, ci.diluted_eps,
       CASE WHEN ci.diluted_eps = 0 THEN NULL ELSE ((cp.high + cp.low) / 2) / ci.diluted_eps END
         AS pe_ratio,
       l.last_date AS formatted_date
FROM ci
JOIN l ON year(ci.date) = l.y AND month(ci.date) = l.m
JOIN cp ON cp.stock = ci.stock AND cp.date = l.last_date
ORDER BY cp.stock, formatted_date
"""


PE_RATIOS_SQL = _pe_sql(cleaning.CLEAN_YEARLY_INCOME_SQL)
QUARTERLY_PE_RATIOS_SQL = _pe_sql(cleaning.CLEAN_QUARTERLY_INCOME_SQL)

LATEST_PE_PER_STOCK_SQL = f"""
SELECT * FROM ({PE_RATIOS_SQL})
QUALIFY row_number() OVER (PARTITION BY stock ORDER BY formatted_date DESC,
                                                   diluted_eps DESC NULLS LAST) = 1
"""


def trailing_pe_ratios_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    symbols = sized_for_join(watched_stocks(spark, tables_dir))
    bars = watched_bars(spark, tables_dir, symbols)
    quarterly = cleaned_statements(landed.statement_lines(spark, tables_dir), symbols, "quarterly")
    return trailing_pe_ratios(month_end_bars(bars, ("high", "low")), quarterly)


def price_history_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly bars of the cleaned history: the first landing per stock and day."""
    bars = watched_bars(spark, tables_dir, sized_for_join(watched_stocks(spark, tables_dir)))
    clean_bars = keep_first(bars, ["stock", "date"], ["bar_seq"])
    return price_history_by_month(clean_bars)

PRICE_HISTORY_BY_MONTH_SQL = f"""
SELECT stock, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       arg_min(open, date) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, date) FILTER (close IS NOT NULL) AS close, sum(volume) AS volume, count(*) AS days
FROM ({cleaning.CLEAN_PRICE_HISTORY_SQL})
GROUP BY 1, 2, 3
"""
