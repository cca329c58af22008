"""Tables for screening and charts: daily valuation, a scorecard per stock, returns by
price/earnings quintile, and the successive landed values of each bar.

All but the last start from the cleaned tables: the first landing per watched stock and
date, and the first statement with any metric per stock and period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.functions.timestamps import local_date
from tickframe.functions.values import nan_to_null
from tickframe.operators.dedup import keep_first
from tickframe.operators.joins import sized_for_join
from tickframe.operators.numbering import number_rows
from tickframe.plans import cleaning, quotes, valuation
from tickframe.plans.ingest import PRICE_COLUMNS, watched_stocks, watchlist_symbols
from tickframe.plans.tables import store_version
from tickframe.session import work_dir
from tickframe.sources import landed

# A number with thousands commas, its unit, and a currency code that is ignored.
MARKET_CAP_TEXT = r"^([+-]?(?:\d[\d,]*\.?\d*|\.\d+))([KMBT]?)(?:[\s ]*[A-Z]{3})?$"
PERCENT_TEXT = r"^([+-]?(?:\d+\.?\d*|\.\d+))%?$"


def daily_valuation(bars: DataFrame, statements: DataFrame) -> DataFrame:
    """Every cleaned bar with the price/earnings ratio on the latest period ended by then.

    A statement is valid from its period end until the stock's next one, so a bar meets
    one statement at most; bars before the first keep their row with nulls.
    """
    following = F.lead("date").over(Window.partitionBy("stock").orderBy("date"))
    periods = sized_for_join(statements.select(
        F.col("stock").alias("_stock"), F.col("date").alias("period_end"), "diluted_eps", following.alias("_next")))
    valid = ((F.col("stock") == F.col("_stock")) & (F.col("date") >= F.col("period_end"))
             & (F.col("_next").isNull() | (F.col("date") < F.col("_next"))))
    return bars.withColumn("average_value", valuation.mid_price()).join(periods, valid, "left").select(
        "stock", "date", "average_value", "period_end", "diluted_eps",
        F.try_divide("average_value", "diluted_eps").alias("pe_ratio"))


def market_cap_number(text: Column) -> Column:
    """``'2.5T USD'`` as 2.5e12; text of another form gives null."""
    number = F.regexp_replace(F.regexp_extract(text, MARKET_CAP_TEXT, 1), ",", "").cast("double")
    unit = F.regexp_extract(text, MARKET_CAP_TEXT, 2)
    scale = F.when(unit == "K", 1e3).when(unit == "M", 1e6).when(unit == "B", 1e9).when(unit == "T", 1e12)
    return F.when(text.rlike(MARKET_CAP_TEXT), number * F.coalesce(scale, F.lit(1.0)))


def percent_number(text: Column) -> Column:
    """``'0.52%'`` as 0.52; text of another form gives null."""
    return F.when(text.rlike(PERCENT_TEXT), F.regexp_extract(text, PERCENT_TEXT, 1).cast("double"))


def stock_scorecard(bars: DataFrame, snapshot: DataFrame, yearly: DataFrame) -> DataFrame:
    """One row per stock that has a close: price range of the year up to its last close,
    latest quote figures as numbers, margin and revenue growth of its latest fiscal year.

    The windows are per stock over cleaned tables, which hold one row per day or period.
    """
    stock = Window.partitionBy("stock")
    last = F.max(F.when(F.col("close").isNotNull(), F.col("date"))).over(stock)
    in_year = F.col("date").between(F.date_sub("last_date", 364), F.col("last_date"))
    prices = bars.withColumn("last_date", last).where(in_year).groupBy("stock", "last_date").agg(
        F.max_by("close", "date").alias("last_close"), F.max("high").alias("year_high"), F.min("low").alias("year_low"))

    quote = snapshot.groupBy("stock").agg(
        F.max_by(F.struct("pe_ratio", "market_cap", "dividend"), "date").alias("q")).select(
        "stock", "q.pe_ratio", market_cap_number(F.col("q.market_cap")).alias("market_cap"),
        percent_number(F.col("q.dividend")).alias("dividend_yield"))

    age = F.datediff(F.max("date").over(stock), F.col("date"))
    income = yearly.withColumn("_age", age).groupBy("stock").agg(
        F.max_by("gross_profit", "date").alias("profit"), F.max_by("total_revenue", "date").alias("revenue"),
        F.max_by("total_revenue", F.when(F.col("_age").between(350, 380), F.col("date"))).alias("earlier")).select(
        "stock", F.try_divide("profit", "revenue").alias("gross_margin"),
        (F.try_divide("revenue", "earlier") - 1).alias("revenue_growth"))
    return prices.join(quote, "stock", "left").join(income, "stock", "left").select(
        "stock", "last_date", "last_close", "year_high", "year_low", "pe_ratio", "market_cap", "dividend_yield",
        "gross_margin", "revenue_growth")


def pe_quintile_returns(pe: DataFrame, month_end: DataFrame) -> DataFrame:
    """Mean price return over the next year by price/earnings quintile and year.

    Only positive ratios whose stock has a price at the same month's end a year later
    take part.  Ranks come from one global numbering by year and ratio, less the year's
    first number, so a year is never sorted in a single task.
    """
    later = month_end.where(F.col("average_value").isNotNull()).select(
        "stock", (F.year("date") - 1).alias("year"), F.month("date").alias("month"), F.col("average_value").alias("later"))
    rows = pe.where(F.col("pe_ratio") > 0).withColumns(
        {"year": F.year("formatted_date"), "month": F.month("formatted_date")}).join(later, ["stock", "year", "month"])
    numbered = number_rows(
        rows.select("year", "pe_ratio", "stock", "formatted_date", (F.try_divide("later", "average_value") - 1).alias("gain")),
        ["year", "pe_ratio", "stock", "formatted_date"], "place")
    years = numbered.groupBy("year").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    rank = F.col("place") - F.col("first") + 1
    quintile = F.floor((5 * rank + F.col("n") - 1) / F.col("n")).cast("int")
    # One row per calendar year is broadcast.
    return numbered.join(F.broadcast(years), "year").groupBy("year", quintile.alias("quintile")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("pe_ratio").alias("min_pe"), F.max("pe_ratio").alias("max_pe"),
        F.avg("gain").alias("mean_return"))


def price_versions(bars: DataFrame) -> DataFrame:
    """Each bar's successive landed values, with the time from and until which they held.

    A version covers consecutive landings of a stock's date with equal prices and volume
    (NaN counts as null); values that return later start a new version.  Everything is
    grouped by stock and date, so a heavily landed stock is spread over its dates.
    """
    day = Window.partitionBy("stock", "date")
    landings = day.orderBy("fetched_at", "bar_seq")
    values = bars.select("stock", local_date(F.col("ts")).alias("date"), "fetched_at", "bar_seq",
                         *(nan_to_null(F.col(c)).alias(c) for c in PRICE_COLUMNS))
    now = F.struct(*PRICE_COLUMNS)
    changed = ~now.eqNullSafe(F.lag(now).over(landings))
    numbered = values.withColumn("_new", changed.cast("long")).withColumn("version", F.sum("_new").over(landings))
    versions = numbered.groupBy("stock", "date", "version").agg(
        F.min("fetched_at").alias("valid_from"), F.count(F.lit(1)).alias("landings"),
        *(F.max(c).alias(c) for c in PRICE_COLUMNS))
    return versions.withColumn("valid_to", F.lead("valid_from").over(day.orderBy("version"))).select(
        "stock", "date", "version", "valid_from", "valid_to", "landings", *PRICE_COLUMNS)


# ---------------------------------------------------------------- jobs

def daily_valuation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    symbols = sized_for_join(watched_stocks(spark, tables_dir))
    yearly = valuation.cleaned_statements(landed.statement_lines(spark, tables_dir), symbols, "yearly")
    return daily_valuation(_cleaned_bars(spark, tables_dir, symbols), yearly)


def stock_scorecard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    positions = watchlist_symbols(spark, tables_dir)
    symbols = sized_for_join(positions.select("stock"))
    snapshot = cleaning.clean(quotes.quote_statistics(landed.quote_pages(spark, tables_dir), positions), drop_empty=False)
    yearly = valuation.cleaned_statements(landed.statement_lines(spark, tables_dir), symbols, "yearly")
    return stock_scorecard(_cleaned_bars(spark, tables_dir, symbols), snapshot, yearly)


def pe_quintile_returns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    work_dir(spark)
    symbols = sized_for_join(watched_stocks(spark, tables_dir))
    month_end = valuation.month_end_bars(valuation.watched_bars(spark, tables_dir, symbols), ("high", "low")).checkpoint()
    yearly = valuation.cleaned_statements(landed.statement_lines(spark, tables_dir), symbols, "yearly")
    return pe_quintile_returns(valuation.pe_ratios(month_end, yearly), month_end)


def price_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The versions of all landed bars, stored as the newest version of their table."""
    return store_version(spark, price_versions(landed.price_bars(spark, tables_dir)), "price_versions")


def _cleaned_bars(spark: SparkSession, tables_dir: str, symbols: DataFrame) -> DataFrame:
    return keep_first(valuation.watched_bars(spark, tables_dir, symbols), ["stock", "date"], ["bar_seq"])


# ---------------------------------------------------------------- the same results in SQL

DAILY_VALUATION_SQL = f"""
SELECT p.stock, p.date, (p.high + p.low) / 2 AS average_value, i.date AS period_end, i.diluted_eps,
       CASE WHEN i.diluted_eps = 0 THEN NULL ELSE (p.high + p.low) / 2 / i.diluted_eps END AS pe_ratio
FROM ({cleaning.CLEAN_PRICE_HISTORY_SQL}) p
ASOF LEFT JOIN ({cleaning.CLEAN_YEARLY_INCOME_SQL}) i ON p.stock = i.stock AND p.date >= i.date
"""

PE_QUINTILE_RETURNS_SQL = f"""
WITH taken AS (
  SELECT CAST(year(p.formatted_date) AS INTEGER) AS year, p.stock, p.formatted_date, p.pe_ratio,
         m.average_value / p.average_value - 1 AS gain
  FROM ({valuation.PE_RATIOS_SQL}) p JOIN ({valuation.MONTH_END_PRICES_SQL}) m
    ON m.stock = p.stock AND year(m.date) = year(p.formatted_date) + 1 AND month(m.date) = month(p.formatted_date)
  WHERE p.pe_ratio > 0 AND m.average_value IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY pe_ratio, stock, formatted_date) AS place,
         count(*) OVER (PARTITION BY year) AS n FROM taken)
SELECT year, CAST((5 * place + n - 1) // n AS INTEGER) AS quintile, count(*) AS n_rows,
       min(pe_ratio) AS min_pe, max(pe_ratio) AS max_pe, avg(gain) AS mean_return
FROM ranked GROUP BY 1, 2
"""

_VALUES_SQL = ", ".join(f"CASE WHEN lower(CAST({c} AS VARCHAR)) = 'nan' THEN NULL ELSE {c} END AS {c}" for c in PRICE_COLUMNS)
_CHANGED_SQL = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER landings" for c in PRICE_COLUMNS)

PRICE_VERSIONS_SQL = f"""
WITH bars AS (SELECT stock, TRY_CAST(substr(ts, 1, 10) AS DATE) AS date, fetched_at, bar_seq, {_VALUES_SQL} FROM price_bars),
marked AS (
  SELECT *, CASE WHEN row_number() OVER landings = 1 OR {_CHANGED_SQL} THEN 1 ELSE 0 END AS new
  FROM bars WINDOW landings AS (PARTITION BY stock, date ORDER BY fetched_at, bar_seq)),
numbered AS (
  SELECT *, CAST(sum(new) OVER (PARTITION BY stock, date ORDER BY fetched_at, bar_seq) AS BIGINT) AS version FROM marked),
versions AS (
  SELECT stock, date, version, min(fetched_at) AS valid_from, count(*) AS landings,
         {", ".join(f"max({c}) AS {c}" for c in PRICE_COLUMNS)}
  FROM numbered GROUP BY 1, 2, 3)
SELECT stock, date, version, valid_from, lead(valid_from) OVER (PARTITION BY stock, date ORDER BY version) AS valid_to,
       landings, {", ".join(PRICE_COLUMNS)}
FROM versions
"""
