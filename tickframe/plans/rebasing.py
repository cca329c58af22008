"""Prices on one basis, and return and risk per year.

A provider adjusts past prices for later splits and dividends, so bars that landed at
different times do not fit together.  Each landing of a stock is linked to the one before it
by the latest day that both hold: the quotient of its two closes is the landing's factor.
Multiplying a bar by the factors of all later landings puts it on the basis of the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.functions.timestamps import local_date
from tickframe.functions.values import nan_to_null
from tickframe.operators.joins import join_checked, sized_for_join
from tickframe.plans.ingest import LANDED_BARS_SQL, PRICE_COLUMNS
from tickframe.sources import landed

LANDING = ["stock", "fetched_at"]


def _linked_bars(bars: DataFrame) -> DataFrame:
    """Landed bars, the last of each landing and date, with the date's neighbours in other landings.

    One shuffle by stock and date serves both windows, so a stock that every run lands in
    full is spread by its days.
    """
    rows = bars.select("stock", local_date(F.col("ts")).alias("date"), "bar_seq", "fetched_at",
                       *(nan_to_null(F.col(c)).alias(c) for c in PRICE_COLUMNS))
    last = Window.partitionBy("stock", "date", "fetched_at").orderBy(F.desc("bar_seq"))
    landings = Window.partitionBy("stock", "date").orderBy("fetched_at")
    return rows.where("date IS NOT NULL").repartition("stock", "date").withColumn("turn", F.row_number().over(last)).where(
        "turn = 1").drop("turn").withColumns({
            "before_at": F.lag("fetched_at").over(landings), "before_close": F.lag("close").over(landings),
            "is_last": F.lead("bar_seq").over(landings).isNull()})


def landing_factors(bars: DataFrame) -> DataFrame:
    """(stock, fetched_at, factor): by what each landing's prices are multiplied."""
    in_order = Window.partitionBy("stock").orderBy("fetched_at")
    landings = bars.where(local_date(F.col("ts")).isNotNull()).select(*LANDING).distinct().withColumn(
        "before_at", F.lag("fetched_at").over(in_order))
    shared = _linked_bars(bars).where("close > 0 AND before_close > 0").select(
        *LANDING, "before_at", "date", (F.col("close") / F.col("before_close")).alias("quotient"))
    links = shared.groupBy(*LANDING, "before_at").agg(F.max_by("quotient", "date").alias("link"))
    later = Window.partitionBy("stock").orderBy(F.desc("fetched_at")).rowsBetween(Window.unboundedPreceding, -1)
    return landings.join(links, [*LANDING, "before_at"], "left").select(
        *LANDING, F.coalesce(F.product(F.coalesce("link", F.lit(1.0))).over(later), F.lit(1.0)).alias("factor"))


def rebased_price_history(bars: DataFrame) -> DataFrame:
    """One row per stock and date: the bar of the latest landing that holds it, on the last landing's basis.

    Bars whose time does not parse are left out; NaN counts as missing.
    """
    newest = _linked_bars(bars).where("is_last")
    prices = [(F.col(c) * F.col("factor")).alias(c) for c in PRICE_COLUMNS if c != "volume"]
    return join_checked(newest, landing_factors(bars), LANDING).select(
        "stock", "date", "bar_seq", "factor", *prices, "volume")


def yearly_risk(prices: DataFrame) -> DataFrame:
    """Return, volatility, market sensitivity and worst fall per stock and year.

    ``prices`` has one row per stock and date.  A return leads from a stock's previous close
    above 0 to the next one; the market's return on a date is the mean over all stocks.
    """
    by_date = Window.partitionBy("stock").orderBy("date")
    closes = prices.where("close > 0").select("stock", "date", "close", F.lag("close").over(by_date).alias("before"))
    returns = closes.where("before IS NOT NULL").withColumn("gain", F.col("close") / F.col("before") - 1)
    market = sized_for_join(returns.groupBy("date").agg(F.avg("gain").alias("market")))  # one row per trading day
    so_far = Window.partitionBy("stock", "year").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = returns.join(market, "date").withColumn("year", F.year("date")).withColumn(
        "top", F.max(F.greatest("close", "before")).over(so_far))
    beta = F.when(F.min("market") < F.max("market"), F.covar_samp("gain", "market") / F.var_samp("market"))
    return rows.groupBy("stock", "year").agg(
        F.count(F.lit(1)).alias("days"), (F.product(F.col("gain") + 1) - 1).alias("total_return"),
        F.stddev_samp("gain").alias("volatility"), beta.alias("beta"),
        F.least(F.min(F.col("close") / F.col("top")) - 1, F.lit(0.0)).alias("max_drawdown"))


# ---------------------------------------------------------------- jobs

def rebased_price_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rebased_price_history(landed.price_bars(spark, tables_dir))


def yearly_risk_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yearly_risk(rebased_price_history_job(spark, tables_dir))


# ---------------------------------------------------------------- the same results in SQL

REBASED_PRICE_HISTORY_SQL = f"""
WITH bars AS (
  SELECT b.*, p.fetched_at FROM ({LANDED_BARS_SQL}) b JOIN price_bars p USING (bar_seq)
  WHERE b.date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY b.stock, b.date, p.fetched_at ORDER BY bar_seq DESC) = 1
), landings AS (
  SELECT stock, fetched_at, lag(fetched_at) OVER (PARTITION BY stock ORDER BY fetched_at) AS before_at
  FROM (SELECT DISTINCT stock, fetched_at FROM bars)
), links AS (
  SELECT l.stock, l.fetched_at, arg_max(b.close / p.close, b.date) AS link
  FROM landings l
  JOIN bars b ON b.stock = l.stock AND b.fetched_at = l.fetched_at AND b.close > 0
  JOIN bars p ON p.stock = l.stock AND p.fetched_at = l.before_at AND p.date = b.date AND p.close > 0
  GROUP BY l.stock, l.fetched_at
), factors AS (
  SELECT l.stock, l.fetched_at, coalesce(product(coalesce(link, 1)) OVER (
    PARTITION BY l.stock ORDER BY l.fetched_at DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS factor
  FROM landings l LEFT JOIN links k ON k.stock = l.stock AND k.fetched_at = l.fetched_at
), newest AS (
  SELECT * FROM bars QUALIFY row_number() OVER (PARTITION BY stock, date ORDER BY fetched_at DESC) = 1
)
SELECT n.stock, n.date, n.bar_seq, f.factor, n.open * f.factor AS open, n.high * f.factor AS high,
       n.low * f.factor AS low, n.close * f.factor AS close, n.volume
FROM newest n JOIN factors f ON f.stock = n.stock AND f.fetched_at = n.fetched_at
"""

YEARLY_RISK_SQL = f"""
WITH closes AS (
  SELECT stock, date, close, lag(close) OVER (PARTITION BY stock ORDER BY date) AS before
  FROM ({REBASED_PRICE_HISTORY_SQL}) WHERE close > 0
), gains AS (
  SELECT *, year(date) AS year, close / before - 1 AS gain FROM closes WHERE before IS NOT NULL
), market AS (
  SELECT date, avg(gain) AS market FROM gains GROUP BY date
), tops AS (
  SELECT g.*, m.market, max(greatest(close, before)) OVER (PARTITION BY stock, year ORDER BY g.date) AS top
  FROM gains g JOIN market m ON m.date = g.date
)
SELECT stock, CAST(year AS INTEGER) AS year, count(*) AS days, product(1 + gain) - 1 AS total_return,
       CASE WHEN count(*) > 1 THEN stddev_samp(gain) END AS volatility,
       CASE WHEN min(market) < max(market) THEN covar_samp(gain, market) / var_samp(market) END AS beta,
       least(min(close / top) - 1, 0) AS max_drawdown
FROM tops GROUP BY stock, year
"""
