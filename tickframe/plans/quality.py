"""Data-quality and coverage reports over the landed tables.

All of them are aggregations with partial (map-side) combining, so a symbol that holds a
large share of the rows is reduced inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions.timestamps import local_date, parse_bar_ts
from tickframe.functions.values import is_missing
from tickframe.operators.numbering import number_rows
from tickframe.plans import cleaning, ingest, quotes
from tickframe.plans.cleaning import METRICS
from tickframe.plans.ingest import watchlist_symbols
from tickframe.sources import landed

PRICES = ["open", "high", "low", "close"]


def _dated(bars: DataFrame) -> DataFrame:
    return bars.withColumn("date", local_date(F.col("ts")))


def duplicate_bar_report(bars: DataFrame) -> DataFrame:
    """(stock, date) keys landed more than once, with how many distinct versions.

    Versions compare (open, high, low, close, volume) exactly, with null equal to null
    and NaN equal to NaN (Spark normalizes NaN when grouping).
    """
    version = F.struct(*[F.col(c) for c in [*PRICES, "volume"]])
    return (
        _dated(bars)
        .groupBy("stock", "date")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(version).alias("versions"),
            F.min("bar_seq").alias("first_seq"),
            F.max("bar_seq").alias("last_seq"),
        )
        .where(F.col("copies") > 1)
    )


def ohlc_violations(bars: DataFrame) -> DataFrame:
    """Bars breaking a price or volume rule, with the first rule broken."""
    o, h, lo, c, v = (F.col(x) for x in ["open", "high", "low", "close", "volume"])
    missing = [is_missing(F.col(x)) for x in PRICES]
    all_missing = missing[0] & missing[1] & missing[2] & missing[3]
    any_missing = missing[0] | missing[1] | missing[2] | missing[3]
    rule = (
        F.when(all_missing, F.lit("no_prices"))
        .when(any_missing, F.lit("partial_prices"))
        .when((o <= 0) | (h <= 0) | (lo <= 0) | (c <= 0), F.lit("non_positive"))
        .when(h < lo, F.lit("high_below_low"))
        .when((o > h) | (o < lo), F.lit("open_outside"))
        .when((c > h) | (c < lo), F.lit("close_outside"))
        .when(is_missing(v) | (v < 0), F.lit("bad_volume"))
    )
    return (
        _dated(bars).select("bar_seq", "stock", "date", rule.alias("rule"))
        .where(F.col("rule").isNotNull())
    )


def off_calendar_bars(bars: DataFrame) -> DataFrame:
    """Bars dated on a Saturday or Sunday (such bars can set a month's last day)."""
    dow = F.dayofweek("date")
    weekday = F.when(dow == 7, F.lit("Saturday")).when(dow == 1, F.lit("Sunday"))
    return (
        _dated(bars).select("bar_seq", "stock", "date", weekday.alias("weekday"))
        .where(F.col("weekday").isNotNull())
    )


def bar_gap_report(bars: DataFrame) -> DataFrame:
    """Market days missing inside each symbol's history.

    Market days are the distinct bar dates of any stock.  Each gets its ordinal among
    market days (gap-free numbering, no single-task window); a stock's missing days are
    then ordinal(last) - ordinal(first) + 1 minus its own distinct dates.  The market-day
    table is bounded by the calendar (one row per day), so it is broadcast.
    """
    dated = _dated(bars).where(F.col("date").isNotNull())
    per_stock = dated.groupBy("stock").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("date").alias("bar_days"),
    )
    days = dated.select("date").distinct()
    ordinals = number_rows(days, ["date"], "k", start=1)
    first_k = F.broadcast(ordinals.select(F.col("date").alias("first_date"), F.col("k").alias("k_first")))
    last_k = F.broadcast(ordinals.select(F.col("date").alias("last_date"), F.col("k").alias("k_last")))
    return (
        per_stock.join(first_k, "first_date").join(last_k, "last_date")
        .select(
            "stock", "first_date", "last_date", "bar_days",
            (F.col("k_last") - F.col("k_first") + 1 - F.col("bar_days")).cast("long").alias("missing_days"),
        )
    )


def approx_distinct_symbols_by_month(bars: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct symbols with bars per calendar month (HyperLogLog++)."""
    dated = _dated(bars).where(F.col("date").isNotNull())
    return dated.groupBy(
        F.year("date").alias("year"), F.month("date").alias("month")
    ).agg(F.approx_count_distinct("stock", rsd).alias("symbols"))


def parse_bar_timestamps(bars: DataFrame) -> DataFrame:
    """Each bar time split into wall time, date, offset and instant, with a bad flag."""
    parsed = parse_bar_ts(F.col("ts"))
    return bars.select(
        "bar_seq",
        parsed["local_ts"].alias("local_ts"),
        parsed["local_date"].alias("local_date"),
        parsed["offset_minutes"].alias("offset_minutes"),
        parsed["utc_ts"].alias("utc_ts"),
        parsed["bad"].alias("bad"),
    )


def restated_periods(lines: DataFrame) -> DataFrame:
    """Periods landed by several responses whose metrics changed between them.

    Missing (null or NaN) counts as one value.  A metric changed when two present values
    differ (min != max) or when it is present in some responses and missing in others;
    plain min/max/count aggregates need no distinct step and combine map-side.
    """
    metrics = ingest.statement_metrics(lines)

    def changed(m: str):
        present = F.count(F.col(m))
        return ((F.min(m) != F.max(m)) | ((present > 0) & (present < F.count(F.lit(1))))).alias(m)

    grouped = metrics.groupBy("stock", "freq", "period_end").agg(
        F.count(F.lit(1)).alias("fetches"),
        changed("total_revenue"), changed("gross_profit"), changed("diluted_eps"),
        F.min("fetched_at").alias("first_at"), F.max("fetched_at").alias("last_at"),
    )
    out = grouped.select(
        "stock", "freq", "period_end", "fetches",
        F.coalesce(F.col("total_revenue"), F.lit(False)).alias("revenue_changed"),
        F.coalesce(F.col("gross_profit"), F.lit(False)).alias("gross_changed"),
        F.coalesce(F.col("diluted_eps"), F.lit(False)).alias("eps_changed"),
        "first_at", "last_at",
    )
    return out.where(
        (F.col("fetches") >= 2)
        & (F.col("revenue_changed") | F.col("gross_changed") | F.col("eps_changed"))
    )


def line_item_catalog(lines: DataFrame) -> DataFrame:
    """Statement labels per frequency with their row counts, stocks and missing values."""
    return lines.groupBy("freq", "line_item").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("stock").alias("stocks"),
        F.count(F.when(is_missing(F.col("value")), F.lit(1))).alias("missing"),
    )


def fiscal_year_end_months(lines: DataFrame) -> DataFrame:
    """Calendar months in which each company's fiscal years end."""
    yearly = lines.where(F.col("freq") == "yearly")
    return yearly.groupBy("stock", F.month("period_end").alias("month")).agg(
        F.count_distinct("period_end").alias("periods"),
        F.max("period_end").alias("last_period_end"),
    )


def statement_freshness(lines: DataFrame) -> DataFrame:
    """How current each symbol's statements are, per frequency."""
    return lines.groupBy("stock", "freq").agg(
        F.count_distinct("fetch_no").alias("fetches"),
        F.count_distinct("period_end").alias("periods"),
        F.max("period_end").alias("latest_period_end"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def symbol_coverage(symbols: DataFrame, bars: DataFrame, lines: DataFrame,
                    pages: DataFrame) -> DataFrame:
    """Per watched symbol, which landed data exists, as its fetch status."""
    bar_days = _dated(bars).where(F.col("date").isNotNull()).groupBy("stock").agg(
        F.count_distinct("date").alias("bar_days"))
    periods = lines.groupBy("stock").agg(
        F.count_distinct(F.when(F.col("freq") == "yearly", F.col("period_end"))).alias("yearly_periods"),
        F.count_distinct(F.when(F.col("freq") == "quarterly", F.col("period_end"))).alias("quarterly_periods"),
    )
    page_counts = pages.groupBy("stock").agg(F.count(F.lit(1)).alias("pages"))
    valid = quotes.panel_stocks(pages).withColumn("valid", F.lit(True))
    joined = (
        symbols.join(bar_days, "stock", "left").join(periods, "stock", "left")
        .join(page_counts, "stock", "left").join(valid, "stock", "left")
    )
    counts = {c: F.coalesce(F.col(c), F.lit(0)).cast("long")
              for c in ["bar_days", "yearly_periods", "quarterly_periods", "pages"]}
    positive = [counts[c] > 0 for c in ["bar_days", "yearly_periods", "quarterly_periods"]]
    status = (
        F.when(positive[0] & positive[1] & positive[2], F.lit("ok"))
        .when(~positive[0] & ~positive[1] & ~positive[2], F.lit("empty"))
        .otherwise(F.lit("partial"))
    )
    return joined.select(
        "stock", "pos", *[counts[c].alias(c) for c in ["bar_days", "yearly_periods", "quarterly_periods", "pages"]],
        F.coalesce(F.col("valid"), F.lit(False)).alias("valid"), status.alias("status"),
    )


YEAR_SPAN_DAYS = 320  # a fiscal year's quarters end at most so long before it


def income_reconciliation(yearly: DataFrame, quarterly: DataFrame) -> DataFrame:
    """Each cleaned fiscal year's metrics beside the sum of its quarters, one row per metric.

    With three quarters the difference is what the missing quarter must have been.
    """
    quarters = quarterly.select("stock", F.col("date").alias("quarter"), *(F.col(m).alias(f"q_{m}") for m in METRICS))
    of_year = F.col("quarter").between(F.date_sub("date", YEAR_SPAN_DAYS), F.col("date"))
    years = yearly.select("stock", "date", *METRICS)
    sums = years.join(quarters.withColumnRenamed("stock", "q_stock"), (F.col("stock") == F.col("q_stock")) & of_year, "left").groupBy(
        "stock", "date", *METRICS).agg(*(f(f"q_{m}").alias(f"{k}_{m}") for m in METRICS for k, f in (("n", F.count), ("sum", F.sum))))
    metrics = F.array(*(F.struct(F.lit(m).alias("metric"), F.col(m).alias("year_value"), F.col(f"n_{m}").alias("quarters"),
                                 F.col(f"sum_{m}").alias("total")) for m in METRICS))
    return sums.select("stock", F.col("date").alias("period_end"), F.inline(metrics)).select(
        "stock", "period_end", "metric", "year_value", "quarters", F.round("total", 4).alias("quarters_sum"),
        F.round(F.col("year_value") - F.col("total"), 4).alias("difference"))


# ---------------------------------------------------------------- jobs

def duplicate_bar_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_bar_report(landed.price_bars(spark, tables_dir))


def ohlc_violations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ohlc_violations(landed.price_bars(spark, tables_dir))


def off_calendar_bars_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return off_calendar_bars(landed.price_bars(spark, tables_dir))


def bar_gap_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bar_gap_report(landed.price_bars(spark, tables_dir))


def approx_distinct_symbols_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_symbols_by_month(landed.price_bars(spark, tables_dir))


def parse_bar_timestamps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_bar_timestamps(landed.price_bars(spark, tables_dir))


def restated_periods_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return restated_periods(landed.statement_lines(spark, tables_dir))


def line_item_catalog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_item_catalog(landed.statement_lines(spark, tables_dir))


def fiscal_year_end_months_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fiscal_year_end_months(landed.statement_lines(spark, tables_dir))


def statement_freshness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statement_freshness(landed.statement_lines(spark, tables_dir))


def symbol_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return symbol_coverage(
        watchlist_symbols(spark, tables_dir), landed.price_bars(spark, tables_dir),
        landed.statement_lines(spark, tables_dir), landed.quote_pages(spark, tables_dir))


def income_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return income_reconciliation(cleaning.clean_yearly_income_job(spark, tables_dir),
                                 cleaning.clean_quarterly_income_job(spark, tables_dir))


# ---------------------------------------------------------------- the same results in SQL

_DATED_BARS_SQL = "SELECT *, TRY_CAST(substr(ts, 1, 10) AS DATE) AS date FROM price_bars"

DUPLICATE_BAR_REPORT_SQL = f"""
SELECT stock, date, count(*) AS copies,
       count(DISTINCT (open, high, low, close, volume)) AS versions,
       min(bar_seq) AS first_seq, max(bar_seq) AS last_seq
FROM ({_DATED_BARS_SQL})
GROUP BY stock, date HAVING count(*) > 1
"""

OHLC_VIOLATIONS_SQL = f"""
SELECT bar_seq, stock, date, rule FROM (
  SELECT bar_seq, stock, date,
    CASE WHEN (open IS NULL OR (lower(CAST(open AS VARCHAR)) = 'nan')) AND (high IS NULL OR (lower(CAST(high AS VARCHAR)) = 'nan'))
              AND (low IS NULL OR (lower(CAST(low AS VARCHAR)) = 'nan')) AND (close IS NULL OR (lower(CAST(close AS VARCHAR)) = 'nan')) THEN 'no_prices'
         WHEN (open IS NULL OR (lower(CAST(open AS VARCHAR)) = 'nan')) OR (high IS NULL OR (lower(CAST(high AS VARCHAR)) = 'nan'))
              OR (low IS NULL OR (lower(CAST(low AS VARCHAR)) = 'nan')) OR (close IS NULL OR (lower(CAST(close AS VARCHAR)) = 'nan')) THEN 'partial_prices'
         WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'non_positive'
         WHEN high < low THEN 'high_below_low'
         WHEN open > high OR open < low THEN 'open_outside'
         WHEN close > high OR close < low THEN 'close_outside'
         WHEN volume IS NULL OR (lower(CAST(volume AS VARCHAR)) = 'nan') OR volume < 0 THEN 'bad_volume' END AS rule
  FROM ({_DATED_BARS_SQL}))
WHERE rule IS NOT NULL
"""

OFF_CALENDAR_BARS_SQL = f"""
SELECT bar_seq, stock, date,
       CASE dayofweek(date) WHEN 6 THEN 'Saturday' WHEN 0 THEN 'Sunday' END AS weekday
FROM ({_DATED_BARS_SQL})
WHERE dayofweek(date) IN (0, 6)
"""

BAR_GAP_REPORT_SQL = f"""
WITH b AS (SELECT stock, date FROM ({_DATED_BARS_SQL}) WHERE date IS NOT NULL),
     d AS (SELECT DISTINCT date FROM b),
     s AS (SELECT stock, min(date) AS first_date, max(date) AS last_date,
                  count(DISTINCT date) AS bar_days FROM b GROUP BY stock)
SELECT s.stock, s.first_date, s.last_date, s.bar_days,
       (SELECT count(*) FROM d WHERE d.date BETWEEN s.first_date AND s.last_date) - s.bar_days
         AS missing_days
FROM s
"""

PARSE_BAR_TIMESTAMPS_SQL = r"""
WITH p AS (
  SELECT bar_seq,
         TRY_STRPTIME(substr(ts, 1, 19), '%Y-%m-%d %H:%M:%S') AS lt,
         CASE WHEN substr(ts, 20, 1) = '-' THEN -1 ELSE 1 END
           * (TRY_CAST(substr(ts, 21, 2) AS INTEGER) * 60 + TRY_CAST(substr(ts, 24, 2) AS INTEGER)) AS off,
         regexp_full_match(ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}') AS shaped,
         TRY_CAST(substr(ts, 24, 2) AS INTEGER) AS off_m
  FROM price_bars),
q AS (SELECT *, coalesce(shaped AND lt IS NOT NULL AND off_m < 60, false) AS ok FROM p)
SELECT bar_seq,
       CASE WHEN ok THEN lt END AS local_ts,
       CASE WHEN ok THEN CAST(lt AS DATE) END AS local_date,
       CASE WHEN ok THEN CAST(off AS INTEGER) END AS offset_minutes,
       CASE WHEN ok THEN lt - to_minutes(off) END AS utc_ts,
       NOT ok AS bad
FROM q
"""

RESTATED_PERIODS_SQL = f"""
SELECT stock, freq, period_end, count(*) AS fetches,
       count(DISTINCT total_revenue) + max(CASE WHEN total_revenue IS NULL THEN 1 ELSE 0 END) > 1
         AS revenue_changed,
       count(DISTINCT gross_profit) + max(CASE WHEN gross_profit IS NULL THEN 1 ELSE 0 END) > 1
         AS gross_changed,
       count(DISTINCT diluted_eps) + max(CASE WHEN diluted_eps IS NULL THEN 1 ELSE 0 END) > 1
         AS eps_changed,
       min(fetched_at AT TIME ZONE 'UTC') AS first_at, max(fetched_at AT TIME ZONE 'UTC') AS last_at
FROM ({ingest.STATEMENT_METRICS_SQL})
GROUP BY stock, freq, period_end
HAVING count(*) >= 2 AND (revenue_changed OR gross_changed OR eps_changed)
"""

LINE_ITEM_CATALOG_SQL = """
SELECT freq, line_item, count(*) AS lines, count(DISTINCT stock) AS stocks,
       count(*) FILTER (WHERE value IS NULL OR (lower(CAST(value AS VARCHAR)) = 'nan')) AS missing
FROM statement_lines GROUP BY freq, line_item
"""

FISCAL_YEAR_END_MONTHS_SQL = """
SELECT stock, CAST(month(period_end) AS INTEGER) AS month, count(DISTINCT period_end) AS periods,
       max(period_end) AS last_period_end
FROM statement_lines WHERE freq = 'yearly'
GROUP BY 1, 2
"""

STATEMENT_FRESHNESS_SQL = """
SELECT stock, freq, count(DISTINCT fetch_no) AS fetches, count(DISTINCT period_end) AS periods,
       max(period_end) AS latest_period_end, max(fetched_at AT TIME ZONE 'UTC') AS last_fetched_at
FROM statement_lines GROUP BY stock, freq
"""

INCOME_RECONCILIATION_SQL = f"""
WITH yearly AS ({cleaning.CLEAN_YEARLY_INCOME_SQL}), quarterly AS ({cleaning.CLEAN_QUARTERLY_INCOME_SQL})
""" + " UNION ALL ".join(f"""
SELECT y.stock, y.date AS period_end, '{m}' AS metric, any_value(y.{m}) AS year_value, count(q.{m}) AS quarters,
       round(sum(q.{m}), 4) AS quarters_sum, round(any_value(y.{m}) - sum(q.{m}), 4) AS difference
FROM yearly y LEFT JOIN quarterly q ON q.stock = y.stock AND q.date BETWEEN y.date - {YEAR_SPAN_DAYS} AND y.date
GROUP BY y.stock, y.date""" for m in METRICS)
