"""From landed inputs to the numbered staging tables.

* the watchlist file becomes distinct symbols with their first position (``pos``);
* landed bars of watched symbols become the price history, numbered in the order
  (pos, local date, landing sequence);
* landed statement line items are pivoted per provider response and period into the
  yearly and quarterly income tables, numbered by (pos, fetch time, response, period
  newest first).

Positions and ids are gap-free and repeatable: they depend only on the data, never on
partitioning or arrival order inside Spark.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe import schemas
from tickframe.functions.timestamps import local_date
from tickframe.functions.values import nan_to_null
from tickframe.operators.joins import join_checked
from tickframe.operators.numbering import number_rows, partitions_for
from tickframe.plans.tables import store_version
from tickframe.session import work_dir
from tickframe.sources import landed, storage

DEFAULT_START = "2014-01-01"
BLANK_LINE = r"^\s*$"
PRICE_COLUMNS = ["open", "high", "low", "close", "volume"]


# ---------------------------------------------------------------- watchlist

def read_watchlist(watch: DataFrame, partitions: int | None = None) -> DataFrame:
    """Distinct symbols in file order with their 0-based first position.

    Null, empty and white-space-only lines are skipped; other text is kept exactly
    (``'NA'`` is a symbol; ``'ABC '`` and ``'ABC'`` differ); a repeat keeps its first
    position.
    """
    sym = F.col("stock_symbol")
    kept = watch.where(sym.isNotNull() & ~sym.rlike(BLANK_LINE))
    first = kept.groupBy(sym.alias("stock")).agg(F.min("line_no").alias("first_line"))
    return number_rows(first, ["first_line", "stock"], "pos", partitions=partitions).select("stock", "pos")


def watchlist_set(watch: DataFrame) -> DataFrame:
    """The kept symbols without positions, for jobs that only filter by the watchlist."""
    sym = F.col("stock_symbol")
    return watch.where(sym.isNotNull() & ~sym.rlike(BLANK_LINE)).select(sym.alias("stock")).distinct()


def watched_stocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return watchlist_set(landed.watch_symbols(spark, tables_dir))


def watchlist_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The watchlist, checkpointed: it is small and joined by several jobs."""
    work_dir(spark)
    symbols = read_watchlist(landed.watch_symbols(spark, tables_dir),
                             partitions=landed_partitions(spark, tables_dir, "watch_symbols"))
    return symbols.checkpoint(eager=True)


def read_watchlist_csv(spark: SparkSession, path: str) -> DataFrame:
    """The symbols and positions of a watchlist kept as a CSV file; see ``read_watchlist``."""
    return read_watchlist(landed.watchlist_file(spark, path), partitions=1)


def watchlist_rejects(watch: DataFrame, max_len: int = schemas.HISTORY_LIMITS["stock"]) -> DataFrame:
    """Lines that are skipped (``blank``), repeat an earlier line (``repeat``) or are too
    long to stage (``too_long``); the first reason that applies."""
    sym = F.col("stock_symbol")
    w = F.row_number().over(Window.partitionBy("stock_symbol").orderBy("line_no"))
    reason = (
        F.when(sym.isNull() | sym.rlike(BLANK_LINE), F.lit("blank"))
        .when(F.col("_nth") > 1, F.lit("repeat"))
        .when(F.char_length(sym) > max_len, F.lit("too_long"))
    )
    return (
        watch.withColumn("_nth", w)
        .select("line_no", "stock_symbol", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


# ---------------------------------------------------------------- price bars

def _date_range_filter(ts: Column, date: Column, start: str | None, end: str | None) -> Column:
    """Bars whose local date lies in [start, end].

    The string bounds on ``ts`` hold for every well-formed bar time and reach the
    Parquet reader as pushed filters; the exact test on the parsed date decides.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (ts >= F.lit(start)) & (date >= F.lit(start).cast("date"))
    if end is not None:
        after_end = (dt.date.fromisoformat(end) + dt.timedelta(days=1)).isoformat()
        cond = cond & (ts < F.lit(after_end)) & (date <= F.lit(end).cast("date"))
    return cond


def bars_in_range(bars: DataFrame, start: str | None = DEFAULT_START,
                  end: str | None = None) -> DataFrame:
    """Landed bars by local date in [start, end], prices and volume with NaN as null."""
    date = local_date(F.col("ts"))
    return (
        bars.where(_date_range_filter(F.col("ts"), date, start, end))
        .select(
            "bar_seq", "stock", date.alias("date"),
            *[nan_to_null(F.col(c)).alias(c) for c in PRICE_COLUMNS],
        )
    )


def watched_bars(bars: DataFrame, symbols: DataFrame, start: str | None = DEFAULT_START,
                 end: str | None = None) -> DataFrame:
    """The landed bars of watched symbols, with the symbols' positions."""
    return join_checked(bars_in_range(bars, start, end), symbols, "stock")


def price_history(bars: DataFrame, symbols: DataFrame, start: str | None = DEFAULT_START,
                  end: str | None = None, partitions: int | None = None) -> DataFrame:
    """The numbered price table of watched symbols (``stocks_history``).

    ``partitions`` sizes the numbering shuffle (see ``landed_partitions``); by default
    the session's shuffle partitions, merged by adaptive execution when small.
    """
    watched = watched_bars(bars, symbols, start, end)
    numbered = number_rows(watched, ["pos", "date", "bar_seq"], "id", start=0, partitions=partitions)
    return numbered.select("id", "date", *PRICE_COLUMNS, "stock")


# ---------------------------------------------------------------- statements

def _metric_columns() -> list[Column]:
    value = nan_to_null(F.col("value"))
    return [
        F.max(F.when(F.col("line_item") == F.lit(label), value)).alias(column)
        for label, column in schemas.INCOME_METRICS.items()
    ]


def statement_metrics(lines: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """The three metrics per provider response and period, for every landed period.

    A period reporting none of the three labels still gives a row with null metrics.
    Each group holds one response's lines for one period, so groups stay small.
    """
    keys = ["fetch_no", "period_end", "stock", "freq", "fetched_at", *extra_keys]
    return lines.groupBy(*keys).agg(*_metric_columns())


def watched_metrics(lines: DataFrame, symbols: DataFrame, freq: str) -> DataFrame:
    """The metrics of watched symbols at one frequency, with the symbols' positions."""
    watched = join_checked(lines.where(F.col("freq") == freq), symbols, "stock")
    return statement_metrics(watched, extra_keys=("pos",))


def income(lines: DataFrame, symbols: DataFrame, freq: str, partitions: int | None = None) -> DataFrame:
    """The numbered income table of one frequency (``stocks_yearly_income`` or
    ``stocks_quarterly_income``)."""
    numbered = number_rows(
        watched_metrics(lines, symbols, freq), ["pos", "fetched_at", "fetch_no", F.col("period_end").desc()], "id", start=0,
        partitions=partitions,
    )
    return numbered.select(
        "id", F.col("period_end").alias("date"), "gross_profit", "total_revenue", "diluted_eps", "stock"
    )


def statement_periods(lines: DataFrame) -> DataFrame:
    """One row per response and period with a map of all its labels to their values.

    If a label repeats within one response and period, its first line wins.
    """
    entry = F.struct("line_seq", "line_item", nan_to_null(F.col("value")).alias("value"))
    grouped = lines.groupBy("fetch_no", "period_end", "stock", "freq", "fetched_at").agg(
        F.array_sort(F.collect_list(entry)).alias("_lines")
    )
    labels = F.transform(F.col("_lines"), lambda e: e["line_item"])
    first_of_label = F.filter(
        F.col("_lines"),
        lambda e, i: ~F.array_contains(F.slice(labels, 1, i), e["line_item"]),
    )
    items = F.map_from_entries(
        F.transform(first_of_label, lambda e: F.struct(e["line_item"], e["value"]))
    )
    return grouped.select("fetch_no", "period_end", "stock", "freq", "fetched_at", items.alias("items"))


def history_range(bars: DataFrame, start: str | None = DEFAULT_START,
                  end: str | None = None) -> DataFrame:
    """Landed bars of one local-date window, every symbol, repeated landings kept."""
    return bars_in_range(bars, start, end)


def landed_partitions(spark: SparkSession, tables_dir: str, name: str) -> int:
    """Numbering partitions for a job over one landed table, from its stored size."""
    return partitions_for(storage.size_bytes(spark, landed.table_path(tables_dir, name)))


def price_history_from(spark: SparkSession, tables_dir: str, symbols: DataFrame,
                       start: str | None = DEFAULT_START, end: str | None = None) -> DataFrame:
    """``price_history`` over the landed bars, its shuffle sized from their stored size."""
    return price_history(landed.price_bars(spark, tables_dir), symbols, start, end,
                         partitions=landed_partitions(spark, tables_dir, "price_bars"))


def income_from(spark: SparkSession, tables_dir: str, symbols: DataFrame, freq: str) -> DataFrame:
    """``income`` over the landed statement lines, its shuffle sized from their stored size."""
    return income(landed.statement_lines(spark, tables_dir), symbols, freq,
                  partitions=landed_partitions(spark, tables_dir, "statement_lines"))


# ---------------------------------------------------------------- jobs

def read_watchlist_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_watchlist(landed.watch_symbols(spark, tables_dir),
                          partitions=landed_partitions(spark, tables_dir, "watch_symbols"))


def watchlist_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return watchlist_rejects(landed.watch_symbols(spark, tables_dir))


def price_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds the numbered price table and stores it as the newest staged version."""
    df = price_history_from(spark, tables_dir, watchlist_symbols(spark, tables_dir))
    return store_version(spark, df, "stocks_history")


def yearly_income_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = income_from(spark, tables_dir, watchlist_symbols(spark, tables_dir), "yearly")
    return store_version(spark, df, "stocks_yearly_income")


def quarterly_income_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = income_from(spark, tables_dir, watchlist_symbols(spark, tables_dir), "quarterly")
    return store_version(spark, df, "stocks_quarterly_income")


def statement_periods_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statement_periods(landed.statement_lines(spark, tables_dir))


def history_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_range(landed.price_bars(spark, tables_dir))


# ---------------------------------------------------------------- the same results in SQL
# DuckDB statements over the landed tables (registered as views under their names)
# that state what the jobs above return; the tests compare both.  NaN is recognised by
# its text form: DuckDB may fold isnan() away using Parquet statistics, which omit NaN.

WATCHLIST_SQL = r"""
SELECT stock, CAST(row_number() OVER (ORDER BY first_line) - 1 AS BIGINT) AS pos
FROM (SELECT stock_symbol AS stock, min(line_no) AS first_line
      FROM watch_symbols
      WHERE stock_symbol IS NOT NULL AND NOT regexp_matches(stock_symbol, '^\s*$')
      GROUP BY stock_symbol)
"""

WATCHLIST_REJECTS_SQL = r"""
SELECT line_no, stock_symbol, reason FROM (
  SELECT line_no, stock_symbol,
         CASE WHEN stock_symbol IS NULL OR regexp_matches(stock_symbol, '^\s*$') THEN 'blank'
              WHEN row_number() OVER (PARTITION BY stock_symbol ORDER BY line_no) > 1 THEN 'repeat'
              WHEN length(stock_symbol) > 10 THEN 'too_long' END AS reason
  FROM watch_symbols)
WHERE reason IS NOT NULL
"""

LANDED_BARS_SQL = """
SELECT bar_seq, stock, TRY_CAST(substr(ts, 1, 10) AS DATE) AS date,
       CASE WHEN (lower(CAST(open AS VARCHAR)) = 'nan') THEN NULL ELSE open END AS open,
       CASE WHEN (lower(CAST(high AS VARCHAR)) = 'nan') THEN NULL ELSE high END AS high,
       CASE WHEN (lower(CAST(low AS VARCHAR)) = 'nan') THEN NULL ELSE low END AS low,
       CASE WHEN (lower(CAST(close AS VARCHAR)) = 'nan') THEN NULL ELSE close END AS close,
       CASE WHEN (lower(CAST(volume AS VARCHAR)) = 'nan') THEN NULL ELSE volume END AS volume
FROM price_bars
"""

HISTORY_RANGE_SQL = f"""
SELECT * FROM ({LANDED_BARS_SQL}) WHERE date >= DATE '2014-01-01'
"""

PRICE_HISTORY_SQL = f"""
WITH wl AS ({WATCHLIST_SQL}), bars AS ({LANDED_BARS_SQL})
SELECT CAST(row_number() OVER (ORDER BY wl.pos, bars.date, bars.bar_seq) - 1 AS BIGINT) AS id,
       bars.date, bars.open, bars.high, bars.low, bars.close, bars.volume, bars.stock
FROM bars JOIN wl ON bars.stock = wl.stock
WHERE bars.date >= DATE '2014-01-01'
"""

STATEMENT_METRICS_SQL = """
SELECT fetch_no, period_end, stock, freq, fetched_at,
       max(CASE WHEN line_item = 'Gross Profit' AND NOT (lower(CAST(value AS VARCHAR)) = 'nan') THEN value END) AS gross_profit,
       max(CASE WHEN line_item = 'Total Revenue' AND NOT (lower(CAST(value AS VARCHAR)) = 'nan') THEN value END) AS total_revenue,
       max(CASE WHEN line_item = 'Diluted EPS' AND NOT (lower(CAST(value AS VARCHAR)) = 'nan') THEN value END) AS diluted_eps
FROM statement_lines
GROUP BY fetch_no, period_end, stock, freq, fetched_at
"""


def _income_sql(freq: str) -> str:
    return f"""
WITH wl AS ({WATCHLIST_SQL}), m AS ({STATEMENT_METRICS_SQL})
SELECT CAST(row_number() OVER (ORDER BY wl.pos, m.fetched_at, m.fetch_no, m.period_end DESC) - 1
            AS BIGINT) AS id,
       m.period_end AS date, m.gross_profit, m.total_revenue, m.diluted_eps, m.stock
FROM m JOIN wl ON m.stock = wl.stock
WHERE m.freq = '{freq}'
"""


YEARLY_INCOME_SQL = _income_sql("yearly")
QUARTERLY_INCOME_SQL = _income_sql("quarterly")
