"""Incremental upserts of newly landed data into the cleaned tables.

State lives in a folder of numbered versions, each published atomically together with
its watermark (the highest landing sequence merged).  A run merges the landed rows above
the latest watermark and publishes the next version.  Merging keeps, per key, the
earliest landing, so the result is the same however the landings are split into runs,
and a rerun of a finished run finds nothing new.

Prices are append-only: every bar above the watermark landed after every stored bar, so
it can only add a (stock, date) not stored yet.  A run therefore writes just the new
keys, and the state is the union of all versions since the last compaction.  The stored
bars lie in one folder per month, and a run reads only the months that its batch touches.
After ``COMPACT_AFTER`` versions all rows are written together as one new version.
Statements can be restated by a later response with an earlier fetch time, so their
versions hold the whole merged table, and so do those of the smaller quote snapshots.

When the watchlist changes, ``change_bars`` and ``change_rows`` bring a state to the new
symbols: added ones get everything that landed up to the watermark, and removed ones go.
A price version then only names the removed symbols, whose earlier rows no longer count.
The rows themselves tell which symbols a state holds, so a change that was interrupted is
finished by the next one.

A version counts only when it is complete.  One that was interrupted while its files were
copied is ignored, its watermark included, and the next run writes it again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions.timestamps import local_date
from tickframe.operators.dedup import keep_first
from tickframe.operators.joins import join_checked, sized_for_join
from tickframe.plans import cleaning, ingest, quotes
from tickframe.plans.ingest import DEFAULT_START, watched_stocks
from tickframe.session import work_dir
from tickframe.sources import landed, storage

BAR_STATE = "stock string, date date, bar_seq bigint, open double, high double, low double, " \
            "close double, volume double"
STATEMENT_STATE = "stock string, freq string, period_end date, fetch_no bigint, fetched_at timestamp, " \
                  "gross_profit double, total_revenue double, diluted_eps double"
QUOTE_STATE = "stock string, date date, fetched_at timestamp, page_seq bigint, market_cap string, " \
              "pe_ratio double, dividend string"
VERSION_PREFIX = "version="

BASE_MARK = "_BASE"  # lies in a version that holds the rows of all versions before it
REMOVED = "removed"  # table in a version: symbols whose rows in all versions before it no longer count
COMPACT_AFTER = 30


@dataclass
class StateVersion:
    number: int
    watermark: int | None
    path: str | None


def _versions(spark: SparkSession, state_dir: str) -> Iterator[tuple[int, str]]:
    """Number and path of the complete versions, newest first."""
    for name in reversed(storage.list_names(spark, state_dir)):
        path = f"{state_dir.rstrip('/')}/{name}"
        if name.startswith(VERSION_PREFIX) and storage.finished(spark, path):
            yield int(name[len(VERSION_PREFIX):]), path


def latest_version(spark: SparkSession, state_dir: str) -> StateVersion:
    number, path = next(_versions(spark, state_dir), (0, None))
    text = storage.read_text(spark, f"{path}/_WATERMARK") if path else None
    return StateVersion(number, int(text) if text else None, path)


def _live_paths(spark: SparkSession, state_dir: str) -> list[str]:
    """The versions that make up an append-only state: the newest ones back to a compacted one."""
    paths = []
    for _, path in _versions(spark, state_dir):
        paths.append(path)
        if storage.exists(spark, f"{path}/{BASE_MARK}"):
            break
    return paths


def _write_version(spark: SparkSession, state_dir: str, number: int, rows: DataFrame, watermark: int,
                   by_month: bool, base: bool = False, removed: DataFrame | None = None) -> None:
    def write(tmp: str) -> None:
        if by_month:
            # Rebalancing gives each month few files, and several tasks to a large one.
            monthly = rows.withColumn("month", _month(F.col("date"))).hint("rebalance", "month")
            monthly.write.partitionBy("month").parquet(f"{tmp}/data")
        else:
            rows.write.parquet(f"{tmp}/data")
        if removed is not None:
            removed.write.parquet(f"{tmp}/{REMOVED}")
        storage.write_text(spark, f"{tmp}/_WATERMARK", str(watermark))
        if base:
            storage.write_text(spark, f"{tmp}/{BASE_MARK}", "")

    storage.publish(spark, f"{state_dir.rstrip('/')}/{VERSION_PREFIX}{number:08d}", write)


def _month(date: Column) -> Column:
    return F.date_format(date, "yyyy-MM")


def read_state(spark: SparkSession, state_dir: str, schema: str) -> DataFrame:
    """The merged table of a state whose versions are whole tables."""
    latest = latest_version(spark, state_dir).path
    return spark.read.schema(schema).parquet(f"{latest}/data") if latest else spark.createDataFrame([], schema)


def read_bar_state(spark: SparkSession, state_dir: str, months: list[str] | None = None) -> DataFrame:
    """The merged prices, or only those of some ``months`` (yyyy-MM), whose folders alone are then read."""
    reader = spark.read.schema(f"{BAR_STATE}, month string")
    versions, removed = [], None
    for path in _live_paths(spark, state_dir):
        rows = reader.parquet(f"{path}/data")
        versions.append(rows if removed is None else rows.join(removed, "stock", "left_anti"))
        if storage.exists(spark, f"{path}/{REMOVED}"):
            newly = spark.read.schema("stock string").parquet(f"{path}/{REMOVED}")
            removed = sized_for_join(newly if removed is None else newly.union(removed).distinct())
    if not versions:
        return spark.createDataFrame([], BAR_STATE)
    state = reduce(DataFrame.union, versions)
    return (state if months is None else state.where(F.col("month").isin(months))).drop("month")


def _batch(rows: DataFrame, seq_col: str, watermark: int | None, up_to: int | None) -> DataFrame:
    if watermark is not None:
        rows = rows.where(F.col(seq_col) > F.lit(watermark))
    return rows if up_to is None else rows.where(F.col(seq_col) <= F.lit(up_to))


def _first_bars(watched: DataFrame) -> DataFrame:
    return keep_first(watched, ["stock", "date"], ["bar_seq"]).select("stock", "date", "bar_seq", *ingest.PRICE_COLUMNS)


def merge_bars(spark: SparkSession, state_dir: str, bars: DataFrame, symbols: DataFrame,
               up_to: int | None = None, start: str | None = DEFAULT_START,
               compact_after: int = COMPACT_AFTER) -> StateVersion:
    """Merge landed bars above the watermark (up to ``up_to``) into the price state."""
    current = latest_version(spark, state_dir)
    batch = _batch(bars, "bar_seq", current.watermark, up_to)
    # One row: the months of a batch are at most the calendar months of the history.
    seen = batch.agg(F.max("bar_seq").alias("mark"), F.collect_set(_month(local_date(F.col("ts")))).alias("months")).first()
    if seen.mark is None:
        return current
    first = _first_bars(join_checked(ingest.bars_in_range(batch, start, None), symbols, "stock", "left_semi"))
    stored = read_bar_state(spark, state_dir, seen.months).select("stock", "date")
    _write_version(spark, state_dir, current.number + 1, first.join(stored, ["stock", "date"], "left_anti"), seen.mark, True)
    if len(_live_paths(spark, state_dir)) > compact_after:
        compact_bars(spark, state_dir)
    return latest_version(spark, state_dir)


def compact_bars(spark: SparkSession, state_dir: str) -> None:
    """Write all rows of the price state as one version, with the watermark of the newest."""
    current = latest_version(spark, state_dir)
    if current.path:
        _write_version(spark, state_dir, current.number + 1, read_bar_state(spark, state_dir), current.watermark, True, base=True)


def change_bars(spark: SparkSession, state_dir: str, bars: DataFrame, symbols: DataFrame,
                start: str | None = DEFAULT_START) -> StateVersion:
    """Bring the price state to the watchlist ``symbols``; rows of symbols that stay are not written again."""
    current = latest_version(spark, state_dir)
    if current.watermark is None:
        return current
    gone, added = _differences(read_bar_state(spark, state_dir), symbols)
    landed_before = ingest.bars_in_range(_batch(bars, "bar_seq", None, current.watermark), start, None)
    history = join_checked(landed_before, added, "stock", "left_semi")
    if gone.isEmpty() and (added.isEmpty() or history.isEmpty()):
        return current
    _write_version(spark, state_dir, current.number + 1, _first_bars(history), current.watermark, True, removed=gone)
    return latest_version(spark, state_dir)


def _differences(state: DataFrame, symbols: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Symbols with rows in a state that are not watched, and watched ones without rows."""
    work_dir(state.sparkSession)
    held = state.select("stock").distinct().checkpoint()
    return held.join(symbols, "stock", "left_anti"), symbols.select("stock").join(held, "stock", "left_anti")


@dataclass(frozen=True)
class WholeState:
    """A state whose versions hold the whole table: per key, the first row in ``order``."""

    schema: str
    sequence: str  # the landed column that the watermark counts
    keys: list[str]
    order: list[str]
    rows: Callable[[DataFrame, DataFrame], DataFrame]  # from landed rows and watched symbols


def _statement_rows(lines: DataFrame, symbols: DataFrame) -> DataFrame:
    metrics = ingest.statement_metrics(join_checked(lines, symbols, "stock", "left_semi"))
    return cleaning.drop_empty_metrics(metrics).select(
        "stock", "freq", "period_end", "fetch_no", "fetched_at", *cleaning.METRICS)


def _quote_rows(pages: DataFrame, symbols: DataFrame) -> DataFrame:
    # Only one symbol's pages compete for a date, so its position does not matter.
    anywhere = symbols.select("stock", F.lit(0).alias("pos"))
    return quotes.panel_statistics(quotes.watched_panels(pages, anywhere), anywhere).drop("pos")


STATEMENTS = WholeState(STATEMENT_STATE, "fetch_no", ["stock", "freq", "period_end"], ["fetched_at", "fetch_no"], _statement_rows)
QUOTES = WholeState(QUOTE_STATE, "page_seq", ["stock", "date"], ["fetched_at", "page_seq"], _quote_rows)


def merge_rows(spark: SparkSession, state_dir: str, kind: WholeState, rows: DataFrame, symbols: DataFrame,
               up_to: int | None = None) -> StateVersion:
    """Merge landed rows above the watermark (up to ``up_to``) into a state of whole tables."""
    current = latest_version(spark, state_dir)
    batch = _batch(rows, kind.sequence, current.watermark, up_to)
    mark = batch.agg(F.max(kind.sequence)).first()[0]
    if mark is None:
        return current
    merged = read_state(spark, state_dir, kind.schema).unionByName(kind.rows(batch, symbols))
    _write_version(spark, state_dir, current.number + 1, keep_first(merged, kind.keys, kind.order), mark, False)
    return latest_version(spark, state_dir)


def merge_statements(spark: SparkSession, state_dir: str, lines: DataFrame, symbols: DataFrame,
                     up_to: int | None = None) -> StateVersion:
    """Merge landed responses above the fetch watermark into the income state."""
    return merge_rows(spark, state_dir, STATEMENTS, lines, symbols, up_to)


def change_rows(spark: SparkSession, state_dir: str, kind: WholeState, rows: DataFrame, symbols: DataFrame) -> StateVersion:
    """Bring a state of whole tables to the watchlist ``symbols``; rows of symbols that stay are copied as they are."""
    current = latest_version(spark, state_dir)
    if current.watermark is None:
        return current
    state = read_state(spark, state_dir, kind.schema)
    gone, added = _differences(state, symbols)
    # A symbol without rows can have landed pages or responses that give none, so the rows decide.
    history = keep_first(kind.rows(_batch(rows, kind.sequence, None, current.watermark), added), kind.keys, kind.order).checkpoint()
    if gone.isEmpty() and history.isEmpty():
        return current
    kept = state.join(sized_for_join(gone), "stock", "left_anti")
    _write_version(spark, state_dir, current.number + 1, kept.unionByName(history), current.watermark, False)
    return latest_version(spark, state_dir)


def split_points(df: DataFrame, column: str, runs: int) -> list[int]:
    """Landing-sequence bounds that split the rows into about ``runs`` runs."""
    probs = [i / runs for i in range(1, runs)]
    return sorted({int(v) for v in df.approxQuantile(column, probs, 0.01)})


# ---------------------------------------------------------------- jobs

def incremental_price_merge_job(spark: SparkSession, tables_dir: str, runs: int = 3) -> DataFrame:
    """Merges all landed bars in several runs and returns the resulting state."""
    symbols = watched_stocks(spark, tables_dir)
    bars = landed.price_bars(spark, tables_dir)
    state_dir = f"{work_dir(spark)}/incremental_price_merge/{uuid.uuid4().hex}"
    for bound in [*split_points(bars, "bar_seq", runs), None]:
        merge_bars(spark, state_dir, bars, symbols, up_to=bound)
    return read_bar_state(spark, state_dir)


def incremental_statement_merge_job(spark: SparkSession, tables_dir: str, runs: int = 3) -> DataFrame:
    symbols = watched_stocks(spark, tables_dir)
    lines = landed.statement_lines(spark, tables_dir)
    state_dir = f"{work_dir(spark)}/incremental_statement_merge/{uuid.uuid4().hex}"
    for bound in [*split_points(lines, "fetch_no", runs), None]:
        merge_statements(spark, state_dir, lines, symbols, up_to=bound)
    return read_state(spark, state_dir, STATEMENT_STATE).drop("fetched_at")


# ---------------------------------------------------------------- the same results in SQL
# Whatever the split into runs, the merged state is the first landing per key.

PRICE_STATE_SQL = f"""
WITH wl AS ({ingest.WATCHLIST_SQL}), bars AS ({ingest.LANDED_BARS_SQL})
SELECT bars.stock, bars.date, bars.bar_seq, bars.open, bars.high, bars.low, bars.close, bars.volume
FROM bars JOIN wl ON bars.stock = wl.stock
WHERE bars.date >= DATE '2014-01-01'
QUALIFY row_number() OVER (PARTITION BY bars.stock, bars.date ORDER BY bars.bar_seq) = 1
"""

STATEMENT_STATE_SQL = f"""
WITH wl AS ({ingest.WATCHLIST_SQL}), m AS ({ingest.STATEMENT_METRICS_SQL})
SELECT m.stock, m.freq, m.period_end, m.fetch_no, m.gross_profit, m.total_revenue, m.diluted_eps
FROM m JOIN wl ON m.stock = wl.stock
WHERE coalesce(m.gross_profit, m.total_revenue, m.diluted_eps) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY m.stock, m.freq, m.period_end ORDER BY m.fetched_at, m.fetch_no) = 1
"""
