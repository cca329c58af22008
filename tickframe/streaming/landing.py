"""Streaming jobs over landings as they arrive.

* ``bar_landing``: the cleaned price history kept current from landed bars;
* ``late_bar_monitor``: how late bars land, per symbol;
* ``quote_snapshots``: one quote snapshot per symbol and UTC day from landed pages.

Each is a stateful streaming aggregation (state per key in the state store, progress in
the checkpoint) written in update mode through the idempotent upsert sink, so a stopped
query resumes from its checkpoint without losing or repeating rows.  No watermark is
set: late landings must still be merged, and state stays bounded by the number of keys.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe import schemas
from tickframe.functions.html_panel import last_value, stat_pairs
from tickframe.functions.timestamps import parse_bar_ts, utc_date
from tickframe.functions.values import dashes_to_zero, parse_decimal_text
from tickframe.operators.dedup import keep_first
from tickframe.operators.joins import join_checked
from tickframe.plans import ingest
from tickframe.plans.ingest import DEFAULT_START, watched_stocks
from tickframe.schemas import LABEL_DIVIDEND, LABEL_MARKET_CAP, LABEL_PE_RATIO
from tickframe.session import work_dir
from tickframe.sources import landed, storage
from tickframe.streaming.sinks import read_updates, upsert_writer

BAR_ROW = "stock string, date date, bar_seq bigint, open double, high double, low double, " \
          "close double, volume double"
LATE_ROW = "stock string, bars bigint, late_bars bigint, max_delay_days bigint"
QUOTE_ROW = "stock string, date date, page_seq bigint, market_cap string, pe_ratio double, " \
            "dividend string, fetched_at timestamp"
BATCH_BYTES = 1 << 30  # stored bytes of landed files that one batch takes at most, or one larger file


def stream_landed(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A landed table as a stream of its files, oldest first.

    A batch takes up to ``BATCH_BYTES`` of files, or ``files_per_batch`` files if given.  Every
    batch reads the watchlist, sends it to all executors and commits the state of every
    partition, so many small landings share one.  A table landed as one file is streamed
    from its folder through a file-name filter.
    """
    path = landed.table_path(tables_dir, name)
    reader = spark.readStream.schema(schemas.LANDED[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    if storage.is_dir(spark, path):
        return reader.parquet(path)
    folder, file_name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", file_name).parquet(folder)


def run_updates(query_df: DataFrame, table_path: str, checkpoint: str) -> None:
    query = (
        query_df.writeStream.outputMode("update")
        .foreachBatch(upsert_writer(table_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ---------------------------------------------------------------- bars

def bar_landing_updates(bars: DataFrame, symbols: DataFrame, start: str | None = DEFAULT_START) -> DataFrame:
    """Per (stock, date) of watched bars, the landing with the lowest bar_seq so far.

    ``symbols`` is a static table of watched stocks (for example ``watched_stocks``).
    """
    watched = join_checked(ingest.bars_in_range(bars, start, None), symbols.select("stock"), "stock", "left_semi")
    first = F.min(F.struct("bar_seq", "open", "high", "low", "close", "volume")).alias("b")
    return watched.groupBy("stock", "date").agg(first).select(
        "stock", "date", "b.bar_seq", "b.open", "b.high", "b.low", "b.close", "b.volume")


def read_bar_table(spark: SparkSession, table_path: str) -> DataFrame:
    return keep_first(read_updates(spark, table_path, BAR_ROW), ["stock", "date"], ["bar_seq"])


def run_bar_landing(spark: SparkSession, tables_dir: str, table_path: str, checkpoint: str,
                    symbols: DataFrame) -> None:
    run_updates(bar_landing_updates(stream_landed(spark, tables_dir, "price_bars"), symbols), table_path, checkpoint)


# ---------------------------------------------------------------- late bars

def late_bar_updates(bars: DataFrame, threshold_days: int = 7) -> DataFrame:
    """Per stock: bars, bars landed more than ``threshold_days`` late, and the worst delay.

    A bar's delay is its landing instant minus the instant its time denotes (wall time
    minus offset), in whole days rounded down.
    """
    bar_instant = parse_bar_ts(F.col("ts"))["utc_ts"]
    delay = F.floor(
        (F.unix_micros("fetched_at") - F.unix_micros(bar_instant)) / F.lit(86_400_000_000)
    ).cast("long")
    return bars.select("stock", delay.alias("delay")).groupBy("stock").agg(
        F.count(F.lit(1)).alias("bars"),
        F.count(F.when(F.col("delay") > threshold_days, F.lit(1))).alias("late_bars"),
        F.max("delay").alias("max_delay_days"),
    )


def read_late_table(spark: SparkSession, table_path: str) -> DataFrame:
    # Every column only grows as landings arrive, so the latest value is the largest.
    return read_updates(spark, table_path, LATE_ROW).groupBy("stock").agg(
        F.max("bars").alias("bars"), F.max("late_bars").alias("late_bars"),
        F.max("max_delay_days").alias("max_delay_days"))


# ---------------------------------------------------------------- quotes

def quote_snapshot_updates(pages: DataFrame, symbols: DataFrame) -> DataFrame:
    """Per watched (stock, UTC date), the earliest good page's statistics so far."""
    good = join_checked(pages.where(F.col("status") == 200), symbols.select("stock"), "stock", "left_semi")
    parsed = good.select("stock", "fetched_at", "page_seq", stat_pairs(F.col("html")).alias("pairs")) \
        .where(F.col("pairs").isNotNull())
    pe_text = last_value(F.col("pairs"), LABEL_PE_RATIO)
    stats = parsed.select(
        "stock", utc_date(F.col("fetched_at")).alias("date"), "fetched_at", "page_seq",
        F.coalesce(last_value(F.col("pairs"), LABEL_MARKET_CAP), F.lit("0")).alias("market_cap"),
        F.when(pe_text.isNull(), F.lit(0.0)).otherwise(parse_decimal_text(pe_text)).alias("pe_ratio"),
        F.coalesce(dashes_to_zero(last_value(F.col("pairs"), LABEL_DIVIDEND)), F.lit("0")).alias("dividend"),
    )
    first = F.min(F.struct("fetched_at", "page_seq", "market_cap", "pe_ratio", "dividend")).alias("q")
    return stats.groupBy("stock", "date").agg(first).select(
        "stock", "date", "q.page_seq", "q.market_cap", "q.pe_ratio", "q.dividend", "q.fetched_at")


def read_quote_table(spark: SparkSession, table_path: str) -> DataFrame:
    rows = read_updates(spark, table_path, QUOTE_ROW)
    return keep_first(rows, ["stock", "date"], ["fetched_at", "page_seq"]).drop("fetched_at")


# ---------------------------------------------------------------- jobs

def _folders(spark: SparkSession, job: str) -> tuple[str, str]:
    root = f"{work_dir(spark)}/{job}/{uuid.uuid4().hex}"
    return f"{root}/table", f"{root}/checkpoint"


def streaming_bar_landing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    symbols = watched_stocks(spark, tables_dir)
    table, checkpoint = _folders(spark, "streaming_bar_landing")
    run_bar_landing(spark, tables_dir, table, checkpoint, symbols)
    return read_bar_table(spark, table)


def streaming_late_bar_monitor_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, checkpoint = _folders(spark, "streaming_late_bar_monitor")
    run_updates(late_bar_updates(stream_landed(spark, tables_dir, "price_bars")), table, checkpoint)
    return read_late_table(spark, table)


def streaming_quote_snapshots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    symbols = watched_stocks(spark, tables_dir)
    table, checkpoint = _folders(spark, "streaming_quote_snapshots")
    run_updates(quote_snapshot_updates(stream_landed(spark, tables_dir, "quote_pages"), symbols), table, checkpoint)
    return read_quote_table(spark, table)


# ---------------------------------------------------------------- the same results in SQL

LATE_BAR_MONITOR_SQL = """
WITH d AS (
  SELECT stock,
         CAST(floor((epoch_us(fetched_at) - epoch_us(strptime(ts, '%Y-%m-%d %H:%M:%S%z')))
                    / 86400000000.0) AS BIGINT) AS delay
  FROM price_bars)
SELECT stock, count(*) AS bars, count(*) FILTER (WHERE delay > 7) AS late_bars,
       max(delay) AS max_delay_days
FROM d GROUP BY stock
"""
