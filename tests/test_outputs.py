"""Exports, staging, the daily run and its restart, incremental merges and streaming."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from tickframe.plans import cleaning, incremental
from tickframe.plans.ingest import read_watchlist, watchlist_symbols
from tickframe.sources import landed
from tickframe.streaming import landing

RUN = dt.datetime(2024, 3, 4, 15, 6, 7)


def test_incremental_merges_equal_full_cleaning(spark, sf001, scratch):
    symbols = read_watchlist(landed.watch_symbols(spark, sf001))
    bars = landed.price_bars(spark, sf001)
    for bound in [9000, 12000, 12000, None]:
        incremental.merge_bars(spark, f"{scratch}/bars", bars, symbols, up_to=bound)
    state = incremental.read_bar_state(spark, f"{scratch}/bars")
    full = cleaning.clean_price_history_job(spark, sf001).drop("id", "formatted_date")
    assert state.select(*full.columns).exceptAll(full).count() == 0
    assert full.exceptAll(state.select(*full.columns)).count() == 0
    before = incremental.latest_version(spark, f"{scratch}/bars")
    after = incremental.merge_bars(spark, f"{scratch}/bars", bars, symbols)
    assert before.number == after.number


def test_streaming_landing_equals_batch(spark, sf001, scratch):
    symbols = watchlist_symbols(spark, sf001)
    table, checkpoint = f"{scratch}/table", f"{scratch}/checkpoint"
    landing.run_bar_landing(spark, sf001, table, checkpoint, symbols)
    landing.run_bar_landing(spark, sf001, table, checkpoint, symbols)
    streamed = landing.read_bar_table(spark, table)
    full = cleaning.clean_price_history_job(spark, sf001).drop("id", "formatted_date")
    assert streamed.select(*full.columns).exceptAll(full).count() == 0
    assert full.exceptAll(streamed.select(*full.columns)).count() == 0


def test_late_bar_monitor(spark, sf001):
    got = {r.stock: r for r in landing.streaming_late_bar_monitor_job(spark, sf001).collect()}
    bars = landed.price_bars(spark, sf001)
    counts = {r.stock: r["count"] for r in bars.groupBy("stock").count().collect()}
    assert {s: r.bars for s, r in got.items()} == counts
    assert all(0 <= r.late_bars <= r.bars for r in got.values())


def test_statement_merge_equals_full_cleaning(spark, sf001, scratch):
    symbols = read_watchlist(landed.watch_symbols(spark, sf001))
    lines = landed.statement_lines(spark, sf001)
    for bound in [30, 60, None]:
        incremental.merge_statements(spark, f"{scratch}/st", lines, symbols, up_to=bound)
    state = incremental.read_state(spark, f"{scratch}/st", incremental.STATEMENT_STATE)
    got = state.select("stock", "freq", "period_end", *cleaning.METRICS)
    full = None
    for freq, job in (("yearly", cleaning.clean_yearly_income_job), ("quarterly", cleaning.clean_quarterly_income_job)):
        part = job(spark, sf001).select("stock", F.lit(freq).alias("freq"), F.col("date").alias("period_end"),
                                        *cleaning.METRICS)
        full = part if full is None else full.unionByName(part)
    assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0


def test_streaming_quote_snapshots_equal_cleaned_snapshot(spark, odd):
    streamed = landing.streaming_quote_snapshots_job(spark, odd)
    cleaned = cleaning.clean_quote_snapshot_job(spark, odd)
    cols = ["stock", "date", "market_cap", "pe_ratio", "dividend"]
    a, b = streamed.select(*cols), cleaned.select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_streaming_resumes_when_new_files_land(spark, sf001, scratch):
    """Bars land in two files; the query stops after the first and resumes for the second."""
    from tickframe.plans.ingest import watchlist_symbols as symbols_of

    symbols = symbols_of(spark, sf001)
    bars = landed.price_bars(spark, sf001)
    cut = bars.approxQuantile("bar_seq", [0.5], 0.0)[0]
    folder = f"{scratch}/landed"
    bars.where(F.col("bar_seq") > cut).coalesce(1).write.parquet(f"{folder}/price_bars.parquet/run=2")
    # The later landings arrive first; the earlier half lands after the first run.
    table, checkpoint = f"{scratch}/table", f"{scratch}/checkpoint"
    stream = landing.stream_landed(spark, folder, "price_bars")
    landing.run_updates(landing.bar_landing_updates(stream, symbols), table, checkpoint)
    bars.where(F.col("bar_seq") <= cut).coalesce(1).write.parquet(f"{folder}/price_bars.parquet/run=1")
    stream = landing.stream_landed(spark, folder, "price_bars")
    landing.run_updates(landing.bar_landing_updates(stream, symbols), table, checkpoint)
    streamed = landing.read_bar_table(spark, table)
    full = cleaning.clean_price_history_job(spark, sf001).drop("id", "formatted_date")
    assert streamed.select(*full.columns).exceptAll(full).count() == 0
    assert full.exceptAll(streamed.select(*full.columns)).count() == 0


def test_many_small_landings_share_a_batch(spark, sf001, scratch):
    """Every batch has a fixed cost, so their number must not follow the number of files."""
    from tickframe.sources import storage

    bars = landed.price_bars(spark, sf001).limit(60).repartition(6)
    bars.write.parquet(f"{scratch}/landed/price_bars.parquet")
    stream = landing.stream_landed(spark, f"{scratch}/landed", "price_bars")
    landing.run_updates(landing.late_bar_updates(stream), f"{scratch}/table", f"{scratch}/checkpoint")
    assert [n for n in storage.list_names(spark, f"{scratch}/table") if n.startswith("batch_id")] == ["batch_id=0"]
    assert landing.read_late_table(spark, f"{scratch}/table").agg({"bars": "sum"}).first()[0] == 60
