"""Plan shapes that matter at scale, read from ``explain`` output."""

import contextlib
import io
import re

from pyspark.sql import functions as F

from tickframe.plans import cleaning, ingest, quality, valuation


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_pe_ratios_plan(spark, sf001):
    plan = plan_text(valuation.pe_ratios_for(spark, sf001, "yearly"))
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "ArrowEvalPython", "BatchEvalPython"):
        assert banned not in plan
    # Statements: keep-first dedup limits rows per key before the shuffle.  Bars: only
    # those of month ends are shuffled, by stock and date, after a map-side combine.
    assert plan.count("row_number(), 1, Partial") >= 1
    assert "partial_min_by" in plan
    assert not [b for b in plan.split("\n\n") if re.match(r"\(\d+\) Window\n", b) and "year" in b]
    # The month ends come from a scan of their own that reads two columns.
    assert plan.count("price_bars.parquet") == 2
    # The start date reaches the price scan; the frequency reaches the statement scan.
    assert "GreaterThanOrEqual(ts,2014-01-01)" in plan
    assert "EqualTo(freq,yearly)" in plan
    # Only the needed price columns are read.
    scans = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert "bar_seq:bigint,stock:string,ts:string,high:double,low:double" in scans
    assert "stock:string,ts:string" in scans
    assert not any("volume" in s or "close" in s or "dividends" in s for s in scans)


def test_numbering_partitions_follow_stored_size():
    from tickframe.operators.numbering import TARGET_PARTITION_BYTES, partitions_for
    assert partitions_for(0) == 1
    assert partitions_for(TARGET_PARTITION_BYTES) == 1
    assert partitions_for(TARGET_PARTITION_BYTES + 1) == 2
    assert partitions_for(100 * 1024 ** 4) == 100 * 1024 ** 4 // TARGET_PARTITION_BYTES


def test_a_stored_gigabyte_is_numbered_in_many_partitions():
    from tickframe.operators.numbering import partitions_for
    assert partitions_for(1 << 30) >= 20


def test_numbering_has_no_single_task_window_over_rows(spark, sf001):
    from tickframe.sources import landed
    symbols = ingest.watchlist_symbols(spark, sf001)
    plan = plan_text(ingest.price_history(landed.price_bars(spark, sf001), symbols, partitions=8))
    numbered = ingest.price_history(landed.price_bars(spark, sf001), symbols, partitions=8)
    assert numbered.select(F.spark_partition_id()).distinct().count() > 1
    # Windows without partition keys print two argument lists; they may only run over the
    # per-partition count table (its rows are partitions, not data rows).
    windows = [block for block in plan.split("\n\n") if re.match(r"\(\d+\) Window\n", block)]
    unpartitioned = [b for b in windows if re.search(r"Arguments: \[.*\], \[[^\]]*\]$", b, re.M)
                     and b.count("], [") == 1]
    assert unpartitioned
    assert all("_rows" in block.split("\n")[1] for block in unpartitioned)


def test_market_day_ordinals_use_the_same_numbering(spark, sf001):
    plan = plan_text(quality.bar_gap_report_job(spark, sf001))
    windows = [block for block in plan.split("\n\n") if re.match(r"\(\d+\) Window\n", block)]
    assert windows and all("_rows" in block.split("\n")[1] for block in windows)


def test_reports_aggregate_map_side(spark, sf001):
    for df in (quality.duplicate_bar_report_job(spark, sf001), quality.bar_gap_report_job(spark, sf001),
               quality.restated_periods_job(spark, sf001)):
        plan = plan_text(df)
        assert "partial_" in plan
        assert "CartesianProduct" not in plan


def test_cleaning_dedup_is_partial_before_shuffle(spark, sf001):
    staged = ingest.income_from(spark, sf001, ingest.watchlist_symbols(spark, sf001), "yearly")
    plan = plan_text(cleaning.clean(staged, drop_empty=True))
    assert "row_number(), 1, Partial" in plan


def test_cleaned_prices_and_audit_sort_no_bars(spark, sf001):
    from tickframe.sources import landed
    watched = ingest.watched_bars(landed.price_bars(spark, sf001), ingest.watchlist_symbols(spark, sf001))
    for df in (cleaning.clean_prices(watched), cleaning.row_count_audit({"stocks_history": watched})):
        plan = plan_text(df)
        assert "rangepartitioning" not in plan
        # Whatever is shuffled has been counted per stock and date, or per stock, before.
        assert plan.count("partial_count") >= 1 and "SortAggregate" not in plan
