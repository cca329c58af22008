"""Merging landed rows run by run: interrupted versions, months read, compaction."""

import os

import pytest

from tickframe import schemas
from tickframe.plans import incremental
from tickframe.sources import storage


def bars(spark, rows):
    """Made-up bars from (bar_seq, stock, day)."""
    return spark.createDataFrame(
        [(seq, stock, f"{day} 09:30:00-05:00", 1.0, 2.0, 0.5, float(seq), 10.0, 0.0, 0.0, None) for seq, stock, day in rows],
        schemas.PRICE_BARS)


def only_markers(version):
    """Leave a version's marks but not its data, as if copying had stopped."""
    data = f"{version}/data"
    for folder, _, files in os.walk(data):
        for name in files:
            os.remove(os.path.join(folder, name))


@pytest.fixture()
def watched(spark):
    return spark.createDataFrame([("AAA",), ("BBB",)], "stock string")


def closes(df):
    return {(r.stock, str(r.date)): r.close for r in df.collect()}


def test_interrupted_price_version_is_written_again(spark, watched, scratch):
    landed = bars(spark, [(1, "AAA", "2024-01-30"), (2, "AAA", "2024-02-01"), (3, "BBB", "2024-02-01"), (4, "AAA", "2024-02-01")])
    incremental.merge_bars(spark, scratch, landed, watched, up_to=1)
    version = incremental.merge_bars(spark, scratch, landed, watched)
    complete = closes(incremental.read_bar_state(spark, scratch))
    assert complete == {("AAA", "2024-01-30"): 1, ("AAA", "2024-02-01"): 2, ("BBB", "2024-02-01"): 3}
    only_markers(version.path)
    assert incremental.latest_version(spark, scratch).watermark == 1
    incremental.merge_bars(spark, scratch, landed, watched)
    assert closes(incremental.read_bar_state(spark, scratch)) == complete


def test_interrupted_statement_version_is_written_again(spark, watched, scratch):
    rows = [(i, i, "AAA", "yearly", f"202{i}-12-31", "Diluted EPS", float(i), "2024-01-01 00:00:00") for i in range(1, 4)]
    lines = spark.createDataFrame(rows, "line_seq long, fetch_no long, stock string, freq string, period_end string, "
                                        "line_item string, value double, fetched_at string")
    lines = lines.withColumns({"period_end": lines.period_end.cast("date"), "fetched_at": lines.fetched_at.cast("timestamp")})
    incremental.merge_statements(spark, scratch, lines, watched, up_to=2)
    version = incremental.merge_statements(spark, scratch, lines, watched)
    only_markers(version.path)
    assert incremental.read_state(spark, scratch, incremental.STATEMENT_STATE).count() == 2
    incremental.merge_statements(spark, scratch, lines, watched)
    assert incremental.read_state(spark, scratch, incremental.STATEMENT_STATE).count() == 3


def test_a_run_reads_only_the_months_of_its_batch(spark, watched, scratch):
    landed = bars(spark, [(1, "AAA", "2024-01-30"), (2, "AAA", "2024-02-01"), (3, "BBB", "2024-03-01")])
    incremental.merge_bars(spark, scratch, landed, watched)
    assert len(incremental.read_bar_state(spark, scratch).inputFiles()) == 3
    february = incremental.read_bar_state(spark, scratch, ["2024-02"])
    assert closes(february) == {("AAA", "2024-02-01"): 2}
    plan = february._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan and "2024-02" in plan


def test_compaction_changes_no_row(spark, watched, scratch):
    landed = bars(spark, [(i, "AAA", f"2024-01-{i + 9}") for i in range(1, 7)])
    for bound in range(1, 7):
        incremental.merge_bars(spark, scratch, landed, watched, up_to=bound, compact_after=3)
    state = incremental.read_bar_state(spark, scratch)
    assert closes(state) == {("AAA", f"2024-01-{i + 9}"): i for i in range(1, 7)}
    assert len({f.split("version=")[1][:8] for f in state.inputFiles()}) < 4
    assert incremental.latest_version(spark, scratch).watermark == 6
    assert len([n for n in storage.list_names(spark, scratch) if n.startswith("version=")]) == 7
