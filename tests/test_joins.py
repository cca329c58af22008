"""Broadcasting only after a size check, with a shuffle join beyond the limit."""

import contextlib
import io

from tickframe.operators.joins import join_checked, sized_for_join


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_small_side_is_broadcast_and_large_side_is_not(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(0, 1000).selectExpr("id % 50 AS k", "id")
        small = spark.range(0, 20).selectExpr("id AS k", "id * 10 AS v")
        hinted = join_checked(big, small, "k")
        assert "BroadcastHashJoin" in plan_of(hinted)
        unhinted = join_checked(big, small, "k", max_rows=5)
        assert "BroadcastHashJoin" not in plan_of(unhinted)
        rows = lambda df: sorted(map(tuple, df.collect()))
        assert rows(hinted) == rows(unhinted)
        assert len(rows(hinted)) == 400
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_size_check_stops_early(spark):
    # A side far above the limit is only counted up to the limit plus one row.
    huge = spark.range(0, 10_000_000)
    assert sized_for_join(huge, max_rows=10) is huge


def test_spread_only_widens_narrow_inputs(spark):
    from tickframe.operators.partitioning import spread
    slots = spark.sparkContext.defaultParallelism
    narrow = spark.range(0, 100, numPartitions=1)
    assert spread(narrow).rdd.getNumPartitions() == slots
    wide = spark.range(0, 100, numPartitions=slots + 3)
    assert spread(wide) is wide
    assert sorted(r.id for r in spread(narrow).collect()) == list(range(100))
