"""Gap-free numbering: same ids whatever the partitioning, and a hot key spread out."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickframe.operators.numbering import number_rows

KEYS = st.lists(st.tuples(st.integers(0, 5), st.integers(-3, 3)), min_size=0, max_size=60, unique=True)


@settings(max_examples=15, deadline=None)
@given(keys=KEYS, partitions=st.integers(1, 7), start=st.sampled_from([0, 1]))
def test_ids_follow_the_order(spark, keys, partitions, start):
    df = spark.createDataFrame(keys, "a int, b int").repartition(3)
    got = number_rows(df, ["a", F.col("b").desc()], "id", start=start, partitions=partitions).collect()
    expected = sorted(keys, key=lambda k: (k[0], -k[1]))
    assert sorted((r.id, r.a, r.b) for r in got) == [(i + start, a, b) for i, (a, b) in enumerate(expected)]


def test_hot_key_spans_partitions(spark):
    # One key holds most rows; range partitioning on the full order still splits it.
    rows = [("HOT", i) for i in range(3000)] + [(f"S{i}", 0) for i in range(100)]
    df = spark.createDataFrame(rows, "stock string, seq int")
    numbered = number_rows(df, ["stock", "seq"], "id", partitions=8)
    ids = sorted(r.id for r in numbered.collect())
    assert ids == list(range(len(rows)))
    per_part = (df.repartitionByRange(8, "stock", "seq").groupBy(F.spark_partition_id()).count()
                .where(F.col("count") > 0).count())
    assert per_part >= 4
