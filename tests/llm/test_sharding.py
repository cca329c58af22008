import zlib

from pyspark.sql import functions as F

from tickframe.llm.sharding import permuted, shard, walk_length


def test_permutation_is_one_to_one_and_undone_by_its_inverse(spark):
    for rows in (1, 2, 7, 97, 1000):
        there = walk_length(spark, rows, 5)
        back = walk_length(spark, rows, 5, inverse=True)
        got = (spark.range(rows).withColumn("place", permuted(F.col("id"), rows, 5, there))
               .withColumn("row", permuted(F.col("place"), rows, 5, back, inverse=True)).collect())
        assert sorted(r.place for r in got) == list(range(rows))
        assert all(r.row == r.id for r in got)


def test_shards_are_even_gapless_and_independent_of_storage(spark):
    rows = [(i, f"text é {i}", i) for i in range(200)] + [(None, None, 0)] * 30 + [(5, "text é 5", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, row int")
    got = shard(df, shards=7).collect()
    again = shard(df.repartition(5), shards=7).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, again))
    slots = {}
    for r in got:
        text = "" if r.doc_id is None else f"text é {r.doc_id}"
        assert (r.size, r.text_crc32) == (len(text.encode()) + 8, zlib.crc32(text.encode()))
        assert (r.law, r.grown_shard) == ("rows", None)
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(slots) == list(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_empty_table(spark):
    assert shard(spark.createDataFrame([], "doc_id long, text string")).collect() == []
