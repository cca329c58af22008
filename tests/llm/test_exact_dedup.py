import hashlib
from collections import defaultdict

from tickframe.llm.exact_dedup import directory, exact_groups

SCHEMA = "doc_id long, text string, hash string, bucket int"


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[lowered(text)].append(doc_id)
    out = []
    for doc_id, text, *_ in rows:
        ids = groups[lowered(text)]
        keep = max((i for i in ids if i is not None), default=None)
        out.append((doc_id, keep, len(ids), doc_id == keep,
                    hashlib.sha256(lowered(text).encode()).hexdigest()))
    return sorted(out, key=repr)


ROWS = [(1, "Same text", "x", 1), (2, "same TEXT", "y", 2), (3, "other", None, None), (4, None, "", 0),
        (5, "", "", 0), (None, "lone", "", 0), (6, "ÄB", "", 0), (7, "äB", "", 0), (8, "Äb", "", 0),
        (9, "long " * 50_000, "", 0), (10, "LONG " * 50_000, "", 0), (3, "other", None, None)] + [
            (100 + i, "hot", "", 0) for i in range(40)] + [(200 + i, f"text {i}", "", 0) for i in range(40)]


def test_equal_texts_keep_the_largest_id(spark):
    got = exact_groups(spark.createDataFrame(ROWS, SCHEMA))
    assert sorted((tuple(r) for r in got.collect()), key=repr) == expected(ROWS)


def test_colliding_hashes_are_told_apart_by_their_bytes(spark):
    got = exact_groups(spark.createDataFrame(ROWS, SCHEMA), bucket_slots=2, first_bits=1, most_bits=6,
                       hash_bits=3)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == expected(ROWS)


def test_empty_table(spark):
    assert exact_groups(spark.createDataFrame([], SCHEMA)).collect() == []


def test_overfull_buckets_split_on_the_next_bit(spark):
    slots = spark.range(1000).selectExpr("shiftleft(id % 8, 58) as hash")  # all in the first eighth
    rows = directory(slots, bucket_slots=250, first_bits=1, most_bits=6).collect()
    assert {r.entry: bin(r.bucket) for r in rows} == {i: bin(0b100000 + i // 2) for i in range(8)}
