import random
import re

import numpy as np
import pytest
import xxhash

from tickframe.llm.near_groups import components
from tickframe.llm.simhash import _errors, close_links, fingerprint, group_fingerprints, segment_codewords, simhash_job


def plain_fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_components(prints):
    """The smallest member that is reachable from each fingerprint, by comparing all pairs."""
    prints = np.array(sorted(prints), np.int64)
    root = np.arange(len(prints))
    for i, p in enumerate(prints):
        for j in np.flatnonzero(np.bitwise_count((prints ^ p).view(np.uint64)) <= 3):
            a, b = root[i], root[j]
            root[root == max(a, b)] = min(a, b)
    return {int(p): int(prints[r]) for p, r in zip(prints, root, strict=True)}


@pytest.mark.parametrize("text", ["", " \t\n", "One", "one  TWO", "Ärger mit ÄÖ\x0bLEERzeichen\x1cund mehr", "a b c a b c a b c",
                                  "word " * 70_000 + "end"])
def test_fingerprint(text):
    assert fingerprint(text.encode()) == plain_fingerprint(text)


def test_words_one_bit_apart_meet():
    errors = _errors()
    words = np.random.default_rng(1).integers(0, 1 << 23, 3000)
    near = segment_codewords(words, errors)
    for bit in range(23):
        nearest = segment_codewords(words ^ (1 << bit), errors)[:, :1]
        assert (near == nearest).any(1).all()
    assert (near == near[:, :1]).all(1).mean() < 0.2  # the others have six different codewords


def flipped(value, rng, most):
    for bit in rng.sample(range(64), rng.randrange(most + 1)):
        value ^= 1 << bit
    return value - (1 << 64) if value >> 63 else value


@pytest.mark.parametrize("crowd", [2, 64])
def test_links_connect_what_all_pairs_connect(spark, crowd):
    """Chains, a dense cloud around one value, and unrelated values."""
    rng = random.Random(crowd)
    prints = {flipped(rng.getrandbits(64), rng, 0) for _ in range(300)}
    cloud = rng.getrandbits(64)
    prints |= {flipped(cloud, rng, 3) for _ in range(150)}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(4):
            prints.add(flipped(value, rng, 0))
            value = flipped(value, rng, 4) % (1 << 64)
    table = spark.createDataFrame([(p,) for p in prints], "print long")
    links = close_links(table, crowd)
    assert all(bin((r.a ^ r.b) % (1 << 64)).count("1") <= 3 for r in links.collect())
    roots = {r.node: r.root for r in components(links).collect()}
    expected = plain_components(prints)
    groups = {}
    for p in prints:
        groups.setdefault(roots.get(p, p), set()).add(expected[p])
    assert len(groups) == len(set(expected.values())) and all(len(g) == 1 for g in groups.values())


def test_lookups_are_never_gathered_for_a_broadcast(spark, scratch):
    """Stored fingerprints are small enough for one, but each is looked up under up to 60 keys."""
    spark.range(1000).selectExpr("xxhash64(id) AS print").write.parquet(f"{scratch}/prints")
    plan = close_links(spark.read.parquet(f"{scratch}/prints"))._jdf.queryExecution().executedPlan().toString().split("\n")
    depth = [re.search(r"\w", line).start() if line.strip() else 0 for line in plan]
    assert any("SortMergeJoin" in line for line in plan)
    for i, line in enumerate(plan):
        if "BroadcastExchange" in line:
            below = next((j for j in range(i + 1, len(plan)) if depth[j] <= depth[i]), len(plan))
            assert not any("MapInArrow" in x for x in plan[i:below])


def test_odd_rows(spark):
    rows = [(4, "Same text here now"), (2, "same TEXT here\nnow"), (2, "same TEXT here\nnow"), (9, None), (7, ""), (8, " \t"),
            (None, "same text here now"), (None, "nothing like the others"), (5, "alone among all of these")]
    table = spark.createDataFrame([(*r, "made up", 1) for r in rows], "doc_id long, text string, print string, root int")
    found = sorted(map(tuple, group_fingerprints(table).select("doc_id", "component_id").collect()), key=str)
    assert found == sorted([(4, 2), (2, 2), (2, 2), (9, 7), (7, 7), (8, 7), (None, 2), (None, None), (5, 5)], key=str)
    assert group_fingerprints(table.limit(0)).count() == 0


def test_job_equals_all_pairs(spark, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    signed = {r.doc_id: flipped(plain_fingerprint(r.text), random.Random(0), 0) for r in table}
    roots = plain_components(set(signed.values()))
    smallest = {}
    for doc_id, value in sorted(signed.items()):
        smallest.setdefault(roots[value], doc_id)
    expected = sorted((i, f"{v % (1 << 64):016x}", smallest[roots[v]]) for i, v in signed.items())
    assert sorted(map(tuple, simhash_job(spark, sf001).collect())) == expected
