import random
from collections import defaultdict

import numpy as np
import pyarrow as pa

from tickframe.llm import near_groups
from tickframe.llm.line_dedup import BANDS, dedup_lines, jaccard, min_hashes, shingle_sets, without_repeated_lines
from tickframe.llm.near_dedup import group_documents, keep_one_per_group, weighted_jaccard, word_weights
from tickframe.llm.near_groups import components

SCHEMA = "doc_id long, text string, root string, kept string"


def grouped(links, items):
    parent = {i: i for i in items}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        parent[max(find(a), find(b))] = min(find(a), find(b))
    out = defaultdict(set)
    for i in items:
        out[find(i)].add(i)
    return sorted(map(sorted, out.values()))


def test_components_equal_union_find(spark):
    rng = random.Random(1)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(40)] + [(100, 101), (101, 102), (102, 103)]
    rows = components(spark.createDataFrame(links, "a long, b long")).collect()
    found = defaultdict(set)
    for r in rows:
        found[r.root].add(r.node)
    real = [(a, b) for a, b in links if a != b]
    assert sorted(map(sorted, found.values())) == grouped(real, {x for link in real for x in link})


def edited(words, rng, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def corpus():
    """Made-up documents: groups of edited copies around originals, and unrelated ones."""
    rng = random.Random(2)
    rows = []
    for group in range(6):
        words = [f"word{rng.randrange(10**5)}" for _ in range(150)]
        for copy in range(8):
            rows.append((len(rows), edited(words, rng, min(copy, 3)), "x", None))
    rows += [(100 + i, " ".join(f"lone{rng.randrange(10**5)}" for _ in range(80)), None, "y") for i in range(20)]
    rows += [(200, None, "", ""), (201, "", "", ""), (202, "two words", "", ""), (203, "two words", "", ""),
             (204, "Two words", "", ""), (None, "w " * 40_000, "", ""), (0, rows[0][1], "x", None)]
    return rows


def test_groups_equal_all_pairs(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows, SCHEMA)
    got = group_documents(docs).collect()
    assert len(got) == len(rows)
    texts = sorted({t or "" for _, t, *_ in rows})
    idf = word_weights(docs.select("text"))
    left, right = zip(*[(a, b) for i, a in enumerate(texts) for b in texts[:i]], strict=True)
    close = weighted_jaccard(idf)(pa.array(left), pa.array(right)) >= 0.8
    want = grouped([p for p, c in zip(zip(left, right, strict=True), close, strict=True) if c], texts)
    by_text = {t: i for i, group in enumerate(want) for t in group}
    expected = defaultdict(set)
    for doc_id, text, *_ in rows:
        expected[by_text[text or ""]].add(doc_id)
    found = defaultdict(set)
    for r in got:
        found[r.keep_id].add(r.doc_id)
    assert sorted(map(repr, map(sorted, (map(str, v) for v in found.values())))) == sorted(
        map(repr, map(sorted, (map(str, v) for v in expected.values()))))
    kept = {r.doc_id for r in keep_one_per_group(docs).collect()}
    assert kept == {r.doc_id for r in got if r.kept}


def test_one_line_of_each_component_stays(spark):
    base = "The committee will publish the full report on its pages next week"
    near = base.replace("next week", "next weeks")
    docs = [(3, f"Intro\n{base}\nmiddle part of the third document, long enough\nIntro", "r", ""),
            (1, f"{near}\nunique text of the first document, long enough", "r", ""),
            (2, f"{base}\n{near}", "r", ""), (4, None, None, None), (5, "", "", ""), (6, "Intro", "", ""),
            (7, f"short\n\n{base}\n{base}", "", "")]
    assert jaccard(pa.array([base]), pa.array([near]))[0] >= 0.8
    df = spark.createDataFrame(docs, SCHEMA)
    got = {r.doc_id: (r.text, r.lines_removed) for r in dedup_lines(df).collect()}
    assert got == {3: ("Intro\nmiddle part of the third document, long enough\nIntro", 1), 1: (docs[1][1], 0),
                   2: ("", 2), 4: (None, 0), 5: ("", 0), 6: ("Intro", 0), 7: ("short\n", 2)}
    assert {r.doc_id for r in without_repeated_lines(df).collect()} == {1, 3, 4, 5, 6, 7}


def removed_by_all_pairs(lines):
    """Numbers of the lines that repeat an earlier one, from every pair that shares a band."""
    keys = min_hashes(pa.array(lines))
    left, right = zip(*[(a, b) for a in range(len(lines)) for b in range(a) if (keys[a] == keys[b]).any()], strict=True)
    close = jaccard(pa.array([lines[a] for a in left]), pa.array([lines[b] for b in right])) >= 0.8
    links = [(a, b) for a, b, c in zip(left, right, close, strict=True) if c]
    return {i for group in grouped(links, range(len(lines))) for i in group[1:]}


def letters(rng, n):
    return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=n))


def removed(spark, lines):
    docs = spark.createDataFrame([(i, line, "", "") for i, line in enumerate(lines)], SCHEMA)
    return {r.doc_id for r in dedup_lines(docs).collect() if r.lines_removed}


def test_pairs_among_lines_of_one_template_are_found(spark):
    """Made-up lines alike at about 0.76, and pairs among them at about 0.83."""
    rng = random.Random(3)
    template, lines = letters(rng, 300), []
    for _ in range(300):
        own = letters(rng, 14)
        lines += [template + own + letters(rng, 32), template + own + letters(rng, 32)]
    want = removed_by_all_pairs(lines)
    assert 250 < len(want) < 350
    assert removed(spark, lines) == want


def test_texts_are_read_once_to_sign_and_once_to_compare(spark):
    """Made-up lines of one template, which need every kind of comparison."""
    rng = random.Random(3)
    template = letters(rng, 300)
    rows = [(i, template + letters(rng, 46)) for i in range(200)]
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    units = spark.createDataFrame(rows, "owner long, text string").mapInArrow(counted, "owner long, text string")
    assert near_groups.similar_groups(units, min_hashes, BANDS, jaccard, shingle_sets, 0.8).count() == len(rows)
    assert read.value == 2 * len(rows)


def test_a_copy_of_one_member_joins_a_large_group(spark):
    """Made-up documents: many copies of one text, and later copies that resemble a single copy each."""
    rng = random.Random(4)
    words = [f"word{rng.randrange(10**5)}" for _ in range(220)]
    copies = [edited(words, rng, 1) for _ in range(400)]
    late = [edited(copy.split(), rng, 4) for copy in copies[:40]]
    texts = [" ".join(words), *copies, *late]
    docs = spark.createDataFrame([(i, text, "", "") for i, text in enumerate(texts)], SCHEMA)
    similarity = weighted_jaccard(word_weights(docs.select("text")))
    assert min(similarity(pa.array(copies), pa.array(texts[:1] * 400))) >= 0.8
    assert min(similarity(pa.array(late), pa.array(copies[:40]))) >= 0.8
    assert {r.keep_id for r in group_documents(docs).collect()} == {0}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert group_documents(empty).collect() == [] and dedup_lines(empty).collect() == []


def test_comparisons_are_cut_by_the_bytes_of_both_texts():
    """Many short texts meet one long text, then an empty one meets another."""
    rows = [(0, 0, True, "x" * 300_000), *((i, 0, False, "short") for i in range(1, 21)), (30, 30, True, "other"), (31, 30, False, "")]
    columns = [pa.array(c) for c in zip(*rows, strict=True)]
    batch = pa.RecordBatch.from_arrays(columns, names=["node", "b", "leads", "text"])
    seen = []

    def similarity(left, right):
        seen.append((len(left), sum(map(len, right.to_pylist()))))
        return np.ones(len(left))

    found = pa.Table.from_batches(near_groups._verify(similarity, 0.8)(iter([batch.slice(0, 9), batch.slice(9)])))
    assert found.to_pydict() == {"a": [*range(1, 21), 31], "b": [0] * 20 + [30]}
    assert max(size for _, size in seen) < 1 << 20
