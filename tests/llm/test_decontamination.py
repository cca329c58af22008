import re
import time

import numpy as np
import pyarrow as pa

from tickframe.llm.decontamination import WindowSet, find_overlap, judged, remove_contaminated, remove_spans
from tickframe.llm.words import words_of

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PHRASE = " ".join(f"w{i}" for i in range(20))
BENCHMARK = [(1, PHRASE), (1, PHRASE), (2, "Short ÉTÉ item"), (3, None), (4, "!!"), (None, "lone"), (5, PHRASE[4:])]
DOCS = [(1, f"x, {PHRASE.upper()}! y", "a"), (2, "short... ÉtÉ\nitem", "b"), (3, "short ÉTÉ, ITEM and more words", "c"),
        (4, None, None), (5, "", "d"), (6, "nothing here", "e"), (7, "lone " + "z " * 30, "f"),
        (8, "q " * 60_000 + PHRASE, "g"), (None, "w1 w2 w3", "h"), (6, "nothing here", "e"),
        (9, " ".join(f"w{i}" for i in range(12)), "i"), (10, "item", "j"), (11, "short", "k")]


def lowered(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(text):
    words, marked, items = lowered(text), set(), set()
    for item, passage in BENCHMARK:
        known = lowered(passage)
        size = min(13, len(known))
        windows = {tuple(known[i:i + size]) for i in range(len(known) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                marked.update(range(i, i + size))
                items.add("" if item is None else str(item))
    return len(words), len(marked), sorted(items), bool(marked) and 20 * len(marked) >= len(words)


def frames(spark):
    return (spark.createDataFrame(DOCS, "doc_id long, text string, item_id string"),
            spark.createDataFrame(BENCHMARK, "item_id long, text string"))


def test_overlap_equals_brute_force_in_one_or_many_blocks(spark):
    docs, benchmark = frames(spark)
    want = sorted(((i, *brute_force(t)) for i, t, _ in DOCS), key=repr)
    for block_bytes in (1 << 20, 40):
        got = judged(find_overlap(docs, benchmark, block_bytes=block_bytes)).collect()
        assert sorted(((r.doc_id, r.overlap_words, r.n_hit, r.overlap_items, r.contaminated) for r in got),
                      key=repr) == want


def test_removal_takes_documents_or_passages(spark):
    docs, benchmark = frames(spark)
    clean = {r.doc_id for r in remove_contaminated(docs, benchmark).collect()}
    assert clean == {4, 5, 6, 7, 8, 9, 10, 11, None}
    texts = {r.doc_id: r.text for r in remove_spans(docs, benchmark).collect()}
    assert texts[1] == "x, ! y" and texts[3] == " and more words" and texts[6] == "nothing here"
    assert texts[4] is None


def test_empty_tables(spark):
    docs, benchmark = frames(spark)
    assert find_overlap(docs.limit(0), benchmark).collect() == []
    assert all(not r.overlap_items for r in find_overlap(docs, benchmark.limit(0)).collect())


def test_a_large_benchmark_fits_a_small_set():
    """Windows of four million made-up words take little time and memory."""
    rng = np.random.default_rng(1)
    items = [(f"i{i}", " ".join(map(str, rng.integers(0, 10**6, 4000)))) for i in range(1000)]
    start = time.process_time()
    found = WindowSet(items, 13)
    assert time.process_time() - start < 60
    arrays = [*found.words, *found.tables.values(), *(a for w in found.windows.values() for a in w)]
    assert sum(a.nbytes for a in arrays) < 5 * sum(len(text) for _, text in items)
    words = words_of(pa.array(["before " + " ".join(items[7][1].split()[50:63]) + " after"]))
    assert [(at, length, [found.names[o] for o in owners]) for at, length, owners in found.hits(words)] == [(1, 13, ["i7"])]
