"""Groups of similar texts: banded signatures, verified links, connected components.

The work runs on distinct texts, so thousands of copies count once.  Texts that share a
band meet in a bucket.  First the members of a bucket are compared with one pivot, the
member that meets most others over all its buckets: among edited copies that is the text
they were made from, which is closer to each copy than copies are to one another.  Most
buckets then hold a single group and are done.  In the others every two members of
different groups are compared: pair by pair in small buckets, and in larger ones part by
part, where one matrix product compares all texts of two parts.
Only links whose exact similarity reaches the threshold count, and groups are their
connected components, found by repeated contraction.  Two similar texts that share a
band thus always end in one group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm.tables import stored
from tickframe.llm.words import mix, ranges, slices, utf8
from tickframe.operators.joins import NARROW_ROWS, sized_for_join
from tickframe.session import ship_package

LISTED = 8  # members up to which a bucket lists its pairs
PART = 256  # texts in a part of a larger bucket; a text counts once more per 16 KB
_COLUMNS = 4096

# signature(texts) -> (rows, bands) 64-bit keys, 0 where a text has no such band.
Signature = Callable[[pa.Array], np.ndarray]
# similarity(texts, other texts) -> one value from 0 to 1 per row.
Similarity = Callable[[pa.Array, pa.Array], np.ndarray]
# bags(texts) -> (text index, item, weight), where no text has an item twice.  The weight two
# texts share, divided by the weight of all their items, is their similarity.
Bags = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]


def text_keys(text: Column) -> dict[str, Column]:
    """Two independent 64-bit hashes that stand for a text."""
    return {"h1": F.xxhash64(text), "h2": F.xxhash64(F.lit(1), text)}


def band_keys(samples: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Combine the columns of ``samples`` into keys of ``rows_per_band`` samples each."""
    bands = samples.shape[1] // rows_per_band
    out = np.empty((len(samples), bands), np.uint64)
    for band in range(bands):
        key = np.full(len(samples), band + 1, np.uint64)
        for column in range(band * rows_per_band, (band + 1) * rows_per_band):
            key = mix(key * np.uint64(31) + samples[:, column].astype(np.uint64))
        out[:, band] = key | np.uint64(1)
    return out


def _sign(signature: Signature, bands: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["owner", "h1", "h2", "load", *(f"b{i}" for i in range(bands))]
        for whole in batches:
            for row, end in slices(whole.column("text")):
                batch = whole.slice(row, end - row)
                keys = signature(batch.column("text")).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(n) for n in names[:4]),
                     *(pa.array(np.ascontiguousarray(keys[:, i])) for i in range(bands))], names=names)

    return run


def _verify(similarity: Similarity, threshold: float):
    """Rows come sorted, each comparison's ``leads`` row before the texts to compare with it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lead = None
        for whole in batches:
            leads = np.asarray(whole.column("leads"))
            others = whole.column("text").filter(pa.array(leads))
            if lead is not None:
                others = pa.concat_arrays([lead, others])
            of = np.cumsum(leads) - (lead is None)
            members = whole.filter(pa.array(~leads))
            of = of[~leads]
            # Both texts of a comparison count: many short ones can meet one long one.
            size = np.diff(utf8(members.column("text"))[1]) + np.diff(utf8(others)[1])[of]
            for row, end in ranges(np.append(0, np.cumsum(size))):
                batch = members.slice(row, end - row)
                close = similarity(batch.column("text"), others.take(pa.array(of[row:end]))) >= threshold - 1e-9
                yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("b")], names=["a", "b"]).filter(pa.array(close))
            lead = others.slice(len(others) - 1) if len(others) else None

    return run


def shared_weights(bags: tuple[np.ndarray, np.ndarray, np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The weight that each text of ``left`` shares with each of ``right`` (text indexes)."""
    text, item, weight = bags
    _, column, times = np.unique(item, return_inverse=True, return_counts=True)
    several = np.flatnonzero(times[column] > 1)
    several = several[np.argsort(column[several], kind="stable")]
    text, weight = text[several], weight[several]
    _, column = np.unique(column[several], return_inverse=True)
    out = np.zeros((len(left), len(right)))
    rows = int(max(left.max(), right.max())) + 1
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        at = slice(*np.searchsorted(column, (first, first + _COLUMNS)))
        weights = np.zeros((rows, _COLUMNS), weight.dtype)
        weights[text[at], column[at] - first] = weight[at]
        out += weights[left] @ (weights[right] > 0).T.astype(weight.dtype)
    return out


def _compare_parts(bags: Bags, threshold: float):
    """Links (a, b) between the groups of two parts of a bucket, enough to connect all that are similar."""
    def run(table: pa.Table) -> pa.Table:
        part, root = table["part"].to_numpy(), table["root"].to_numpy()
        left, right = (np.flatnonzero(part == table[side][0].as_py()) for side in ("low", "high"))
        links = []
        if len(left) and len(right):
            found = bags(table["text"].combine_chunks())
            total = np.bincount(found[0], found[2], len(table))
            both = shared_weights(found, left, right)
            close = both >= (threshold - 1e-9) * np.maximum(total[left][:, None] + total[right] - both, 1e-300)
            group = root.copy()
            for i, row in zip(left, close, strict=True):
                for other in np.setdiff1d(group[right[row]], group[i]):
                    links.append((group[i], other))
                    group[group == other] = group[i]
        pairs = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return run


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); connected nodes share a root.

    Each round hooks every node to its smallest neighbour, if that is smaller, and contracts
    the links.  With node numbers in random order the links shrink by a constant factor.
    """
    edges = stored(links.where("a != b").select("a", "b").distinct(), "links")
    roots = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct().withColumn("root", F.col("node"))
    while edges.limit(1).count():
        hooks = stored(edges.union(edges.select("b", "a")).groupBy("a").agg(F.min("b").alias("next"))
                       .where("next < a"), "hooks")
        hooks = sized_for_join(hooks, NARROW_ROWS)
        roots = stored(roots.join(hooks, F.col("root") == F.col("a"), "left")
                       .select("node", F.coalesce("next", "root").alias("root")), "roots")
        second = hooks.select(F.col("a").alias("b"), F.col("next").alias("next_b"))
        edges = stored(edges.join(hooks, "a", "left").join(second, "b", "left")
                       .select(F.coalesce("next", "a").alias("a"), F.coalesce("next_b", "b").alias("b"))
                       .where("a != b").distinct(), "links")
    return roots


def _texts(keyed: DataFrame, nodes: DataFrame, wanted: DataFrame) -> DataFrame:
    """(node, text) of the ``wanted`` nodes; a text that its owner holds several times comes as often."""
    wanted = sized_for_join(stored(wanted.distinct().join(nodes.select("node", "h1", "h2", "owner"), "node"), "wanted"))
    return stored(keyed.join(wanted, ["h1", "h2", "owner"]).select("node", "text"), "texts")


def _verified(texts: DataFrame, pairs: DataFrame, similarity: Similarity, threshold: float) -> DataFrame:
    """The pairs (a, b) of nodes whose texts are similar enough.

    Texts are shuffled once: that of ``a`` to each ``b`` it is compared with, and that of ``b``
    once for every ``PART`` of these.
    """
    pairs = stored(pairs.distinct(), "pairs")
    parts = sized_for_join(pairs.groupBy("b").agg(F.ceil(F.count(F.lit(1)) / PART).alias("parts")))
    dealt = pairs.join(parts, "b").select("a", "b", F.pmod(F.xxhash64("a"), "parts").alias("part"))
    sent = dealt.select(F.col("a").alias("node"), "b", "part", F.lit(False).alias("leads")).union(
        dealt.select("b", "b", "part", F.lit(True)).distinct())
    places = sent.groupBy("node").agg(F.collect_list(F.struct("b", "part", "leads")).alias("places"))
    placed = texts.join(sized_for_join(stored(places, "places")), "node").select("node", "text", F.inline("places"))
    # Comparing takes long for the few bytes of a text, so texts are spread by number, not by size.
    tasks = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stored(placed.repartition(tasks, "b", "part").sortWithinPartitions("b", "part", F.desc("leads"))
                  .mapInArrow(_verify(similarity, threshold), "a long, b long"), "found")


def _pivots(members: DataFrame) -> DataFrame:
    """(key, b): of each bucket the member that meets most others."""
    best = members.groupBy("key").agg(F.max(F.struct("met", "node")).alias("best"))
    return best.select("key", F.col("best.node").alias("b"))


def _listed_pairs(members: DataFrame) -> DataFrame:
    """The pairs (a, b) of different groups in small buckets, without those with the bucket's pivot."""
    lists = members.where("node != pivot").groupBy("key").agg(F.collect_list(F.struct("node", "root")).alias("all"))
    later = F.filter("all", lambda m: (m["node"] < F.col("one.node")) & (m["root"] != F.col("one.root")))
    return lists.select("all", F.explode("all").alias("one")).select(
        F.col("one.node").alias("a"), F.explode(later["node"]).alias("b"))


def _part_rows(members: DataFrame) -> DataFrame:
    """One row per member and part it is compared with: key, low and high name the two parts.

    The largest group comes in parts of its own, which are not compared with one another.
    """
    turn, largest = F.xxhash64("node"), F.col("root") == F.col("largest")
    part = F.when(largest, F.col("parts") + F.pmod(turn, "largest_parts")).otherwise(F.pmod(turn, "parts"))
    last = F.col("parts") - 1 + F.when(largest, 0).otherwise(F.col("largest_parts"))
    return members.withColumn("part", part).select(
        "key", "node", "root", "part", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("other")).select(
        "key", "node", "root", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))


def _mixed(placed: DataFrame) -> DataFrame:
    """The buckets that hold several groups, and into how many parts their members go.

    ``largest`` names a group with more than half of the members, if there is one.
    """
    groups = placed.groupBy("key", "root").agg(F.count(F.lit(1)).alias("n"), F.sum("load").alias("load"))
    buckets = groups.groupBy("key").agg(F.count(F.lit(1)).alias("groups"), F.sum("n").alias("n"), F.sum("load").alias("load"),
                                        F.max(F.struct("n", "load", "root")).alias("top")).where("groups > 1")
    major = F.col("top.n") * 2 > F.col("n")
    own = F.when(major, F.col("top.load")).otherwise(0)
    return buckets.select("key", "n", F.when(major, F.col("top.root")).otherwise(-1).alias("largest"),
                          F.ceil(own / PART).alias("largest_parts"), F.ceil((F.col("load") - own) / PART).alias("parts"))


def similar_groups(units: DataFrame, signature: Signature, bands: int, similarity: Similarity, bags: Bags,
                   threshold: float) -> DataFrame:
    """Group the texts of ``units`` (owner long, text string without nulls).

    Returns one row per distinct text: h1, h2 (see ``text_keys``), root (names the group),
    keep (its smallest owner) and size (rows of ``units`` in it).  Equal texts are always
    grouped; different texts are linked where their similarity reaches ``threshold``.
    """
    ship_package(units.sparkSession)
    load = (F.octet_length("text") / (1 << 14)).cast("long") + 1
    keyed = units.select("owner", "text", load.alias("load"), *(c.alias(n) for n, c in text_keys(F.col("text")).items()))
    names = [f"b{i}" for i in range(bands)]
    signed = keyed.mapInArrow(_sign(signature, bands), "owner long, h1 long, h2 long, load long, " + ", ".join(
        f"{n} long" for n in names))
    nodes = stored(signed.groupBy("h1", "h2").agg(
        F.min("owner").alias("owner"), F.count(F.lit(1)).alias("n"), F.max("load").alias("load"), *(F.max(n).alias(n) for n in names))
        .withColumn("node", F.monotonically_increasing_id()), "nodes")

    members = nodes.select("node", "load", F.explode(F.array(*names)).alias("key")).where("key != 0")
    buckets = stored(members.groupBy("key").agg(F.min("node").alias("b"), F.max("node").alias("a"),
                                                F.count(F.lit(1)).alias("n")).where("n > 1"), "buckets")
    shared = stored(members.join(sized_for_join(buckets.where("n > 2").select("key", "n")), "key"), "shared")
    density = stored(shared.groupBy("node").agg(F.sum("n").alias("met")), "density")
    crowded = stored(shared.drop("n").join(sized_for_join(density), "node"), "crowded")
    hubs = stored(_pivots(crowded), "hubs")
    pairs = buckets.where("n = 2").select("a", "b").union(
        crowded.join(sized_for_join(hubs), "key").where("node != b").select(F.col("node").alias("a"), "b"))
    # Only texts that share a bucket are ever compared, so they are looked up once for all comparisons.
    texts = _texts(keyed, nodes, pairs.select(F.explode(F.array("a", "b")).alias("node")))
    links = _verified(texts, pairs, similarity, threshold)
    roots = components(links)

    placed = crowded.join(sized_for_join(roots), "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = sized_for_join(stored(_mixed(placed), "mixed"))
    several = stored(placed.join(mixed, "key"), "several")
    small = several.where(F.col("n") <= LISTED).join(sized_for_join(hubs.withColumnRenamed("b", "pivot")), "key")
    more = _verified(texts, _listed_pairs(small), similarity, threshold)
    large = several.where(F.col("n") > LISTED)
    if large.limit(1).count():
        once = texts.join(sized_for_join(large.select("node").distinct()), "node").groupBy("node").agg(
            F.any_value("text").alias("text"))
        parts = _part_rows(large).join(once, "node")
        more = more.union(stored(parts.groupBy("key", "low", "high").applyInArrow(
            _compare_parts(bags, threshold), "a long, b long"), "found"))
    if more.limit(1).count():
        roots = components(links.union(more))

    # A text without links is a group of its own; only the others need their group's totals.
    linked = stored(nodes.select("owner", "n", "node").join(sized_for_join(roots), "node"), "linked")
    totals = linked.groupBy("root").agg(F.min("owner").alias("keep"), F.sum("n").alias("size"))
    found = sized_for_join(stored(linked.select("node", "root").join(totals, "root"), "groups"))
    return nodes.select("h1", "h2", "owner", "n", "node").join(found, "node", "left").select(
        "h1", "h2", F.coalesce("root", "node").alias("root"), F.coalesce("keep", "owner").alias("keep"),
        F.coalesce("size", "n").alias("size"))


def overlap(pair: np.ndarray, item: np.ndarray, weight: np.ndarray, second: np.ndarray, pairs: int) -> np.ndarray:
    """Weighted Jaccard similarity of two bags per pair: sum of minima over sum of maxima.

    Every entry is one occurrence of an item in the first or ``second`` bag of a pair.
    """
    if not len(pair):
        return np.zeros(pairs)
    key = mix(item + mix(pair.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(key)
    key, weight, second = key[order], weight[order], second[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    left, right = np.add.reduceat(weight * ~second, first), np.add.reduceat(weight * second, first)
    of = pair[order[first]]
    low = np.bincount(of, np.minimum(left, right), pairs)
    high = np.bincount(of, np.maximum(left, right), pairs)
    return np.divide(low, high, out=np.zeros(pairs), where=high > 0)
