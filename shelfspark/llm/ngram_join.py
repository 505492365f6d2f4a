"""Near-duplicate documents by an exact Jaccard join of word n-gram sets.

Two documents link when their sets of distinct word n-grams overlap by the
given share. The join finds every such link that can join two groups:

1. Each text becomes a sorted set of 64-bit n-gram hashes. Texts with equal
   sets are one node, so exact copies cost one row each and no pairs.
2. All sets follow one global order, rare n-grams first. Two sets that overlap
   by a share t have k in common among their first n - ceil(t n) + k n-grams;
   only those are shuffled.
3. Where several nodes meet at an n-gram, the one with the fewest n-grams of its
   own is the others' pivot: the text that copies were edited from. Each node is
   first compared with the pivot it meets most often, so groups of near copies
   collapse in linear work. Pairs that still lie in different components are
   then compared one by one, unless either meets too few others to reach the
   overlap that their sizes ask for.
4. A comparison walks a prefix tree of the candidates' ordered sets. Sets that
   begin alike share the overlap counted so far, and a subtree is left as soon
   as the n-grams that remain can't reach the needed overlap.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.llm.words import folded_words, hashes
from shelfspark.operators.graph import connected_components
from shelfspark.session import stage

#: N-grams whose frequency is told to every task, which puts them last in order.
FREQUENT = 1 << 17
#: N-grams that two similar sets must share among the first ones; more shut out
#: pairs that have a line in common, at the cost of as many rows for each set.
SHARED = 16
#: Nodes that meet at one n-gram in one task; more are split over several.
MEETING = 50_000
#: Bits of the filter that keeps sets no candidate pair asks for from the shuffle.
FILTER_BITS = 1 << 26
#: Rows of a batch that are worked on, and handed back to Spark, at once.
SLICE = 1000


def ngram_set(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word n-grams; a text of fewer words
    is one n-gram as a whole, an empty one has none."""
    words = folded_words(text)
    if len(words) < n:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=1)] if words else [], np.uint64)
    h = hashes(words)
    grams = h[: len(h) - n + 1].copy()
    for k in range(1, n):
        grams ^= grams >> np.uint64(31)
        grams *= np.uint64(0x9E3779B97F4A7C15)
        grams += h[k : len(h) - n + 1 + k]
    return np.unique(grams)


def packed(grams: np.ndarray) -> bytes:
    """The upper six bytes of each hash, which keep their order and are enough to
    tell the n-grams of two documents apart; a quarter less to write and move."""
    return grams.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def unpacked(raw: bytes | memoryview) -> np.ndarray:
    wide = np.zeros((len(raw) // 6, 8), np.uint8)
    wide[:, 2:] = np.frombuffer(raw, np.uint8).reshape(-1, 6)
    return wide.view("<u8").ravel()


def needed_overlap(a: int, b: int, percent: int) -> int:
    """Least common n-grams of sets of these sizes whose Jaccard similarity is `percent` or more."""
    return -(-percent * (a + b) // (100 + percent))


def linked(probe: np.ndarray, members: list[np.ndarray], percent: int) -> list[bool]:
    """Which members are as similar to the probe as asked.

    Sorted members, visited in order, are a depth-first walk of their prefix
    tree: what a member shares with the one before it is the path above their
    branch, whose overlap is already counted.
    """
    found = [False] * len(members)
    order = sorted(range(len(members)), key=lambda i: members[i].astype(">u8").tobytes())
    longest = max(map(len, members), default=0)
    least = needed_overlap(len(probe), min(map(len, members), default=0), percent)
    path, common, dead = np.empty(0, np.uint64), np.zeros(1, np.int64), math.inf
    for i in order:
        m = members[i]
        k = min(len(path), len(m))
        split = np.flatnonzero(path[:k] != m[:k])
        shared = int(split[0]) if len(split) else k
        if shared >= dead:
            continue
        at = np.searchsorted(probe, m[shared:])
        hit = probe[np.minimum(at, len(probe) - 1)] == m[shared:]
        common = np.concatenate([common[: shared + 1], common[shared] + np.cumsum(hit)])
        path, dead = m, math.inf
        found[i] = bool(common[-1] >= needed_overlap(len(probe), len(m), percent))
        if not found[i]:
            depth = np.arange(shared + 1, len(m) + 1)
            reach = common[shared + 1 :] + np.minimum(longest - depth, len(probe) - at - hit)
            short = np.flatnonzero(reach < least)
            dead = shared + 1 + int(short[0]) if len(short) else math.inf
    return found


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so what a task makes of them takes little memory."""
    for batch in batches:
        for start in range(0, len(batch), SLICE):
            yield batch.slice(start, SLICE)


def _sets(n: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in _slices(batches):
            sizes, nodes, grams = [], [], []
            for text in batch.column("text"):
                s = ngram_set(text.as_py(), n)
                raw = packed(s)
                node = xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) if len(s) else None
                sizes.append(len(s))
                nodes.append(node)
                grams.append(raw if len(s) and node not in seen else None)
                seen.add(node)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(grams, pa.binary()), *batch.columns[2:]],
                ["doc_id", "n_shingles", "node", "grams", *batch.schema.names[2:]],
            )

    return run


def _repeated(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams that several sets of a batch hold, with their number."""
    for batch in batches:
        sets = batch.column("grams")
        if not len(sets):
            continue
        # The sets lie end to end in one buffer; sorting them in place needs no copies.
        _, ends, raw = sets.buffers()
        ends = np.frombuffer(ends, np.int32)[sets.offset : sets.offset + len(sets) + 1]
        every = unpacked(memoryview(raw)[ends[0] : ends[-1]])
        every.sort()
        grams, again = np.unique(every[1:][every[1:] == every[:-1]], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(again + 1)], ["gram", "sets"])


def _prefixes(percent: int, frequent, meeting: int):
    """Rows (gram, part, node) of the n-grams at which a set can meet a similar one;
    part is -1 where one task takes all sets of the n-gram."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, count = frequent.value
        for batch in _slices(batches):
            grams, parts, nodes = [], [], []
            for node, raw in zip(batch.column("node").to_pylist(), batch.column("grams")):
                s = unpacked(raw.as_py())
                least = -(-percent * len(s) // 100)
                keep = len(s) - least + min(SHARED, least)
                rank = np.zeros(len(s), np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, s), len(known) - 1)
                    rank = np.where(known[at] == s, count[at], 0)
                first = np.argsort(rank, kind="stable")[:keep] if rank.any() else slice(keep)
                grams.append(s[first])
                parts.append(1 + rank[first] // meeting)
                nodes.append(np.full(keep, node, np.int64))
            if nodes:
                node, part = np.concatenate(nodes), np.concatenate(parts)
                part = np.where(part > 1, node % part, -1).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(grams).view(np.int64)), pa.array(part), pa.array(node)], ["gram", "part", "node"])

    return run


def _asked(bits):
    """Sets whose node may be in a candidate pair, by a filter of fixed size."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("node").to_numpy() & (FILTER_BITS - 1)
            on = np.frombuffer(bits.value, np.uint8)[at >> 3] >> (at & 7).astype(np.uint8) & 1
            yield batch.filter(pa.array(on.astype(bool)))

    return run


def _compare(percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            a, b = batch.column("a").to_numpy(), batch.column("b").to_numpy()
            probes, members = batch.column("probe"), batch.column("member").to_pylist()
            runs = [0, *(np.flatnonzero(a[1:] != a[:-1]) + 1).tolist(), len(a)] if len(a) else [0]
            yes: list[bool] = []
            for lo, hi in zip(runs, runs[1:]):
                probe = unpacked(probes[lo].as_py())
                yes += linked(probe, [unpacked(m) for m in members[lo:hi]], percent)
            keep = np.array(yes, bool)
            yield pa.RecordBatch.from_arrays([pa.array(a[keep]), pa.array(b[keep])], ["a", "b"])

    return run


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of nodes that are similar, written once."""
    pairs = stage(pairs, "pairs")
    spot = F.expr(f"a & {FILTER_BITS - 1}")
    ends = pairs.select("a").union(pairs.select("b")).select(spot.alias("p"))
    maps = ends.groupBy((F.col("p") / 32768).cast("int").alias("block")).agg(
        F.expr("bitmap_construct_agg(cast(p % 32768 as bigint))").alias("bits")
    )
    bits = bytearray(FILTER_BITS // 8)
    for row in maps.collect():  # at most FILTER_BITS / 32768 rows of 4 KB
        bits[row.block * 4096 : (row.block + 1) * 4096] = row.bits
    shared = pairs.sparkSession.sparkContext.broadcast(bytes(bits))
    asked = sets.mapInArrow(_asked(shared), "node long, grams binary")
    asked = stage(asked.groupBy("node").agg(F.first("grams").alias("grams")), "asked-sets")
    both = pairs.join(asked.select(F.col("node").alias("b"), F.col("grams").alias("member")), "b").join(
        asked.select(F.col("node").alias("a"), F.col("grams").alias("probe")), "a"
    )
    return stage(both.select("a", "b", "probe", "member").mapInArrow(_compare(percent), "a long, b long"), "linked")


def _least_meetings(percent: int) -> str:
    """At how many n-grams similar sets x and y meet at least.

    Of an overlap that suffices, a set of n sends all but what it keeps back,
    and both send the first of them in the common order.
    """
    need = f"({percent} * (x.size + y.size) + {99 + percent}) div {100 + percent}"
    return f"{need} + least(x.sent, y.sent)"


def _may_link(percent: int) -> str:
    """Whether sizes and meetings let x and y be similar."""
    alike = f"100 * least(x.size, y.size) >= {percent} * greatest(x.size, y.size)"
    return f"{alike} and least(x.meets, y.meets) >= {_least_meetings(percent)}"


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 75, meeting: int = MEETING, with_component: bool = False) -> DataFrame:
    """Per document (doc_id, text): doc_id, n_shingles (distinct word n-grams)
    and component_id, the smallest doc_id that links of `percent` similarity reach.
    with_component adds text_hash, the xxhash64 of the text, and component, which
    tells components apart where ids repeat; it is null for a text without n-grams.

    A null or empty text has no n-grams, links with nothing and is its own
    component. Repeated rows stay, in one component. A null doc_id counts only
    where a component has no other. Sets are told apart by a 64-bit
    fingerprint; among a million different sets the chance that any two share
    one is 3 in 100 million.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text", *[F.xxhash64("text").alias("text_hash")] * with_component)
    schema = "doc_id long, n_shingles long, node long, grams binary" + ", text_hash long" * with_component
    rows = stage(texts.mapInArrow(_sets(n), schema), "ngram-sets")
    sets = rows.filter("grams is not null").select("node", "grams")
    often = sets.select("grams").mapInArrow(_repeated, "gram long, sets long").groupBy("gram").agg(F.sum("sets").alias("sets"))
    top = often.orderBy(F.desc("sets"), "gram").limit(FREQUENT).toPandas()
    known = top.gram.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(known)
    frequent = spark.sparkContext.broadcast((known[order], top.sets.to_numpy(np.int64)[order]))

    prefixes = sets.mapInArrow(_prefixes(percent, frequent, meeting), "gram long, part int, node long")
    w = Window.partitionBy("gram", "part").orderBy("node")
    met = prefixes.select("*", F.first("node").over(w).alias("least"), F.lead("node").over(w).alias("next"))
    # Copies of one set may come from several tasks: the last row of each stays.
    met = met.filter("(next is null or next <> node) and (node <> least or next is not null or part >= 0)")
    met = stage(met.select("gram", "node"), "meetings")
    sizes = rows.filter("node is not null").groupBy("node").agg(F.first("n_shingles").alias("size"))
    nodes = met.groupBy("node").agg(F.count("*").alias("meets")).join(sizes, "node")
    # What a set sends to meetings, less its size.
    nodes = nodes.withColumn("sent", F.expr(f"least({SHARED}, ({percent} * size + 99) div 100) - ({percent} * size + 99) div 100"))
    met = met.join(nodes, "node")
    own = F.struct((1 - F.col("meets") / (F.col("size") + F.col("sent"))).alias("own"), "node")
    pivots = stage(met.groupBy("gram").agg(F.min_by(F.struct("node", "size", "sent", "meets"), own).alias("x")), "pivots")
    stars = met.select("gram", F.struct("node", "size", "sent", "meets").alias("y")).join(pivots, "gram").filter("x.node <> y.node")
    pair = [F.col("x.node").alias("a"), F.col("y.node").alias("b"), F.expr(_least_meetings(percent)).alias("least")]
    stars = stars.filter(_may_link(percent)).groupBy(*pair).count().filter("count >= least")
    # Each node is held against the one it meets most often.
    stars = stars.groupBy("b").agg(F.max_by("a", F.struct("count", "a")).alias("a")).select("a", "b")
    near = _links(stars, sets, percent)

    # N-grams with one pivot are one place to meet, at which a set comes once with all its meetings.
    found = connected_components(near)
    places = met.join(pivots.select("gram", F.col("x.node").alias("place")), "gram").select("place", "node", "size", "sent", "meets").distinct()
    places = places.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    torn = places.groupBy("place").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).filter("lo <> hi").select("place")
    meetings = met.groupBy("node").agg(F.collect_list("gram").alias("grams"))
    open_ = stage(places.join(torn, "place").join(meetings, "node"), "open-places")
    apart = "x.place = y.place and x.component <> y.component and x.node < y.node"
    common = f"size(array_intersect(x.grams, y.grams)) >= {_least_meetings(percent)}"
    rest = open_.alias("x").join(open_.alias("y"), F.expr(f"{apart} and {_may_link(percent)} and {common}"))
    rest = rest.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()
    groups = connected_components(near.union(_links(rest, sets, percent)))

    ids = rows.groupBy("node").agg(F.min("doc_id").alias("first_id")).filter("node is not null")
    ids = ids.join(groups, "node", "left").select("node", "first_id", F.coalesce("component", "node").alias("component"))
    least_id = ids.groupBy("component").agg(F.min("first_id").alias("component_id"))
    more = ["component"] * with_component
    ids = ids.join(least_id, "component").select("node", "component_id", *more)
    return rows.join(ids, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        *["text_hash"] * with_component, *more,
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates of every document in the corpus."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
