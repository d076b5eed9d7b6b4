"""Texts with nearly the same SimHash fingerprint, by vantage-point trees.

A fingerprint has one bit for each of 64 votes among the hashes of a text's shingles, so
similar texts differ in few bits.  A vantage-point tree cuts a set of fingerprints by
their Hamming distance to a chosen one.  By the triangle inequality, two fingerprints
that differ in r bits have distances that differ by at most r, so only those within r of
a cut need to be looked for on both sides of it.

Fingerprints that differ in up to three bits are equal in one of their four quarters.
There are thus four trees.  Each first cuts by the distance within its quarter, which is
the same for both of a pair, and then, where fingerprints share a quarter, by the
distance over all bits.  The upper part of each tree deals the fingerprints to shards,
with those near a cut in the shards on both sides; tasks grow the rest of it over their
shard and compare what is left together.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.llm.components import connected_components, first_connected
from larkspur.llm.texts import column, map_texts
from larkspur.session import run_folder

#: Differing bits up to which fingerprints are linked.
RADIUS = 3

#: One mask for each quarter of a fingerprint; one more than RADIUS, so that a pair agrees in one.
QUARTERS = tuple(np.uint64(0xFFFF << 16 * i) for i in range(RADIUS + 1))

#: The shards' trees are fitted to at most one in SAMPLE_SHARE fingerprints and about
#: SAMPLE of them, aim at SHARD fingerprints in each shard, and fit no shard to fewer than 16.
SAMPLE = 1 << 18
SAMPLE_SHARE = 8
SHARD = 4096

#: Fingerprints that are compared directly.
_TOGETHER = 512

_ALL = np.uint64(0xFFFF_FFFF_FFFF_FFFF)
_SEED = 42


def fingerprint(text: bytes, words: int = 3) -> int:
    """SimHash of a text's ``words``-word shingles, repeats included; 0 without words.

    Words are runs of anything but ASCII white space, with A-Z lower-cased; fewer than
    ``words`` of them are one shingle.  Each bit is set if it is in more than half of the
    shingles' XXH64 hashes.
    """
    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(words, len(found)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], _SEED) for a, b in zip(starts[:len(found) - last].tolist(), ends[last:].tolist())],
                      ">u8")
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes)).view(">u8")[0])


class Cut(NamedTuple):
    """Distances to ``vantage`` within ``mask`` up to ``at`` are inside; ``reach`` below it is also outside."""

    mask: np.uint64
    vantage: np.uint64
    at: int
    reach: int

    def sides(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which values are looked for inside, and which outside."""
        distance = np.bitwise_count((values ^ self.vantage) & self.mask).astype(np.int64)
        return distance <= self.at, distance > self.at - self.reach


def choose_cut(values: np.ndarray, quarter: np.uint64) -> Cut | None:
    """The evenest of some cuts of fingerprints that agree in ``quarter`` where they are alike.

    None if no cut leaves a tenth of them out of either side.
    """
    some = values[::max(1, len(values) // 1024)]
    for mask, reach in ((quarter, 0), (_ALL, RADIUS)):
        best, least = None, 0.9 * len(some)
        for vantage in some[::max(1, len(some) // 4)]:
            counts = np.bincount(np.bitwise_count((some ^ vantage) & mask), minlength=65)
            inside = np.cumsum(counts)
            outside = len(some) - np.concatenate((np.zeros(reach, np.int64), inside[:65 - reach]))
            larger = np.maximum(inside, outside)
            at = int(np.argmin(larger))
            if larger[at] <= least:
                best, least = Cut(mask, vantage, at, reach), larger[at]
        if best:
            return best
    return None


def grow_tree(sample: np.ndarray, quarter: np.uint64, most: float) -> list[tuple[Cut, int, int] | None]:
    """Nodes (cut, node inside, node outside) from the root down, None for a shard.

    A node with more than ``most`` of the sample is cut if it can be.
    """
    nodes: list[tuple[Cut, int, int] | None] = [None]
    open_nodes = [(0, sample)]
    while open_nodes:
        at, values = open_nodes.pop()
        cut = choose_cut(values, quarter) if len(values) > most else None
        if cut:
            inside, outside = cut.sides(values)
            nodes[at] = (cut, len(nodes), len(nodes) + 1)
            open_nodes += [(len(nodes), values[inside]), (len(nodes) + 1, values[outside])]
            nodes += [None, None]
    return nodes


def deal(nodes: list[tuple[Cut, int, int] | None], values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(shard, positions of the ``values`` that belong in it), near a cut in several shards."""
    open_nodes = [(0, np.arange(len(values)))]
    while open_nodes:
        at, rows = open_nodes.pop()
        if nodes[at] is None:
            yield at, rows
            continue
        cut, inner, outer = nodes[at]
        inside, outside = cut.sides(values[rows])
        open_nodes += [(node, rows[side]) for node, side in ((inner, inside), (outer, outside)) if side.any()]


def close_links(values: np.ndarray, quarter: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """Positions (a, b) of links that connect all ``values`` equal in ``quarter`` and at most RADIUS bits apart."""
    found: list[tuple[np.ndarray, np.ndarray]] = []

    def compare(rows: np.ndarray) -> None:
        part = values[rows]
        root = first_connected(np.bitwise_count(part[:, None] ^ part) <= RADIUS)
        joined = np.flatnonzero(root != np.arange(len(root)))
        found.append((rows[root[joined]], rows[joined]))

    open_sets = [np.arange(len(values))]
    while open_sets:
        rows = open_sets.pop()
        cut = choose_cut(values[rows], quarter) if len(rows) > _TOGETHER else None
        if cut:
            sides = [rows[side] for side in cut.sides(values[rows])]
            if max(map(len, sides)) < len(rows):
                open_sets += sides
                continue
        blocks = np.array_split(rows, -(-len(rows) // (_TOGETHER // 2))) if len(rows) > _TOGETHER else [rows]
        for i, block in enumerate(blocks):  # a dense set is compared block by block
            for other in blocks[i + 1:] or ([block[:0]] if len(blocks) == 1 else []):
                compare(np.concatenate((block, other)))
    return tuple(np.concatenate(side) for side in zip(*found))


def _links(rows: DataFrame) -> DataFrame:
    """Links (a, b) between ``node`` of (fingerprint, node), all fingerprints being different."""
    spark = rows.sparkSession
    n = rows.count()
    width = min(1 / SAMPLE_SHARE, SAMPLE / max(n, 1))
    drawn = rows.where(F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 32)) < int(width * (1 << 32)))
    sample = np.array([r[0] for r in drawn.select("fingerprint").collect()], np.int64).view(np.uint64)
    trees = [grow_tree(sample, quarter, max(SHARD * width, 16)) for quarter in QUARTERS]

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for number, tree in enumerate(trees):
                for shard, at in deal(tree, values):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(at), shard * len(trees) + number)), *batch.take(pa.array(at)).columns],
                        names=["shard", "fingerprint", "node"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            shard = batch["shard"].to_numpy()
            ends = [*(np.flatnonzero(shard[1:] != shard[:-1]) + 1).tolist(), len(shard)]
            for start, end in zip([0, *ends], ends):
                if held and held[0]["shard"][0].as_py() != shard[start]:
                    yield linked(held)
                    held = []
                held.append(batch.slice(start, end - start))
        if held:
            yield linked(held)

    def linked(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        quarter = QUARTERS[table["shard"][0].as_py() % len(QUARTERS)]
        a, b = close_links(table["fingerprint"].to_numpy().view(np.uint64), quarter)
        nodes = table["node"].to_numpy()
        return pa.RecordBatch.from_arrays([pa.array(nodes[a]), pa.array(nodes[b])], names=["a", "b"])

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.select("fingerprint", "node").mapInArrow(shards, "shard long, fingerprint long, node long")
    return (dealt.repartition(tasks, "shard").sortWithinPartitions("shard").mapInArrow(search, "a long, b long"))


def similar_fingerprints(docs: DataFrame, *, words: int = 3, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Fingerprint and group of every text; a group is connected by fingerprints at most RADIUS bits apart.

    Returns one row per row of ``docs``: the key (an integer), ``fingerprint`` (a signed
    64-bit integer) and ``component_id``, the smallest key reachable.  Null is an empty
    text; texts without words have fingerprint 0 and are linked like any other.  A row
    without a key has no component; rows that repeat a key are linked by their own text.
    """
    folder = run_folder(docs.sparkSession, "fingerprints")
    named = docs.select(column(key).cast("long").alias("_key_"), column(text).alias("text"))
    (map_texts(named, "text", ["_key_"], "fingerprint long", lambda texts: [np.array(
        [fingerprint((t or "").encode("utf-8", "replace"), words) for t in texts.to_pylist()], np.uint64).view(np.int64)])
     .write.parquet(folder))
    rows = docs.sparkSession.read.parquet(folder)
    nodes = rows.where("_key_ is not null").groupBy("fingerprint").agg(F.min("_key_").alias("node")).checkpoint()
    components = connected_components(_links(nodes))
    placed = (nodes.join(components, "node", "left")
              .select("fingerprint", F.coalesce("component", "node").alias("component")))
    return (rows.join(placed, "fingerprint", "left")
            .select(F.col("_key_").alias(key), "fingerprint",
                    F.when(F.col("_key_").isNotNull(), F.col("component")).alias("component_id")))
