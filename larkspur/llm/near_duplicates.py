"""Near-duplicate texts by circulant MinHash and exact comparison.

A text is the set of its word shingles.  Two permutations of the hash space give
its whole signature: one scatters the shingles, and the other, shifted round by one
place for each coordinate, ranks them.  Texts that agree on a band of coordinates
meet in a group; those whose signatures agree far enough form clusters; and within
each cluster full shingle sets decide which texts are linked.

Texts with equal sets are one node throughout.  Groups of any size are compared in
pairs of blocks, each pair a unit of work of its own, and a unit returns at most
one link per text instead of all pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.llm.components import connected_components, first_connected
from larkspur.llm.hashed_words import hash_words, mixed, shingles
from larkspur.llm.texts import column, map_texts
from larkspur.operators.key_filter import mark_possible
from larkspur.session import run_folder

#: 20 bands of 4 coordinates: of texts with similarity 0.8, 3 in 100,000 share no band.
BANDS = 20
ROWS = 4
COORDINATES = BANDS * ROWS

#: Texts in a block; groups beyond it are compared block against block.
BLOCK = 256

#: Standard errors by which an estimate may fall short of the similarity asked for.
MARGIN = 5.0

_COLUMNS = 4096


def _ranked(places: np.ndarray) -> np.ndarray:
    """The ranking permutation of the 32-bit hash space."""
    x = (places ^ (places >> np.uint32(16))) * np.uint32(0x7FEB352D)
    x = (x ^ (x >> np.uint32(15))) * np.uint32(0x846CA68B)
    return x ^ (x >> np.uint32(16))


def signatures(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Circulant MinHash of each text's shingles (text x coordinate); no text may be empty."""
    scattered = (mixed(hashes) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(first) - 1, COORDINATES), np.uint32)
    for shift in range(COORDINATES):
        out[:, shift] = np.minimum.reduceat(_ranked(scattered - np.uint32(shift)), first[:-1])
    return out


def bands(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key per text and band; texts that agree on a whole band share it."""
    parts = signature.astype(np.uint64).reshape(len(signature), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2])
    for row in range(ROWS):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, row])
    return keys.view(np.int64)


def _similar_signatures(sizes: np.ndarray, payloads: list[bytes], percent: int) -> np.ndarray:
    share = percent / 100
    needed = COORDINATES * (share - MARGIN * math.sqrt(share * (1 - share) / COORDINATES))
    signature = np.frombuffer(b"".join(payloads), np.uint32).reshape(len(payloads), COORDINATES)
    agree = np.zeros((len(payloads), len(payloads)), np.uint8)
    for coordinate in signature.T:
        agree += coordinate[:, None] == coordinate
    return (agree >= needed) & (100 * np.minimum.outer(sizes, sizes) >= percent * np.maximum.outer(sizes, sizes))


def _similar_sets(sizes: np.ndarray, payloads: list[bytes], percent: int) -> np.ndarray:
    values = np.frombuffer(b"".join(payloads), np.uint64)
    owner = np.repeat(np.arange(len(payloads)), sizes)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    fresh = np.concatenate(([True], values[1:] != values[:-1]))
    number = np.cumsum(fresh) - 1
    shared = np.bincount(number) > 1  # shingles of one text alone are in no intersection
    number, owner = (np.cumsum(shared) - 1)[number[shared[number]]], owner[shared[number]]
    common = np.zeros((len(payloads), len(payloads)), np.float64)
    for start in range(0, int(shared.sum()), _COLUMNS):
        low, high = np.searchsorted(number, (start, start + _COLUMNS))
        holds = np.zeros((len(payloads), _COLUMNS), np.float32)
        holds[owner[low:high], number[low:high] - start] = 1
        common += holds @ holds.T
    common = common.astype(np.int64)
    return 100 * common >= percent * (np.add.outer(sizes, sizes) - common)


def _links_in_groups(rows: DataFrame, similar: Callable[[np.ndarray, list[bytes], int], np.ndarray],
                     percent: int) -> DataFrame:
    """Links (a, b) that connect what ``similar`` finds within the groups of ``rows``.

    ``rows`` has group, members (rows in the group), id, size and payload.
    """
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.hash("id"), F.col("blocks"))
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: x != F.col("own"))
    pairs = F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(F.transform(
        others, lambda x: F.least(x, F.col("own")).cast("long") * F.col("blocks") + F.greatest(x, F.col("own"))))
    units = (rows.withColumn("blocks", blocks).withColumn("own", own)
             .select(F.explode(pairs).alias("pair"), "group", "id", "size", "payload")
             .select(F.xxhash64("group", "pair").alias("unit"), "id", "size", "payload"))
    width = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def links(unit: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = unit["id"].to_numpy(), unit["size"].to_numpy()
        root = first_connected(similar(sizes, unit["payload"].to_pylist(), percent))
        joined = np.flatnonzero(root != np.arange(len(root)))
        return ids[root[joined]], ids[joined]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            table = pa.Table.from_batches(held)
            unit = table["unit"].to_numpy()
            cuts = np.flatnonzero(unit[1:] != unit[:-1]) + 1
            yield from found(table, cuts)
            held = table.slice(cuts[-1] if len(cuts) else 0).combine_chunks().to_batches()
        if held:
            table = pa.Table.from_batches(held)
            yield from found(table, np.array([len(table)]))

    def found(table: pa.Table, cuts: np.ndarray) -> Iterator[pa.RecordBatch]:
        out = [links(table.slice(start, end - start)) for start, end in zip([0, *cuts[:-1]], cuts) if end - start > 1]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(side)) for side in zip(*out)], names=["a", "b"])

    return (units.repartition(width, "unit").sortWithinPartitions("unit")
            .mapInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, *, words: int = 5, percent: int = 80, text: str = "text",
                    key: str = "doc_id") -> DataFrame:
    """The group of near-duplicates of every text.

    Texts are linked when the intersection of their sets of ``words``-word shingles
    is at least ``percent`` hundredths of the union.  Words are runs of anything but
    ASCII white space, with A-Z lower-cased; a text of fewer words is one shingle.
    Returns one row per row of ``docs``: the key (an integer), ``n_shingles``,
    ``component_id`` (the smallest key reachable over links) and ``kept``
    (``component_id`` is the row's own key).  Texts without words are linked with
    nothing.  A row without a key has no component and is kept; rows that repeat a
    key are one node, linked by what any of them is linked by.
    """
    spark = docs.sparkSession

    def sketch(texts: pa.Array) -> list:
        found = shingles(hash_words(texts), words)
        sets = [np.unique(found.hashes[a:b]) for a, b in zip(found.first[:-1], found.first[1:])]
        sizes = np.array([len(s) for s in sets])
        full = np.flatnonzero(sizes)
        names = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
        signed: list[bytes | None] = [None] * len(texts)
        keys: list[np.ndarray | None] = [None] * len(texts)
        if len(full):
            starts = np.concatenate(([0], np.cumsum(sizes[full])))
            signature = signatures(np.concatenate([sets[i] for i in full]), starts)
            for i, row, own in zip(full, signature, bands(signature)):
                signed[i], keys[i] = row.tobytes(), own
        return [sizes, names, signed, keys]

    folder = run_folder(spark, "near-duplicates")
    named = docs.withColumn("_key_", column(key).cast("long"))
    (map_texts(named, text, ["_key_"], "size long, name binary, payload binary, bands array<long>", sketch)
     .withColumnRenamed("_key_", "id").write.parquet(folder))
    sketched = spark.read.parquet(folder)
    usable = sketched.where("size > 0 and id is not null")
    classes = usable.groupBy("name").agg(F.min("id").alias("node")).checkpoint()
    nodes = usable.join(classes.withColumnRenamed("node", "id"), ["name", "id"], "left_semi")

    # Groups with the same members need comparing once, however many bands they share.
    members = nodes.select("id", F.explode("bands").alias("group"))
    groups = (members.groupBy("group")
              .agg(F.count("*").alias("members"), F.min("id").alias("least"), F.bit_xor(F.xxhash64("id")).alias("mark"))
              .where("members > 1").groupBy("members", "least", "mark").agg(F.min("group").alias("group")))
    grouped = members.join(groups.select("group", "members"), "group")
    alike = _links_in_groups(grouped.join(nodes.select("id", "size", "payload"), "id"), _similar_signatures, percent)
    clusters = connected_components(alike).checkpoint()

    def shingle_sets(texts: pa.Array) -> list:
        found = shingles(hash_words(texts), words)
        sets = [np.unique(found.hashes[a:b]) for a, b in zip(found.first[:-1], found.first[1:])]
        return [[len(s) for s in sets], [s.tobytes() for s in sets]]

    # Whole texts are not shuffled: the join below drops the few sets that are in no cluster.
    wanted = mark_possible(named, clusters.select(F.col("node").alias("_key_")), "_key_", "_wanted_").where("_wanted_")
    sets = map_texts(wanted, text, ["_key_"], "size long, payload binary", shingle_sets).withColumnRenamed("_key_", "id")
    sizes = clusters.groupBy("component").agg(F.count("*").alias("members"))
    gathered = (sets.join(clusters.join(sizes, "component").withColumnRenamed("node", "id"), "id")
                .withColumnRenamed("component", "group"))
    components = connected_components(_links_in_groups(gathered, _similar_sets, percent))

    placed = (classes.join(components, "node", "left")
              .select("name", F.coalesce("component", "node").alias("component")))
    return (sketched.join(placed, "name", "left")
            .withColumn("component_id", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")))
            .select(F.col("id").alias(key), F.col("size").alias("n_shingles"), "component_id",
                    F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept")))
