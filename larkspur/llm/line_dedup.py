"""Removing lines that many documents repeat, with documents coming and going.

An index holds exact reference counts: which line is in which document.  Documents
are added and removed by appending to it, so any change can be taken back.  Lines
with enough references are also in cuckoo filters, one set per shard of the line
keys.  A filter answers for nearly all lines that they are not repeated, from a few
bytes and without a shuffle; only the others are looked up in the exact counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.texts import column, map_texts
from larkspur.session import run_folder, shared_root

#: Bytes of filters that every task gets at a time.
PASS_BYTES = 32 << 20

#: Repeated lines that one shard's filter holds on average before there are more shards.
SHARD_KEYS = 1 << 14

_WHITE = " \t\n\x0b\x0c\r"
_SLOTS = 4
_KICKS = 200
_REFERENCES = "key binary, doc long, change int"


class CuckooFilter:
    """A set of 64-bit hashes that takes insertions and deletions, with rare false hits.

    It keeps a 32-bit mark per hash in one of two buckets of four.  Both buckets follow
    from the mark, so a full table moves into one of twice the size by itself, and a
    deletion can only ever remove a mark of the hash's own.
    """

    def __init__(self, table: np.ndarray | None = None) -> None:
        self.table = np.zeros((16, _SLOTS), np.uint32) if table is None else table

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint32).reshape(-1, _SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    @staticmethod
    def _marks(hashes: np.ndarray) -> np.ndarray:
        return np.maximum(hashes >> np.uint64(32), np.uint64(1)).astype(np.uint32)  # 0: no mark

    def _buckets(self, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mask = np.uint64(len(self.table) - 1)
        spread = marks.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (spread >> np.uint64(40)) & mask, (spread >> np.uint64(8)) & mask

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        marks = self._marks(hashes)
        first, second = self._buckets(marks)
        return ((self.table[first] == marks[:, None]) | (self.table[second] == marks[:, None])).any(1)

    def insert(self, hashes: np.ndarray) -> None:
        """Add hashes that are not in the set yet."""
        left = self._placed(self._marks(hashes))
        while len(left):
            held = np.concatenate((self.table[self.table > 0], left))
            self.table = np.zeros((2 * len(self.table), _SLOTS), np.uint32)
            left = self._placed(held)

    def _placed(self, marks: np.ndarray) -> np.ndarray:
        """Put marks into free places, then by moving others; those left without a place."""
        for slot in range(_SLOTS):
            for side in (0, 1):
                bucket = self._buckets(marks)[side]
                free = np.flatnonzero(self.table[bucket, slot] == 0)
                _, one_each = np.unique(bucket[free], return_index=True)
                put = free[one_each]
                self.table[bucket[put], slot] = marks[put]
                marks = np.delete(marks, put)
        random = np.random.default_rng(len(marks))
        for at, mark in enumerate(marks):
            for _ in range(_KICKS):
                buckets = [int(b[0]) for b in self._buckets(np.array([mark]))]
                free = [(b, slot) for b in buckets for slot in np.flatnonzero(self.table[b] == 0)]
                bucket, slot = free[0] if free else (buckets[random.integers(2)], random.integers(_SLOTS))
                mark, self.table[bucket, slot] = self.table[bucket, slot], mark
                if not mark:
                    break
            else:
                return np.append(marks[at + 1:], mark)
        return marks[:0]

    def delete(self, hashes: np.ndarray) -> None:
        """Remove hashes that were inserted before."""
        for mark in self._marks(hashes):
            for bucket in (int(b[0]) for b in self._buckets(np.array([mark]))):
                held = np.flatnonzero(self.table[bucket] == mark)
                if len(held):
                    self.table[bucket, held[0]] = 0
                    break


class LineIndex(NamedTuple):
    """Folders of the tables that make up an index, and its settings.

    ``references`` hold (key, doc, change) rows: 1 for each document that has the
    line, -1 once it is removed.  ``frequent`` holds the keys with at least
    ``min_docs`` references, and ``filters`` their cuckoo filter for each shard.
    """

    references: tuple[str, ...]
    frequent: str | None
    filters: str | None
    min_chars: int
    min_docs: int
    shards: int


def new_index(min_chars: int = 40, min_docs: int = 5, shards: int = 8) -> LineIndex:
    """An empty index of lines of ``min_chars`` characters or more.

    Lines in ``min_docs`` documents or more are repeated.  The number of ``shards``
    doubles as often as it takes to keep their filters small.
    """
    return LineIndex((), None, None, min_chars, min_docs, shards)


def line_key(line: str, min_chars: int) -> bytes | None:
    """Digest of a line without outer white space and with A-Z lower-cased; None if short."""
    line = line.strip(_WHITE)
    if len(line) < min_chars:
        return None
    return hashlib.blake2b(line.encode("utf-8", "replace").lower(), digest_size=16).digest()


def add_documents(index: LineIndex, docs: DataFrame, *, text: str = "text", key: str = "doc_id") -> LineIndex:
    """The index with the lines of ``docs``, whose key is an integer; rows without one are left out."""

    def keys(texts: pa.Array) -> list[list]:
        return [[list({k for line in (value or "").split("\n") if (k := line_key(line, index.min_chars))})
                 for value in texts.to_pylist()]]

    named = docs.select(column(key).cast("long").alias("doc"), column(text).alias("text")).where("doc is not null")
    rows = map_texts(named, "text", ["doc"], "keys array<binary>", keys)
    return _changed(index, rows.select(F.explode("keys").alias("key"), "doc", F.lit(1).alias("change")))


def remove_documents(index: LineIndex, docs: DataFrame, *, key: str = "doc_id") -> LineIndex:
    """The index as if the documents with the keys in ``docs`` had never been added."""
    if not index.references:
        return index
    gone = docs.select(column(key).cast("long").alias("doc")).distinct()
    held = _held(_references(docs.sparkSession, index).join(gone, "doc", "left_semi"))
    return _changed(index, held.select("key", "doc", (-F.col("held")).cast("int").alias("change")))


def _references(spark: SparkSession, index: LineIndex) -> DataFrame:
    return spark.read.schema(_REFERENCES).parquet(*index.references)


def _held(references: DataFrame) -> DataFrame:
    """Each line and document that is still there, once."""
    return references.groupBy("key", "doc").agg(F.sum("change").alias("held")).where("held > 0")


def _changed(index: LineIndex, changes: DataFrame) -> LineIndex:
    """The index after appending ``changes``; only their lines are counted anew."""
    spark = changes.sparkSession
    folder = run_folder(spark, "line-index")
    changes.write.parquet(f"{folder}/references")
    changed = spark.read.schema(_REFERENCES).parquet(f"{folder}/references").select("key").distinct()
    grown = index._replace(references=(*index.references, f"{folder}/references"),
                           frequent=f"{folder}/frequent", filters=f"{folder}/filters")
    touched = _references(spark, grown)
    if index.references:
        touched = touched.join(changed, "key", "left_semi")
    frequent = (touched.groupBy("key").agg(F.sum("change").alias("references"))
                .where(F.col("references") >= index.min_docs).select("key"))
    if index.references:
        before = spark.read.parquet(index.frequent)
        filters = spark.read.parquet(index.filters)
        frequent = frequent.union(before.join(changed, "key", "left_anti"))
    else:
        before = spark.createDataFrame([], "key binary")
        filters = spark.createDataFrame([], "shard int, filter binary")
    frequent.write.parquet(grown.frequent)
    frequent = spark.read.parquet(grown.frequent)
    keys = frequent.count()
    while keys > SHARD_KEYS * grown.shards:
        grown = grown._replace(shards=2 * grown.shards)
    if grown.shards > index.shards:  # deal all lines to new filters
        before, filters = before.limit(0), filters.limit(0)
    turns = (frequent.join(before, "key", "left_anti").select("key", F.lit(True).alias("enters"))
             .union(before.join(frequent, "key", "left_anti").select("key", F.lit(False))))
    (filters.groupBy("shard").cogroup(turns.withColumn("shard", _shard(grown)).groupBy("shard"))
     .applyInArrow(_turned, "shard int, filter binary").write.parquet(grown.filters))
    return grown


def _shard(index: LineIndex) -> Column:
    return F.pmod(F.xxhash64("key"), F.lit(index.shards)).cast("int")


def _hashes(keys: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(keys.to_pylist()), np.uint64)[::2]


def _turned(old: pa.Table, turns: pa.Table) -> pa.Table:
    """A shard's filter after keys enter or leave it."""
    cuckoo = CuckooFilter.from_bytes(old["filter"][0].as_py()) if len(old) else CuckooFilter()
    if len(turns):
        hashes, enters = _hashes(turns["key"]), turns["enters"].to_numpy()
        cuckoo.delete(hashes[~enters])
        cuckoo.insert(np.sort(hashes[enters]))
    shard = (old if len(old) else turns)["shard"][0].as_py()
    return pa.table({"shard": pa.array([shard], pa.int32()), "filter": pa.array([cuckoo.to_bytes()], pa.binary())})


def _passing(spark: SparkSession, index: LineIndex) -> DataFrame:
    """References that the filters let through; the others are not repeated.

    Filters go to the tasks in passes of at most ``PASS_BYTES``.
    """
    references = _references(spark, index).withColumn("shard", _shard(index))
    sizes = (spark.read.parquet(index.filters).select("shard", F.octet_length("filter").alias("size"))
             .orderBy("shard").collect())
    passes: list[list[int]] = [[]]
    held = 0
    for row in sizes:
        if passes[-1] and held + row["size"] > PASS_BYTES:
            passes.append([])
            held = 0
        passes[-1].append(row["shard"])
        held += row["size"]
    result = None
    for shards in passes:
        rows = spark.read.parquet(index.filters).where(F.col("shard").isin(shards)).collect()
        shipped = spark.sparkContext.broadcast({r["shard"]: bytes(r["filter"]) for r in rows})

        def test(batches: Iterator[pa.RecordBatch], shipped=shipped) -> Iterator[pa.RecordBatch]:
            filters = {shard: CuckooFilter.from_bytes(data) for shard, data in shipped.value.items()}
            for batch in batches:
                shard, hashes = batch["shard"].to_numpy(), _hashes(batch["key"])
                passed = np.zeros(len(batch), bool)
                order = np.argsort(shard, kind="stable")
                cuts = np.flatnonzero(np.diff(shard[order])) + 1
                for rows in np.split(order, cuts):
                    if len(rows) and shard[rows[0]] in filters:
                        passed[rows] = filters[shard[rows[0]]].contains(hashes[rows])
                yield batch.filter(pa.array(passed)).select(["key", "doc", "change"])

        found = references.mapInArrow(test, _REFERENCES)
        result = found if result is None else result.union(found)
    return result


def drop_repeated_lines(docs: DataFrame, index: LineIndex, *, text: str = "text",
                        key: str = "doc_id") -> DataFrame:
    """``docs`` without the repeated lines that another document keeps.

    Every repeated line stays in the document with the largest key that holds it,
    and goes from all others; ``docs`` are documents that the index holds.  Returns
    one row per row: the key, ``n_lines`` (before), ``n_dropped`` and ``text`` (the
    other lines, joined by line feeds).  A null or empty text is one empty line.
    Rows that repeat a key count as one document; rows without a key stay whole.
    """
    spark = docs.sparkSession
    shared_root(spark)
    named = docs.select(column(key).cast("long").alias("doc"), column(text).alias("text"))
    held = _held(_passing(spark, index)).select("key", "doc").checkpoint()
    keepers = (held.groupBy("key").agg(F.count("*").alias("documents"), F.max("doc").alias("keeper"))
               .where(F.col("documents") >= index.min_docs).checkpoint())  # apart from the join, which can then be split
    drops = (held.join(keepers, "key").where("doc <> keeper").groupBy("doc")
             .agg(F.collect_list("key").alias("drops")))

    def drop(texts: pa.Array, drops: pa.Array) -> list[list]:
        rows = []
        for value, keys in zip(texts.to_pylist(), drops.to_pylist()):
            lines = (value or "").split("\n")
            gone = frozenset(keys or ())
            kept = [x for x in lines if line_key(x, index.min_chars) not in gone] if gone else lines
            rows.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
        return [list(c) for c in zip(*rows)]

    return (map_texts(named.join(drops, "doc", "left"), "text", ["doc"], "n_lines long, n_dropped long, text string",
                      drop, beside=["drops"]).withColumnRenamed("doc", key))
