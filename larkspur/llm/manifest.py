"""A Merkle manifest of a dataset: proof for every row that it is part of the whole.

Each row has a digest, its leaf.  The leaves of a group (a source, say) form a tree:
every 16 consecutive nodes of a level become the hash of their digests, until one is
left, the group's subroot.  The subroots form a tree of the same kind under one root.
A row's witness lists its siblings on the way up; with them anyone can recompute the
root from that row alone.

Trees grow by appending.  Witnesses of open subtrees are partial, and each sibling
that completes extends them.  Tasks grow aligned blocks of leaves; the blocks' roots
are then appended to trees of their own, and so on, so that no task holds a group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from larkspur.llm.texts import column
from larkspur.operators.ranking import number_rows

#: Nodes that become one of the next level, and levels that one task grows at a time.
FANOUT = 16
BLOCK_LEVELS = 3
BLOCK = FANOUT ** BLOCK_LEVELS

_OUT_ROWS = 1024
_PATH = "array<struct<before: string, after: string>>"


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of a row's fields, each ``-`` if null, else its length in bytes, ``:`` and its text."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def folded_root(digest: Column, path: Column) -> Column:
    """The root that a row's witness gives for ``digest``; the true one only for the row's own leaf."""
    return F.aggregate(path, digest, lambda x, run: F.sha2(F.concat(run["before"], x, run["after"]), 256))


def siblings_digest(path: Column) -> Column:
    """SHA-256 of all sibling digests of a witness, from the leaf upwards."""
    return F.sha2(F.array_join(F.transform(path, lambda run: F.concat(run["before"], run["after"])), ""), 256)


class GrowingTree:
    """A hash tree that takes digests one by one and keeps the witness of each up to date.

    A witness is a list of (run of siblings, own place in it), from the digest upwards.
    Subtrees share their runs, so what completes beside a subtree extends the witnesses
    of all that it holds.
    """

    def __init__(self) -> None:
        self.runs: list[list[str]] = []
        self.inside: list[list[list]] = []  # witnesses of all that the open run of a level holds

    def append(self, digest: str) -> list[tuple[list[str], int]]:
        witness: list[tuple[list[str], int]] = []
        self._place(0, digest, [witness])
        return witness

    def close(self, levels: int) -> str:
        """Complete the open runs below ``levels``, where one node is left; its digest."""
        for level in range(levels):
            if self.runs[level]:
                self._complete(level)
        for witness in self.inside[levels]:
            witness.pop()  # the root is in no run
        return self.runs[levels][0]

    def _place(self, level: int, digest: str, inside: list[list]) -> None:
        if level == len(self.runs):
            self.runs.append([])
            self.inside.append([])
        run = self.runs[level]
        for witness in inside:
            witness.append((run, len(run)))
        run.append(digest)
        self.inside[level] += inside
        if len(run) == FANOUT:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, inside = self.runs[level], self.inside[level]
        self.runs[level], self.inside[level] = [], []
        self._place(level + 1, hashlib.sha256("".join(run).encode()).hexdigest(), inside)


def _levels(block: int, size: int) -> int:
    """Levels above the nodes of a block: all, unless it holds its whole tree."""
    if block:
        return BLOCK_LEVELS
    return next(h for h in range(BLOCK_LEVELS + 1) if FANOUT ** h >= size)


def _in_blocks(nodes: DataFrame) -> DataFrame:
    """Rows with a ``block``, whole blocks in one task, in order; a header's place is -1."""
    return nodes.repartition("group", "block").sortWithinPartitions("group", "block", "position")


def _block_roots(nodes: DataFrame) -> DataFrame:
    """One row (group, position, digest) per block of (group, position, digest)."""
    rows = nodes.select("group", "position", "digest", F.shiftright("position", 4 * BLOCK_LEVELS).alias("block"))
    schema = StructType([rows.schema["group"], rows.schema["position"], rows.schema["digest"]])
    arrow = to_arrow_schema(schema)

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple[object, int, str]] = []
        tree, group, block, size = GrowingTree(), None, 0, 0
        for batch in batches:
            groups = batch.column(0)
            for at, (position, digest) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())):
                if position % BLOCK == 0:  # places of a tree have no gaps, so a block starts here
                    if size:
                        done.append((group, block, tree.close(_levels(block, size))))
                    tree, group, block, size = GrowingTree(), groups[at].as_py(), position // BLOCK, 0
                tree.append(digest)
                size += 1
            yield pa.RecordBatch.from_pylist([dict(zip(arrow.names, d)) for d in done], schema=arrow)
            done = []
        if size:
            last = (group, block, tree.close(_levels(block, size)))
            yield pa.RecordBatch.from_pylist([dict(zip(arrow.names, last))], schema=arrow)

    return _in_blocks(rows).mapInArrow(grow, schema)


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The nodes of each round of blocks, and (group, position 0, digest) of what remains."""
    rounds = []
    while True:
        rounds.append(nodes)
        nodes = _block_roots(nodes).checkpoint()
        if not nodes.agg(F.max("position")).first()[0]:
            return rounds, nodes


def _with_witnesses(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``nodes`` with ``path`` and ``subroot``, given those of their blocks' roots in ``above``."""
    rows = nodes.withColumn("block", F.shiftright("position", 4 * BLOCK_LEVELS))
    heads = above.select("group", F.col("position").alias("block"), F.lit(-1).cast("long").alias("position"),
                         "path", "subroot")
    kept = [f for f in rows.schema if f.name != "block"]
    schema = StructType([*kept, StructField("subroot", StringType()), *StructType.fromDDL(f"path {_PATH}")])
    arrow = to_arrow_schema(schema)

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[pa.RecordBatch] = []
        witnesses: list[tuple[list, tuple[str, list]]] = []  # of all rows held, each with what is above its block
        tree, above, block, size = GrowingTree(), ("", []), 0, 0
        for batch in batches:
            names = batch.schema.names
            digests = batch.column(names.index("digest")).to_pylist()
            places = batch.column(names.index("position")).to_numpy()
            blocks = batch.column(names.index("block")).to_numpy()
            start = 0
            for head in [*np.flatnonzero(places < 0).tolist(), len(batch)]:
                witnesses += [(tree.append(digest), above) for digest in digests[start:head]]
                size += head - start
                if head > start:
                    rows.append(batch.slice(start, head - start))
                if head == len(batch):
                    break
                if size:
                    tree.close(_levels(block, size))
                if len(witnesses) >= _OUT_ROWS:
                    yield from written(rows, witnesses)
                    rows, witnesses = [], []
                tree, block, size, start = GrowingTree(), int(blocks[head]), 0, head + 1
                above = (batch.column(names.index("subroot"))[head].as_py(),
                         [(r["before"], r["after"]) for r in batch.column(names.index("path"))[head].as_py()])
        if size:
            tree.close(_levels(block, size))
        yield from written(rows, witnesses)

    def written(rows: list[pa.RecordBatch], witnesses: list) -> Iterator[pa.RecordBatch]:
        if not rows:
            return
        table = pa.Table.from_batches(rows).select([f.name for f in kept]).combine_chunks()
        for start in range(0, len(witnesses), _OUT_ROWS):
            part = witnesses[start:start + _OUT_ROWS]
            runs = [[*(("".join(run[:at]), "".join(run[at + 1:])) for run, at in witness), *upper]
                    for witness, (_, upper) in part]
            offsets = np.concatenate(([0], np.cumsum([len(r) for r in runs])))
            sides = [pa.array([run[side] for path in runs for run in path], pa.string()) for side in (0, 1)]
            paths = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(
                sides, fields=list(arrow.field("path").type.value_type)), type=arrow.field("path").type)
            batch = table.slice(start, len(part)).combine_chunks().to_batches()[0]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([subroot for _, (subroot, _) in part], pa.string()), paths], schema=arrow)

    return _in_blocks(rows.unionByName(heads, allowMissingColumns=True)).mapInArrow(grow, schema)


def _descend(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    for nodes in reversed(rounds):
        above = _with_witnesses(nodes, above)
    return above


def build_manifest(docs: DataFrame, fields: Sequence[str], *, key: str = "doc_id", group: str = "source",
                   keep: Sequence[str] = ()) -> DataFrame:
    """Leaf, subroot, root and witness of every row of ``docs``.

    A leaf is the digest of ``fields``.  Leaves of one ``group`` ascend by ``key``, null
    first and rows that repeat a key by leaf; groups ascend bytewise, and null is the
    first of them.  Returns one row per row: the key, the ``keep`` columns, ``leaf``,
    ``subroot``, ``root`` and ``path``, the witness: for each level, from the row's own
    upwards, the digests ``before`` and ``after`` it in its run.  A table without rows
    has no root.
    """
    leaves = docs.select(column(group).alias("group"), column(key).alias("_id_"),
                         *(column(c).alias(f"_keep_{i}_") for i, c in enumerate(keep)),
                         leaf_digest(*(column(f) for f in fields)).alias("digest"))
    numbered = number_rows(leaves, ["group"], [F.col("_id_").asc_nulls_first(), F.col("digest")])
    rounds, subroots = _climb(numbered.withColumn("position", F.col("position") - 1))

    named = number_rows(subroots.select(F.col("group").alias("name"), "digest"), [], [F.col("name").asc_nulls_first()])
    groups, root = _climb(named.select(F.lit(0).alias("group"), F.col("position") - 1, "digest", "name")
                          .toDF("group", "position", "digest", "name"))
    found = root.first()
    no_path = F.array().cast(_PATH)
    above = _descend(groups, root.select("group", "position", no_path.alias("path"), F.lit("").alias("subroot")))
    above = above.select(F.col("name").alias("group"), F.lit(0).cast("long").alias("position"), "path",
                         F.col("digest").alias("subroot"))
    return _descend(rounds, above).select(
        F.col("_id_").alias(key), *(F.col(f"_keep_{i}_").alias(c) for i, c in enumerate(keep)),
        F.col("digest").alias("leaf"), "subroot", F.lit(found["digest"] if found else None).alias("root"), "path")
