"""Finding rows whose texts are equal, however large the groups.

Copies meet in three stages: rows of one partition in the task that reads them,
then the partitions' groups under a salted digest, then the salts' winners.  A text
that fills a third of the table thus reaches the second stage once per partition
and the third once per salt.  Each stage compares whole texts, not only digests.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, BooleanType, LongType, StringType, StructField, StructType

from larkspur.llm.texts import column
from larkspur.session import run_folder

#: Tasks over which the partitions' copies of one text are spread in the second stage.
SALTS = 16

_WHITE = b" \t\n\x0b\x0c\r"
_OUT_BYTES = 4 << 20


def single_spaced(text: str) -> bytes:
    """UTF-8 of ``text`` with each run of ASCII white space replaced by one space."""
    data = text.encode("utf-8", "replace")
    words = b" ".join(data.split())
    if not words:
        return b" " if data else b""
    return b" " * (data[0] in _WHITE) + words + b" " * (data[-1] in _WHITE)


def find_copies(docs: DataFrame, *, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The row that stays for every row: of equal texts, the one with the smallest key.

    Texts are equal when they are identical with each run of ASCII white space as
    one space; null counts as empty.  Returns one row per row of ``docs``: the key,
    ``keep_id`` (the key of the row that stays), ``group_size``, ``kept`` and
    ``text_sha256`` of the single-spaced text.  Exactly one row of a group is kept:
    among rows that repeat the smallest key one stays, and a null key counts as
    larger than any other.

    The second and third stages compare texts as Zstandard frames, which are equal
    when the texts are, as long as all executors run the same pyarrow.
    """
    rows = docs.select(column(key).alias("id"), column(text).cast("string").alias("text"))
    schema = StructType([
        rows.schema["id"], StructField("digest", StringType()), StructField("part", LongType()),
        StructField("leads", BooleanType()), StructField("content", BinaryType()), StructField("size", LongType())])
    arrow = to_arrow_schema(schema)

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per document, then one per distinct text of the partition."""
        base = TaskContext.get().partitionId() << 33
        groups: dict[tuple[bytes, bytes], int] = {}
        sizes: list[int] = []
        least: list[tuple[bool, object, int]] = []  # smallest key of each group and its row
        seen: list[tuple[pa.Array, np.ndarray]] = []
        n = 0
        for batch in batches:
            ids, at = batch.column(0), np.empty(len(batch), np.int64)
            for i, (row_id, value) in enumerate(zip(ids.to_pylist(), batch.column(1))):
                content = single_spaced(value.as_py() or "")
                digest = hashlib.sha256(content).digest()
                packed = pa.compress(content, codec="zstd", asbytes=True)
                group = groups.setdefault((digest, packed), len(sizes))
                if group == len(sizes):
                    sizes.append(0)
                    least.append((row_id is None, row_id, n))
                elif (row_id is None, row_id if row_id is not None else 0) < (
                        least[group][0], least[group][1] if least[group][1] is not None else 0):
                    least[group] = (row_id is None, row_id, n)
                sizes[group] += 1
                at[i] = group
                n += 1
            seen.append((ids, at))
        keys = list(groups)
        leads = np.zeros(n, bool)
        leads[[row for _, _, row in least]] = True
        start = 0
        for ids, at in seen:
            yield pa.RecordBatch.from_arrays([
                ids, pa.array([keys[g][0].hex() for g in at], pa.string()), pa.array(at + base),
                pa.array(leads[start:start + len(at)]), pa.nulls(len(at), pa.binary()),
                pa.nulls(len(at), pa.int64())], names=arrow.names)
            start += len(at)
        first = 0
        while first < len(keys):
            last, held = first, 0
            while last < len(keys) and held < _OUT_BYTES:
                held += len(keys[last][1])
                last += 1
            yield pa.RecordBatch.from_arrays([
                pa.array([row_id for _, row_id, _ in least[first:last]], arrow.field(0).type),
                pa.array([d.hex() for d, _ in keys[first:last]], pa.string()),
                pa.array(np.arange(first, last) + base), pa.nulls(last - first, pa.bool_()),
                pa.array([c for _, c in keys[first:last]], pa.binary()),
                pa.array(sizes[first:last], pa.int64())], names=arrow.names)
            first = last

    folder = run_folder(docs.sparkSession, "exact-copies")
    rows.mapInArrow(combine, schema).write.option("compression", "zstd").parquet(folder)
    combined = docs.sparkSession.read.schema(schema).parquet(folder)

    # A null key sorts last, so the first field of each entry is whether it is null.
    entry = F.struct(F.col("id").isNull().alias("unnamed"), "id", "part", "size")
    salted = (combined.where(F.col("size").isNotNull())
              .groupBy(F.pmod(F.hash("part"), F.lit(SALTS)).alias("salt"), "digest", "content")
              .agg(F.collect_list(entry).alias("entries")))
    classes = (salted.groupBy("digest", "content").agg(F.flatten(F.collect_list("entries")).alias("entries"))
               .select(F.array_min("entries").alias("first"), "entries",
                       F.aggregate("entries", F.lit(0).cast("long"), lambda n, e: n + e["size"]).alias("group_size"))
               .select("first", "group_size", F.explode("entries.part").alias("part")))
    return (combined.where(F.col("size").isNull()).join(classes, "part")
            .select(F.col("id").alias(key), F.col("first.id").alias("keep_id"), "group_size",
                    (F.col("leads") & (F.col("part") == F.col("first.part"))).alias("kept"),
                    F.col("digest").alias("text_sha256")))
