"""Running a function over whole texts, batch by batch, inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from larkspur.llm.hashed_words import CHUNK_BYTES, chunks


def column(name: str) -> Column:
    """The column called ``name``, whatever characters the name holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def map_texts(docs: DataFrame, text: str, keep: Sequence[str], results: str,
              function: Callable[..., Sequence], max_bytes: int = CHUNK_BYTES,
              beside: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns of every row plus what ``function`` returns for its text.

    ``function`` gets an Arrow array of about ``max_bytes`` of whole texts (null
    as it is), and one array per column of ``beside``, and returns one sequence per
    column of the DDL string ``results``.
    A kept column whose name is also a result column is left out.
    """
    added = StructType.fromDDL(results)
    kept = [c for c in dict.fromkeys(keep) if c not in added.names]
    rows = docs.select(*(column(c).alias(f"_kept_{i}_") for i, c in enumerate(kept)), column(text).cast("string").alias("_text_"),
                       *(column(c).alias(f"_beside_{i}_") for i, c in enumerate(beside)))
    schema = StructType([*(StructField(c, f.dataType) for c, f in zip(kept, rows.schema)), *added])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in chunks(batch.column(len(kept)), max_bytes):
                others = [batch.column(len(kept) + 1 + i).slice(start, len(texts)) for i in range(len(beside))]
                found = [x if isinstance(x, pa.Array) else pa.array(x, arrow.field(len(kept) + i).type)
                         for i, x in enumerate(function(texts, *others))]
                before = [batch.column(i).slice(start, len(texts)) for i in range(len(kept))]
                yield pa.RecordBatch.from_arrays(before + found, names=arrow.names)

    return rows.mapInArrow(run, schema)
