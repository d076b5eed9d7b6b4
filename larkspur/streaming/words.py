"""Streaming word count over text lines landing as Parquet files.

The count per word is Spark streaming state (checkpointed with the query), so a restart
neither loses a line nor counts it twice.  Each micro-batch also appends the words whose
count changed to a table that others can follow.  Counts only rise, so the highest one
of a word is the latest, even if a replayed batch appended its rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larkspur.operators.words import words
from larkspur.sources.schemas import TEXT_LINES_SCHEMA, WORD_COUNTS_SCHEMA
from larkspur.streaming.sinks import read_state, run_available


def line_stream(spark: SparkSession, source: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(TEXT_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def count_words(spark: SparkSession, source: str, sink: str, checkpoint: str,
                max_files_per_trigger: int | None = None,
                continuous: bool = False) -> StreamingQuery:
    """Maintain word counts of the lines landing under ``source``."""
    counts = (words(line_stream(spark, source, max_files_per_trigger), "line")
              .groupBy("word").agg(F.count(F.lit(1)).alias("word_count")))
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(lambda changed, _: changed.write.mode("append").parquet(sink)))
    return run_available(writer, checkpoint, continuous)


def read_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The current count of every word, from the stream's state."""
    return read_state(spark, checkpoint, WORD_COUNTS_SCHEMA, "key.word", F.col("value.count").alias("word_count"))
