"""Starting streams, choosing where their rows go, and reading their state."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

#: A folder, or a function that turns the outgoing rows into a writer, for brokers and other systems.
Target = str | Callable[[DataFrame], DataStreamWriter]


def writer_to(rows: DataFrame, target: Target, form: str = "parquet",
              options: Mapping[str, str] | None = None) -> DataStreamWriter:
    """A writer of ``rows`` to ``target``; a folder gets each row once, as files of type ``form``."""
    if callable(target):
        return target(rows)
    return rows.writeStream.format(form).options(**(options or {})).option("path", target)


def run_available(writer: DataStreamWriter, checkpoint: str, continuous: bool = False,
                  processing_time: str = "10 seconds") -> StreamingQuery:
    """Start a query with its checkpoint.

    By default it processes everything available now, in as many micro-batches
    as the source's rate limits give, and stops; ``continuous`` keeps it running
    with a processing-time trigger instead.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if continuous:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def read_state(spark: SparkSession, checkpoint: str, schema: StructType, *columns: str | Column) -> DataFrame:
    """``columns`` of the state of a stream as of its last micro-batch; no rows before its first."""
    try:
        return spark.read.format("statestore").load(checkpoint).select(*columns)
    except PySparkException as error:
        if error.getCondition() != "STDS_COMMITTED_BATCH_UNAVAILABLE":
            raise
        return spark.createDataFrame([], schema)
