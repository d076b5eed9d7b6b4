"""Message envelopes as the broker delivers them, and the keyed store layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from larkspur.sources.schemas import ENVELOPE_SCHEMA, STORE_SCHEMA

__all__ = ["ENVELOPE_SCHEMA", "STORE_SCHEMA", "message_stream", "read_text_feed", "text_feed_stream", "write_text_feed"]

# One JSON object per line; timestamps keep their microseconds.
FEED_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "lineSep": "\n"}


def message_stream(spark: SparkSession, source: str | DataFrame,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded DataFrame of envelopes landing as Parquet files under ``source``.

    The declared envelope schema is used as is, so a file with other columns
    cannot silently change the stream's types.  A streaming DataFrame with the
    envelope columns (from a broker, say) is taken as it is.
    """
    if isinstance(source, DataFrame):
        return source.select(*ENVELOPE_SCHEMA.fieldNames())
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def write_text_feed(messages: DataFrame, path: str, rows_per_file: int = 0) -> None:
    """Add ``messages`` to the text feed at ``path``, one JSON object per line.

    ``rows_per_file`` cuts the feed into files as it is written, so that a reader can take
    it in parts, without moving the messages between tasks first; 0 sets no limit.
    """
    messages.write.mode("append").options(**FEED_OPTIONS, maxRecordsPerFile=rows_per_file).json(path)


def text_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded DataFrame of the envelopes that arrive in a text feed."""
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).options(**FEED_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.json(path)


def read_text_feed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All messages of a text feed so far."""
    return spark.read.schema(schema).options(**FEED_OPTIONS).json(path)
