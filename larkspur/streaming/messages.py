"""Streaming jobs over sensor message envelopes landing as Parquet files.

* ``mirror_topic``  - subscribe to one topic and persist its messages unchanged.
* ``publish``       - re-encode accepted readings as clean JSON on an outgoing topic.
* ``forward``       - pass a text feed on, usable and unusable messages apart.
* ``ingest``        - decode, quarantine rejects, write to the keyed store and log
  one line per stored reading.
* ``keep_latest``   - hold the latest record of each key as the stream's state.

``ingest`` keeps no state: it appends every write, and readers resolve the last one per
key, so the table tells what was live at any instant.  ``keep_latest`` answers only for
now, at a cost that follows the number of keys instead of the stream's age.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larkspur.operators.keyed_store import instant, live_at
from larkspur.plans import sensors as plan
from larkspur.sources.messages import FEED_OPTIONS, message_stream, text_feed_stream
from larkspur.sources.schemas import (
    ENVELOPE_SCHEMA,
    INGESTED_SCHEMA,
    LOG_SCHEMA,
    PUBLISHED_SCHEMA,
    STORE_RECORD_SCHEMA,
)
from larkspur.streaming.sinks import Target, read_state, run_available, writer_to


def mirror_topic(spark: SparkSession, source: str | DataFrame, target: str, checkpoint: str,
                 topic: str = plan.READINGS_TOPIC, max_files_per_trigger: int | None = None,
                 continuous: bool = False) -> StreamingQuery:
    """Persist every message of ``topic`` (valid payload or not) exactly once."""
    stream = plan.on_topic(message_stream(spark, source, max_files_per_trigger), topic)
    return run_available(stream.writeStream.format("parquet").option("path", target),
                         checkpoint, continuous)


def read_mirror(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(target)


def publish(spark: SparkSession, source: str | DataFrame, target: Target, checkpoint: str,
            topic: str = plan.OUTGOING_TOPIC, max_files_per_trigger: int | None = None,
            continuous: bool = False) -> StreamingQuery:
    """Publish each accepted reading as a ``(msg_id, topic, payload)`` JSON message.

    A folder as ``target`` gets each message once.  To send to a broker, pass a function
    that makes the writer, such as ``lambda out: out.selectExpr("topic", "payload AS
    value").writeStream.format("kafka").option(...)``.
    """
    stream = plan.published(message_stream(spark, source, max_files_per_trigger), topic)
    return run_available(writer_to(stream, target), checkpoint, continuous)


def read_published(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(PUBLISHED_SCHEMA).parquet(target)


def forward(spark: SparkSession, source: str, target: Target, checkpoint: str,
            max_files_per_trigger: int | None = None, continuous: bool = False) -> StreamingQuery:
    """Pass the readings of one text feed on to another, each message once.

    Usable and unusable ones go out on topics of their own, with their payload as it came.
    """
    stream = plan.forwarded(text_feed_stream(spark, source, max_files_per_trigger))
    return run_available(writer_to(stream, target, "json", FEED_OPTIONS), checkpoint, continuous)


def ingest(spark: SparkSession, source: str | DataFrame, store: str, checkpoint: str,
           max_files_per_trigger: int | None = None, continuous: bool = False) -> StreamingQuery:
    """Ingest readings into the keyed store at ``store``; the last arrival of each key wins.

    One table takes every message of the topic: stored readings with their log line,
    and rejected ones with the reason, in partitions of their own.
    """
    received = plan.received(message_stream(spark, source, max_files_per_trigger))
    writer = received.writeStream.format("parquet").partitionBy("outcome").option("path", store)
    return run_available(writer, checkpoint, continuous)


def _ingested(spark: SparkSession, store: str, outcome: str) -> DataFrame:
    return spark.read.schema(INGESTED_SCHEMA).parquet(store).where(F.col("outcome") == outcome)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The keyed store as of the last micro-batch: one record per key."""
    records = _ingested(spark, store, plan.STORED).select(*STORE_RECORD_SCHEMA.fieldNames())
    return plan.resolve_records(records).select(*STORE_RECORD_SCHEMA.fieldNames())


def read_live(spark: SparkSession, store: str, as_of: datetime | str,
              ttl_seconds: int = plan.TTL_SECONDS) -> DataFrame:
    """Live records of the ingested store at ``as_of``: keys whose last write
    arrived within ``ttl_seconds`` before it, with that write's record.

    The time filter is applied before resolving, so Parquet footers let the scan skip
    row groups outside the last hour.
    """
    live = live_at(_ingested(spark, store, plan.STORED), "store_key", "written_at", ("written_at", "msg_id"),
                   [c for c in STORE_RECORD_SCHEMA.fieldNames() if c != "store_key"],
                   instant(as_of), ttl_seconds)
    return live.select(*STORE_RECORD_SCHEMA.fieldNames())


def read_quarantine(spark: SparkSession, store: str) -> DataFrame:
    """Rejected messages with their raw payload and the reason."""
    return _ingested(spark, store, plan.REJECTED).select(
        "msg_id", F.col("value").alias("payload"), "reason", F.col("written_at").alias("arrival_time"))


def read_log(spark: SparkSession, store: str) -> DataFrame:
    """One line per stored reading."""
    return _ingested(spark, store, plan.STORED).select(*LOG_SCHEMA.fieldNames())


def keep_latest(spark: SparkSession, source: str | DataFrame, checkpoint: str,
                max_files_per_trigger: int | None = None, continuous: bool = False) -> StreamingQuery:
    """Hold the latest record of each key as the stream's state; ``read_latest`` reads it."""
    writes = plan.store_records(plan.accepted(message_stream(spark, source, max_files_per_trigger)))
    record = F.struct("written_at", "msg_id", "value", *plan.READING_COLUMNS)
    latest = writes.groupBy("store_key").agg(F.max(record).alias("last"))
    return run_available(latest.writeStream.outputMode("update").format("noop"), checkpoint, continuous)


def read_latest(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The record of each key that ``keep_latest`` holds, as of its last micro-batch."""
    fields = [f"value.max.{f}" for f in STORE_RECORD_SCHEMA.fieldNames() if f != "store_key"]
    return read_state(spark, checkpoint, STORE_RECORD_SCHEMA, "key.store_key", *fields)
