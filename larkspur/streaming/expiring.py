"""A keyed store kept by a stream that forgets each record an hour after its last write.

A record is a session of its key: writes that follow each other within the lifetime
replace one another, and a session that ends is an expired record.  Live records are
the stream's state, so Spark frees their space when they expire, and a restart or a
replayed batch changes neither them nor the log of expired records.  With very many
live records, keep the state in RocksDB (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larkspur.operators.keyed_store import expires_at, instant
from larkspur.plans import sensors as plan
from larkspur.sources.messages import message_stream
from larkspur.sources.schemas import QUARANTINE_SCHEMA, STORE_SCHEMA
from larkspur.streaming.sinks import run_available


def keep_live(spark: SparkSession, source: str | DataFrame, expired: str, checkpoint: str,
              prior: str | None = None, ttl_seconds: int = plan.TTL_SECONDS, lateness: str = "1 minute",
              max_files_per_trigger: int | None = None, continuous: bool = False) -> StreamingQuery:
    """Keep the live records of ``source`` as state and log each to ``expired`` once it expires.

    ``prior`` is the folder of an existing store, whose records are taken over by the
    first micro-batch.  The clock is the latest arrival of any message.  Messages may
    arrive out of order by up to ``lateness``, and records are kept that much longer;
    a write that a later micro-batch brings even later is passed over.
    """
    writes = plan.attempted_writes(message_stream(spark, source, max_files_per_trigger))
    if prior:
        writes = writes.unionByName(plan.store_writes(spark.readStream.schema(STORE_SCHEMA).parquet(prior)))
    # The condition names the clock's own column, so that Spark applies it after the
    # clock has seen the row: rejected messages move the time on as well.
    accepted = F.when(F.col("store_key").isNotNull(), F.col("written_at")).isNotNull()
    # A write exactly one lifetime later starts a new record, hence one microsecond less.
    lifetime = F.session_window("written_at", f"{ttl_seconds * 1_000_000 - 1} microseconds")
    records = (writes.withWatermark("written_at", lateness).where(accepted)
               .groupBy("store_key", lifetime)
               .agg(F.max(F.struct(*plan.WRITE_ORDER, "value")).alias("last"))
               .select("store_key", "last.value", "last.written_at")
               .withColumn("expires_at", expires_at("written_at", ttl_seconds)))
    return run_available(records.writeStream.format("parquet").option("path", expired), checkpoint, continuous)


def quarantine_rejects(spark: SparkSession, source: str | DataFrame, target: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, continuous: bool = False) -> StreamingQuery:
    """Set unusable reading messages aside with their payload and the reason."""
    rejects = plan.quarantine(message_stream(spark, source, max_files_per_trigger))
    return run_available(rejects.writeStream.format("parquet").option("path", target), checkpoint, continuous)


def read_expired(spark: SparkSession, expired: str) -> DataFrame:
    """The log of expired records."""
    return spark.read.schema(STORE_SCHEMA).parquet(expired)


def read_kept(spark: SparkSession, checkpoint: str, ttl_seconds: int = plan.TTL_SECONDS) -> DataFrame:
    """The records that the stream holds, as of its last micro-batch."""
    state = spark.read.format("statestore").load(checkpoint)
    return (state.select("value.store_key", "value.max.value", "value.max.written_at")
            .withColumn("expires_at", expires_at("written_at", ttl_seconds)))


def read_records(spark: SparkSession, expired: str, checkpoint: str, as_of: datetime | str | int) -> DataFrame:
    """Every record that ever existed, and whether it had expired by ``as_of``."""
    records = read_expired(spark, expired).unionByName(read_kept(spark, checkpoint))
    return records.withColumn("expired", F.col("expires_at") <= instant(as_of))


def read_rejects(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(target)
