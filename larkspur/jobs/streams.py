"""Streaming jobs run over a folder where messages or text lines land as Parquet files.

Each job runs its stream over everything that has landed (in micro-batches of
``files_per_batch`` files), with a checkpoint in a fresh run folder, and
returns the sink's final content as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.session import run_folder
from larkspur.sources.messages import read_text_feed
from larkspur.sources.schemas import ENVELOPE_SCHEMA, FORWARDED_SCHEMA, STORE_RECORD_SCHEMA
from larkspur.streaming import expiring, status
from larkspur.streaming import messages as msg_streams
from larkspur.streaming import words as word_streams


def subscribe_topic(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    out = run_folder(spark, "subscribe_topic")
    msg_streams.mirror_topic(spark, source, f"{out}/topic", f"{out}/checkpoint",
                             max_files_per_trigger=files_per_batch)
    return msg_streams.read_mirror(spark, f"{out}/topic")


def publish_readings(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    out = run_folder(spark, "publish_readings")
    msg_streams.publish(spark, source, f"{out}/outgoing", f"{out}/checkpoint",
                        max_files_per_trigger=files_per_batch)
    return msg_streams.read_published(spark, f"{out}/outgoing")


def message_gateway(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """Pass the text feed at ``source`` on to an outgoing one; return what went out."""
    out = run_folder(spark, "message_gateway")
    msg_streams.forward(spark, source, f"{out}/outgoing", f"{out}/checkpoint",
                        max_files_per_trigger=files_per_batch)
    return read_text_feed(spark, f"{out}/outgoing", FORWARDED_SCHEMA)


def sensor_ingest(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """Ingest readings, rejects and log lines; return the keyed store."""
    out = run_folder(spark, "sensor_ingest")
    msg_streams.ingest(spark, source, f"{out}/store", f"{out}/checkpoint", max_files_per_trigger=files_per_batch)
    return msg_streams.read_store(spark, f"{out}/store")


def expiring_store(spark: SparkSession, source: str, prior: str, files_per_batch: int = 1) -> DataFrame:
    """Run the store that forgets over all messages at ``source``, from the records in ``prior``.

    Returns every record that ever existed and whether it has expired: expired ones
    come from the log, and the others are all that the store still holds.
    """
    out = run_folder(spark, "expiring_store")
    expiring.quarantine_rejects(spark, source, f"{out}/quarantine", f"{out}/quarantine-checkpoint", files_per_batch)
    expiring.keep_live(spark, source, f"{out}/expired", f"{out}/checkpoint", prior,
                       max_files_per_trigger=files_per_batch)
    arrivals = spark.read.schema(ENVELOPE_SCHEMA).parquet(source)
    latest = arrivals.agg(F.unix_micros(F.max("arrival_time"))).first()[0]
    return expiring.read_records(spark, f"{out}/expired", f"{out}/checkpoint", latest or 0)


def store_compaction(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """Write a snapshot of the keyed store, one record per key, and return it.

    The stream holds only the latest record of each key, so a snapshot costs the same
    however many writes came before.
    """
    out = run_folder(spark, "store_compaction")
    msg_streams.keep_latest(spark, source, f"{out}/checkpoint", max_files_per_trigger=files_per_batch)
    msg_streams.read_latest(spark, f"{out}/checkpoint").write.parquet(f"{out}/snapshot")
    return spark.read.schema(STORE_RECORD_SCHEMA).parquet(f"{out}/snapshot")


def live_status_join(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """Readings whose device sent a status report in the ten minutes before."""
    out = run_folder(spark, "live_status_join")
    status.mark_readings(spark, source, f"{out}/marked", f"{out}/checkpoint", max_files_per_trigger=files_per_batch)
    return status.read_marked(spark, f"{out}/marked")


def streaming_latest_per_key(spark: SparkSession, source: str,
                             files_per_batch: int = 1) -> DataFrame:
    out = run_folder(spark, "latest_per_key_stream")
    msg_streams.keep_latest(spark, source, f"{out}/checkpoint", max_files_per_trigger=files_per_batch)
    return msg_streams.read_latest(spark, f"{out}/checkpoint").drop("value")


def streaming_word_count(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    out = run_folder(spark, "word_count_stream")
    word_streams.count_words(spark, source, f"{out}/changes", f"{out}/checkpoint",
                             max_files_per_trigger=files_per_batch)
    return word_streams.read_counts(spark, f"{out}/checkpoint")
