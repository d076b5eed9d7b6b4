"""Sensor jobs over ``sensor_messages`` and ``reading_store`` in a tables folder.

``as_of`` instants are parameters with the defaults used for the landed data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from larkspur.operators.keyed_store import create_store, replace_records
from larkspur.plans import devices
from larkspur.plans import sensors as plan
from larkspur.session import run_folder
from larkspur.sources.messages import ENVELOPE_SCHEMA, STORE_SCHEMA
from larkspur.sources.tables import read_table

LIVE_AS_OF = "2025-03-05T12:00:00+00:00"
SWEEP_AS_OF = "2025-03-01T00:30:00+00:00"


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message envelopes of the landed topic."""
    return read_table(spark, tables_dir, "sensor_messages", ENVELOPE_SCHEMA)


def store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "reading_store", STORE_SCHEMA)


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.decode_messages(messages(spark, tables_dir))


def quarantine_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quarantined messages to a side table and return it."""
    out = run_folder(spark, "quarantine")
    plan.quarantine(messages(spark, tables_dir)).write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def ingest_rejects_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.rejects_by_reason(messages(spark, tables_dir))


def reading_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.reading_keys(messages(spark, tables_dir))


def reading_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.reading_log_lines(messages(spark, tables_dir))


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.latest_readings(messages(spark, tables_dir))


def expire_after(spark: SparkSession, tables_dir: str, as_of: str = LIVE_AS_OF) -> DataFrame:
    return plan.expire_after(messages(spark, tables_dir), as_of)


def live_readings(spark: SparkSession, tables_dir: str, as_of: str = LIVE_AS_OF) -> DataFrame:
    return plan.live_readings(store(spark, tables_dir), messages(spark, tables_dir), as_of)


def live_reading_values(spark: SparkSession, tables_dir: str,
                        as_of: str = LIVE_AS_OF) -> DataFrame:
    return plan.live_reading_values(store(spark, tables_dir), messages(spark, tables_dir), as_of)


def late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.late_readings(messages(spark, tables_dir))


def approx_distinct_reading_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.distinct_keys_per_device(messages(spark, tables_dir))


def reading_missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.reading_missing_profile(messages(spark, tables_dir))


def reading_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.reading_describe(messages(spark, tables_dir))


def repeated_reading_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.repeated_keys(messages(spark, tables_dir))


def device_top_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.device_top_readings(messages(spark, tables_dir))


def live_keys_per_device(spark: SparkSession, tables_dir: str,
                         as_of: str = LIVE_AS_OF) -> DataFrame:
    return plan.live_keys_per_device(store(spark, tables_dir), messages(spark, tables_dir), as_of)


def device_hourly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.device_hourly_stats(messages(spark, tables_dir))


def device_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.device_outages(messages(spark, tables_dir))


def readings_with_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.readings_with_status(messages(spark, tables_dir))


def temperature_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.temperature_outliers(messages(spark, tables_dir))


def clean_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean reading history and the quarantine, report the counts, return the history."""
    report = plan.clean_readings(spark, messages(spark, tables_dir), run_folder(spark, "clean_readings"))
    print(f"repaired {report.repaired}, replaced {report.replaced}, quarantined {report.quarantined} messages")
    return spark.read.parquet(report.readings)


def temperature_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return devices.temperature_shifts(messages(spark, tables_dir))


def hourly_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return devices.hourly_grid(messages(spark, tables_dir))


def silent_devices_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    return devices.silent_clients_peak(messages(spark, tables_dir))


def _store_copy(spark: SparkSession, tables_dir: str) -> str:
    """A new catalogue table that holds the prior store."""
    table = f"reading_store_{uuid.uuid4().hex}"
    create_store(store(spark, tables_dir), table)
    return table


def upsert_store(spark: SparkSession, table: str, new_messages: DataFrame) -> None:
    """Upsert accepted readings into the store table ``table``.

    Merging the same messages again leaves the same records.
    """
    replace_records(table, plan.merge_into_store(spark.table(table), new_messages))


def sweep_store(spark: SparkSession, table: str, as_of: str) -> None:
    """Remove the entries expired at ``as_of`` from the store table ``table``."""
    replace_records(table, plan.sweep_expired(spark.table(table), as_of))


def store_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert all accepted readings into a copy of the store; return that table."""
    table = _store_copy(spark, tables_dir)
    upsert_store(spark, table, messages(spark, tables_dir))
    return spark.table(table)


def store_expiry_sweep(spark: SparkSession, tables_dir: str,
                       as_of: str = SWEEP_AS_OF) -> DataFrame:
    """Remove expired entries from a copy of the store; return that table."""
    table = _store_copy(spark, tables_dir)
    sweep_store(spark, table, as_of)
    return spark.table(table)
