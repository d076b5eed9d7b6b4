"""The store that forgets: records end an hour after their last write, for good."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from larkspur.jobs import sensors_sql
from larkspur.sources.messages import ENVELOPE_SCHEMA, STORE_SCHEMA
from larkspur.sources.tables import read_table
from larkspur.streaming import expiring
from tests.conftest import assert_same_rows, data_dir, duck_rows

HOUR = 3_600_000_000


def land_part(messages, source: str) -> None:
    messages.coalesce(1).write.mode("append").parquet(source)


def test_records_equal_the_reference_across_restarts(spark):
    out = tempfile.mkdtemp(prefix="larkspur-expiring-")
    source, prior, expired, ckpt = (os.path.join(out, n) for n in ("source", "prior", "expired", "ckpt"))
    tables = data_dir("sf0.01")
    read_table(spark, tables, "reading_store", STORE_SCHEMA).write.parquet(prior)
    messages = read_table(spark, tables, "sensor_messages", ENVELOPE_SCHEMA)
    cuts = messages.approxQuantile("msg_id", [0.3, 0.6], 0.0)
    land_part(messages.where(F.col("msg_id") <= cuts[0]), source)
    expiring.keep_live(spark, source, expired, ckpt, prior)
    land_part(messages.where((F.col("msg_id") > cuts[0]) & (F.col("msg_id") <= cuts[1])), source)
    land_part(messages.where(F.col("msg_id") > cuts[1]), source)
    expiring.keep_live(spark, source, expired, ckpt, prior, max_files_per_trigger=1)
    expiring.keep_live(spark, source, expired, ckpt, prior)  # nothing new arrived

    latest = messages.agg(F.unix_micros(F.max("arrival_time"))).first()[0]
    records = expiring.read_records(spark, expired, ckpt, latest)
    columns, expected = duck_rows(tables, sensors_sql.EXPIRING_STORE)
    assert records.columns == columns
    assert_same_rows(records.collect(), expected)
    # The store holds live records only, and the log each expired one once.
    live = [r for r in expected if not r[-1]]
    assert live and expiring.read_kept(spark, ckpt).count() == len(live)


def test_lifetimes_to_the_microsecond_and_rejects_that_move_the_clock(spark):
    out = tempfile.mkdtemp(prefix="larkspur-expiring-")
    source, expired, ckpt = (os.path.join(out, n) for n in ("source", "expired", "ckpt"))

    def message(msg_id, device, micros):  # made up for this test
        payload = json.dumps({"device_id": device, "timestamp": 5, "n": msg_id}) if device else "{"
        return msg_id, "sensors/temperature", "edge", payload, micros

    def arrive(*rows):
        frame = spark.createDataFrame(list(rows), "msg_id long, topic string, client_id string, payload string, t long")
        land_part(frame.withColumn("arrival_time", F.timestamp_micros("t")).drop("t"), source)
        expiring.keep_live(spark, source, expired, ckpt)

    arrive(message(1, "a", 0), message(2, "b", 0))
    arrive(message(3, "a", HOUR - 1), message(4, "b", HOUR))
    found = expiring.read_records(spark, expired, ckpt, HOUR).collect()
    assert sorted((r.store_key, json.loads(r.value)["n"], r.expired) for r in found) == [
        ("sensor:a:5", 3, False), ("sensor:b:5", 2, True), ("sensor:b:5", 4, False)]
    arrive(message(5, None, 3 * HOUR))
    assert expiring.read_kept(spark, ckpt).count() == 0
    assert expiring.read_expired(spark, expired).count() == 3
