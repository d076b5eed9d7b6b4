"""The stream that marks readings of devices with a fresh status report."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from larkspur.jobs.sensors_sql import LIVE_STATUS_JOIN
from larkspur.sources.schemas import ENVELOPE_SCHEMA
from larkspur.sources.tables import read_table
from larkspur.streaming.status import _events, mark_readings, read_marked
from tests.conftest import assert_same_rows, data_dir, duck_rows

START = datetime(2025, 3, 1, tzinfo=timezone.utc)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_equals_the_batch_answer_over_a_restart(spark, tmp_path, scale):
    messages = read_table(spark, data_dir(scale), "sensor_messages", ENVELOPE_SCHEMA)
    cuts = messages.select(F.unix_micros("arrival_time").alias("at")).approxQuantile("at", [0.0, 0.3, 0.5, 0.8], 0.01)
    at = F.unix_micros("arrival_time")
    for number, (low, high) in enumerate(zip(cuts, [*cuts[1:], float("inf")])):
        messages.where((at >= (low if number else 0)) & (at < high)).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landed")
        if number in (1, 3):  # two runs from one checkpoint, each of two micro-batches
            mark_readings(spark, f"{tmp_path}/landed", f"{tmp_path}/marked", f"{tmp_path}/checkpoint", max_files_per_trigger=1)
    columns, expected = duck_rows(data_dir(scale), LIVE_STATUS_JOIN)
    got = read_marked(spark, f"{tmp_path}/marked")
    assert got.columns == columns and len(expected) > 10
    assert_same_rows(got.collect(), expected)


def test_odd_messages(spark, tmp_path):
    def reading(i, seconds, device="a", temperature="1.5"):
        return (i, "sensors/temperature", "c", f'{{"device_id":"{device}","temperature":{temperature},"timestamp":1}}',
                START + timedelta(seconds=seconds))

    def report(i, seconds, device="a", status='"low"'):
        return (i, "sensors/status", "c", f'{{"device_id":"{device}","status":{status}}}', START + timedelta(seconds=seconds))

    # Messages made up for the test.
    rows = [reading(1, 0), report(2, 0), reading(3, 0), reading(4, 600, temperature="null"), reading(5, 600.000001),
            report(6, 700, status="7"), report(7, 701, device="A"), reading(8, 702), report(9, 800, status='"ok"'),
            report(10, 800), reading(11, 801, temperature="NaN"), reading(12, 801, temperature='"x"'), reading(13, 801, "A")]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.parquet(f"{tmp_path}/landed")
    mark_readings(spark, f"{tmp_path}/landed", f"{tmp_path}/marked", f"{tmp_path}/checkpoint")
    got = sorted((r["msg_id"], str(r["temperature"]), r["report_id"], r["status"]) for r in read_marked(
        spark, f"{tmp_path}/marked").collect())
    assert got == [(3, "1.5", 2, "low"), (4, "None", 2, "low"), (11, "nan", 10, "low"), (13, "1.5", 7, "low")]


def test_a_late_reading_gets_the_report_before_it(spark, tmp_path):
    def arrive(*rows):  # messages made up for the test
        frame = [(i, f"sensors/{kind}", "c", '{"device_id":"a","status":"ok","timestamp":1}', START + timedelta(seconds=s))
                 for i, kind, s in rows]
        spark.createDataFrame(frame, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landed")
        mark_readings(spark, f"{tmp_path}/landed", f"{tmp_path}/marked", f"{tmp_path}/checkpoint")

    arrive((1, "status", 590), (2, "status", 620))
    arrive((3, "temperature", 580), (4, "temperature", 610), (5, "temperature", 1220), (6, "temperature", 1221))
    assert sorted((r.msg_id, r.report_id) for r in read_marked(spark, f"{tmp_path}/marked").collect()) == [(4, 1), (5, 2)]


def test_each_payload_is_parsed_once(spark):
    messages = read_table(spark, data_dir("sf0.001"), "sensor_messages", ENVELOPE_SCHEMA)
    plan = _events(messages)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 4  # readings and reports, each as VARIANTs and as typed fields
