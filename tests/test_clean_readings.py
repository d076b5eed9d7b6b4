"""The clean reading history against plain Python over the same messages."""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from datetime import datetime, timezone

import pytest

from larkspur.plans.sensors import clean_readings
from larkspur.sources.schemas import ENVELOPE_SCHEMA
from larkspur.sources.tables import read_table
from tests.conftest import assert_same_rows, data_dir

LOWER = {i: i + 32 for i in range(65, 91)}


def no_json(name):
    if name != "NaN":
        raise ValueError(name)
    return math.nan


def number(x):
    if isinstance(x, str) and re.fullmatch(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?", x):
        x = float(x)
    return float(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else None


def clean(payload):
    """The reason for rejecting a payload, or its device, time, temperature and humidity."""
    try:
        body = json.loads(payload, parse_constant=no_json)
    except ValueError:
        return "invalid_json"
    if not isinstance(body, dict):
        return "invalid_json"
    device = body.get("device_id")
    if not isinstance(device, str) or not device.strip(" "):
        return "bad_device_id"
    at = number(body.get("timestamp"))
    if at is None or not 0 <= at < 1e14:
        return "bad_timestamp"
    values = [number(body.get(f)) for f in ("temperature", "humidity")]
    return (device.strip(" ").translate(LOWER), at / 1000 if at >= 1e11 else at,
            *(v if v is not None and math.isfinite(v) and v != -999 else None for v in values))


def check(spark, messages, folder):
    last, reasons, usable = {}, Counter(), 0
    for m in sorted(messages.collect(), key=lambda m: (m["arrival_time"], m["msg_id"])):
        if m["topic"] == "sensors/temperature":
            found = clean(m["payload"])
            if isinstance(found, str):
                reasons[found] += 1
            else:
                usable += 1
                last[found[0], int(found[1])] = (m["msg_id"], *found, m["arrival_time"])
    report = clean_readings(spark, messages, folder)
    assert_same_rows(spark.read.parquet(report.readings).collect(), list(last.values()))
    assert Counter(r["reason"] for r in spark.read.parquet(report.quarantine).collect()) == reasons
    assert (report.replaced, report.quarantined) == (usable - len(last), sum(reasons.values()))
    return report


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_equals_plain_python(spark, tmp_path, scale):
    report = check(spark, read_table(spark, data_dir(scale), "sensor_messages", ENVELOPE_SCHEMA), f"{tmp_path}/clean")
    assert report.repaired > 0


def test_made_up_faults(spark, tmp_path):
    payloads = [  # Made up for the test, with deliberate faults.
        '{"device_id":" A-1 ","timestamp":"5.5","temperature":"1e1","humidity":-999}',
        '{"device_id":"a-1","timestamp":5.9,"temperature":" 7","humidity":-999.0}',
        '{"device_id":"b","timestamp":1700000000123,"temperature":NaN,"humidity":true}',
        '{"device_id":"b","timestamp":99999999999,"temperature":[1],"humidity":"NaN"}',
        '{"device_id":"  ","timestamp":1}', '{"device_id":7,"timestamp":1}', '{"device_id":"c","timestamp":-1}',
        '{"device_id":"c","timestamp":100000000000000}', '{"device_id":"c","timestamp":NaN}', '{"device_id":"c"}',
        '{"device_id":"d","timestamp":0,"temperature":-0.0}', '{"device_id":"e","timestamp":"1\\n"}', "{", "", "[]"]
    at = datetime(2025, 3, 1, tzinfo=timezone.utc)
    rows = [(i, "sensors/temperature", "c", p, at) for i, p in enumerate(payloads)] + [(99, "other", "c", "{", at)]
    assert check(spark, spark.createDataFrame(rows, ENVELOPE_SCHEMA), f"{tmp_path}/clean").repaired == 4
