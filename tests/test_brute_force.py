"""Whole-table checks against plain-Python definitions of the same rules."""

from __future__ import annotations

import collections
import json
import math

import pytest
from pyspark.sql import functions as F

from larkspur.functions.readings import reading_key
from larkspur.jobs import sensors, text
from larkspur.plans import sensors as sensor_plan
from larkspur.sources.schemas import TEXT_LINES_SCHEMA
from larkspur.sources.tables import read_table
from tests.conftest import data_dir


def _is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def python_decode(payload: str):
    """Reason and (device, timestamp, temperature, humidity, key) by the json module."""
    try:
        doc = json.loads(payload)
    except ValueError:
        return "invalid_json", None
    if not isinstance(doc, dict):
        return "invalid_json", None
    if not isinstance(doc.get("device_id"), str):
        return "bad_device_id", None
    if not _is_number(doc.get("timestamp")):
        return "bad_timestamp", None
    for field in ("temperature", "humidity"):
        if doc.get(field) is not None and not _is_number(doc[field]):
            return "bad_value", None

    def num(field):
        return None if doc.get(field) is None else float(doc[field])

    ts = float(doc["timestamp"])
    return None, (doc["device_id"], ts, num("temperature"), num("humidity"),
                  f"sensor:{doc['device_id']}:{int(ts)}")


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decoding_agrees_with_the_json_module(spark, scale):
    decoded = sensor_plan.decode(sensors.messages(spark, data_dir(scale))).withColumn(
        "store_key", reading_key(F.col("device_id"), F.col("reading_ts")))
    for row in decoded.collect():
        reason, values = python_decode(row.payload)
        assert row.reason == reason, row.payload
        if values:
            got = (row.device_id, row.reading_ts, row.temperature, row.humidity, row.store_key)
            assert all(_same(a, b) for a, b in zip(values, got)), row.payload


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_word_counts_agree_with_str_split(spark, scale):
    lines = read_table(spark, data_dir(scale), "text_lines", TEXT_LINES_SCHEMA)
    truth = collections.Counter(w for r in lines.collect() if r.line for w in r.line.split())
    got = dict(text.word_count(spark, data_dir(scale)).collect())
    assert got == dict(truth)
