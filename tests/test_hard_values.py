"""Values that the usual tables lack: long decimals, odd JSON, stray carriage returns."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from larkspur.functions.numbers import mean_exact, mean_rounded, mean_rounding_aggs
from larkspur.functions.readings import decode_columns, reading_json, reading_key
from larkspur.sources.text_files import lines_source


@pytest.mark.parametrize("values", [
    [6.6449999], [1e-9, 2e-9], [7.12345678, 7.12345679], [9.9e11] * 30, [-0.005], [0.005, 0.015], [1.005, -3.335],
])
def test_means_match_decimal_arithmetic(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = df.agg(*mean_rounding_aggs(F.col("v"), "v")).select(mean_rounded("v"), mean_exact("v")).first()
    mean = sum(Decimal(repr(v)) for v in values) / len(values)
    assert got[0] == float(mean.quantize(Decimal("0.01"), ROUND_HALF_UP))
    assert got[1] == pytest.approx(float(mean), rel=1e-15)


def test_means_of_values_that_are_no_decimals(spark):
    df = spark.createDataFrame([(1, 1e300), (1, 1e300), (2, float("nan")), (2, 1.0), (3, 9e19), (3, 9e19)],
                               "k int, v double")
    got = {r[0]: r[1] for r in df.groupBy("k").agg(*mean_rounding_aggs(F.col("v"), "v"))
           .select("k", mean_rounded("v")).collect()}
    assert got[1] == 1e300 and got[2] != got[2] and got[3] == 9e19


# Made-up payloads, most of them deliberately not one JSON object.
PAYLOADS = {
    '{"device_id":"a","timestamp":1}': None,
    ' {"timestamp":1.5, "x":[{}], "device_id":"a", "humidity":NaN} ': None,
    "{'device_id':'a','timestamp':1}": "invalid_json",
    '{"device_id":"a","timestamp":1}{"x":1}': "invalid_json",
    '{"device_id":"a","timestamp":1,"temperature":Infinity}': "invalid_json",
    '{"device_id":"a","timestamp":1,"x":[-INF]}': "invalid_json",
    '{"device_id":"a","timestamp":1,"note":"to \\"Infinity, INF"}': None,
    '{"device_id":"a","timestamp":1,"temperature":1e400}': None,
    '{"device_id":"a","timestamp":1} junk }': "invalid_json",
    '{"device_id":"a","timestamp":1},{"x":1}': "invalid_json",
    '{"device_id":"a","timestamp":1},"q":{"x":1}': "invalid_json",
    '{"device_id":"a","timestamp":1}],"q":[{"x":1}': "invalid_json",
    "[]": "invalid_json",
    "": "invalid_json",
    '{"device_id":"a","timestamp":"1"}': "bad_timestamp",
    '{"device_id":"a","timestamp":1,"humidity":"x"}': "bad_value",
}


def test_only_one_json_object_is_accepted(spark):
    df = spark.createDataFrame([(p,) for p in PAYLOADS], "p string")
    got = {r[0]: r[1] for r in df.select("p", decode_columns(F.col("p"))["reason"]).collect()}
    assert got == PAYLOADS


def test_infinite_values_and_very_late_timestamps(spark):
    df = spark.createDataFrame([("d", float("inf"), 1e39)], "d string, t double, ts double")
    key, text = df.select(reading_key(F.col("d"), F.col("ts")),
                          reading_json(F.col("d"), F.col("t"), F.col("t"), F.col("ts"))).first()
    assert key == "sensor:d:1" + "0" * 39
    assert '"temperature":null' in text


def test_carriage_returns_stay_inside_lines(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"one\rtwo\r\nthree\r\r\n\nfour")
    assert [r[0] for r in lines_source(spark, str(tmp_path)).collect()] == ["one\rtwo", "three\r", "", "four"]
