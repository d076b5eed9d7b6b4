"""Readings that are recognised by their text, so that the search for rejects need not parse them."""

from __future__ import annotations

from pyspark.sql import functions as F

from larkspur.functions.readings import decode_columns, is_plain_reading
from larkspur.plans import sensors as plan

# All payloads here are made up for the test.
PLAIN = [
    '{"device_id": "a-1", "temperature": 19.4, "humidity": 50, "timestamp": 1740787200.25}',
    '{"timestamp":-5,"fw":"2.4.1","ok":true,"humidity":null,"device_id":""}',
    '{"device_id": "a", "timestamp": 0}',
]
PARSED = [  # acceptable or not, but not to be told from the text alone
    '', '{', '{}', 'null', '[{"device_id": "a", "timestamp": 1}]',
    '{"device_id": "a"}', '{"timestamp": 1}', '{"x": "device_id", "timestamp": 1}',
    '{"device_id": 5, "timestamp": 1}', '{"device_id": null, "timestamp": 1}',
    '{"device_id": "a", "timestamp": "1"}', '{"device_id": "a", "timestamp": null}',
    '{"device_id": "a", "timestamp": 01}', '{"device_id": "a", "timestamp": 1.}',
    '{"device_id": "a", "timestamp": 1, "temperature": "19.4"}',
    '{"device_id": "a", "timestamp": 1, "humidity": true}',
    '{"device_id": "a", "device_id": 5, "timestamp": 1}',
    '{"device_id": "a", "timestamp": 1, "temperature": Infinity}',
    '{"device_id": "a", "timestamp": 1},"x":{"y": 1}', '{"device_id": "a", "timestamp": 1} x',
    '{"device_id": "a", "timestamp": 1}\n', '{"device_id": "a", "timestamp": 1,}',
    '{"device_id": "a\tb", "timestamp": 1}', '{"device_id": "a\\q", "timestamp": 1}',
    '{"device_id": "é", "timestamp": 1}', '{"device_id": "a", "timestamp": 1e3}',
]


def test_plain_readings_are_accepted_and_nothing_else_is_plain(spark):
    rows = spark.createDataFrame([(p,) for p in [*PLAIN, *PARSED]], "payload string")
    found = rows.select("payload", is_plain_reading(F.col("payload")).alias("plain"),
                        decode_columns(F.col("payload"))["reason"].alias("reason")).collect()
    assert [r.payload for r in found if r.plain] == PLAIN
    assert all(r.reason is None for r in found if r.plain)


def test_rejects_are_those_of_a_full_decode(spark):
    rows = [(i, plan.READINGS_TOPIC, "edge", p) for i, p in enumerate([*PLAIN, *PARSED, None])]
    messages = (spark.createDataFrame(rows, "msg_id long, topic string, client_id string, payload string")
                .withColumn("arrival_time", F.timestamp_micros(F.col("msg_id"))))
    expected = plan.rejects_of(plan.decode(messages)).collect()
    assert len(expected) > 15
    assert sorted(plan.quarantine(messages).collect()) == sorted(expected)
    counts = {r.reason: r.rejected for r in plan.rejects_by_reason(messages).collect()}
    assert counts == {reason: sum(r.reason == reason for r in expected) for reason in {r.reason for r in expected}}
