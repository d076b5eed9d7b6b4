"""Hand-written rows with the awkward cases each operator must handle."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row, Window
from pyspark.sql import functions as F

from larkspur.functions.numbers import plain_decimal_text
from larkspur.functions.readings import decode_columns, reading_key
from larkspur.functions.text import tokenize
from larkspur.operators.cleaning import drop_missing, fill_defaults, keep_at_least, keep_between
from larkspur.operators.grouping import rating_stats, split_explode, usable_stats
from larkspur.operators.keyed_store import instant, latest_per_key, live_at
from larkspur.operators.profiling import describe_numeric, missing_profile
from larkspur.operators.ranking import number_rows, top_k, top_n_per_group
from larkspur.plans import sensors as sensor_plan

T0 = datetime(2025, 3, 1, tzinfo=timezone.utc)


def test_split_explode_keeps_empty_items(spark):
    df = spark.createDataFrame([(1, "a// b/a/"), (2, ""), (3, None)], "id int, g string")
    rows = split_explode(df, "g", "item", position="pos").orderBy("id", "pos").collect()
    assert [(r.id, r.pos, r.item) for r in rows] == [
        (1, 1, "a"), (1, 2, ""), (1, 3, " b"), (1, 4, "a"), (1, 5, ""), (2, 1, "")]


def test_tokenize_splits_on_unicode_space(spark):
    df = spark.createDataFrame(
        [("a\tb c　d  e\r",), ("   ",), (None,), ("Data data data,",)], "line string")
    got = [r.t for r in df.select(tokenize(F.col("line")).alias("t")).collect()]
    assert got == [["a", "b", "c", "d", "e"], [], None, ["Data", "data", "data,"]]


_TEXT = st.text(alphabet=st.sampled_from(
    list("ab,.") + ["\t", "\n", "\r", " ", " ", " ", "　", " ", "\x1c",
                    "\x85", "​", "﻿", "é", "字"]), max_size=30)


@settings(max_examples=60, deadline=None)
@given(st.lists(_TEXT, min_size=1, max_size=20))
def test_tokenize_equals_python_split(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = [r.t for r in df.select(tokenize(F.col("line")).alias("t")).collect()]
    assert got == [s.split() for s in lines]


def test_missing_values_by_type(spark):
    # Made-up values: each kind of missing text, NaN and null.
    df = spark.createDataFrame(
        [(None, None, None), ("", float("nan"), 1), ("NaN", 1.0, None), (" Nan ", 2.0, 3),
         (" ", 3.0, 4), ("abc", 4.0, 5)], "s string, d double, i int")
    rows = {r.column_name: r for r in missing_profile(df).collect()}
    assert rows["s"].missing_count == 4
    assert rows["d"].missing_count == 2
    assert rows["i"].missing_count == 2
    assert rows["s"].missing_pct == 66.7
    empty = missing_profile(df.limit(0)).collect()
    assert all(r.missing_pct is None and r.total_rows == 0 for r in empty)


def test_percent_rounds_half_to_even(spark):
    # 1 of 16 is 6.25%, which rounds to 6.2.
    df = spark.createDataFrame([(None if i == 0 else "x",) for i in range(16)], "s string")
    assert missing_profile(df).collect()[0].missing_pct == 6.2


def test_drop_and_fill(spark):
    df = spark.createDataFrame([("", 1.0), (None, 1.0), ("a", float("nan")), ("b", None),
                                ("c", 2.0)], "s string, d double")
    assert sorted(r.s for r in drop_missing(df, ["s"]).collect()) == ["", "a", "b", "c"]
    assert [r.s for r in drop_missing(df, ["d"]).collect()] == ["", None, "c"]
    filled = fill_defaults(df, {"s": "?"}).collect()
    assert [r.s for r in filled] == ["", "?", "a", "b", "c"]


def test_range_filters_drop_nulls(spark):
    df = spark.createDataFrame([(1989,), (1990,), (2025,), (2026,), (None,)], "y int")
    assert [r.y for r in keep_between(df, "y", 1990, 2025).collect()] == [1990, 2025]
    v = spark.createDataFrame([(9999,), (10000,), (None,)], "v bigint")
    assert [r.v for r in keep_at_least(v, "v", 10000).collect()] == [10000]


def test_rounded_mean_is_exact(spark):
    df = spark.createDataFrame(
        [("a", 1.005), ("b", 4.015), ("c", 8.125), ("d", 8.0), ("d", None), ("e", None),
         ("f", float("nan")), ("f", 1.0), ("g", -1.005), ("h", 6.6), ("h", 6.7), ("h", 6.6),
         ("h", 6.68)], "g string, r double")
    half_up = {r.g: r.m for r in rating_stats(df, ["g"], "r", "n", "m").collect()}
    assert half_up["a"] == 1.01 and half_up["b"] == 4.02 and half_up["c"] == 8.13
    assert half_up["d"] == 8.0 and half_up["e"] is None and math.isnan(half_up["f"])
    assert half_up["g"] == -1.01 and half_up["h"] == 6.65
    counts = {r.g: r.n for r in rating_stats(df, ["g"], "r", "n", "m").collect()}
    assert counts["d"] == 2
    even = {r.g: (r.rated_count, r.avg) for r in
            usable_stats(df, ["g"], "r", rounded_name="avg").collect()}
    assert even["a"] == (1, 1.0) and even["b"] == (1, 4.02) and even["c"] == (1, 8.12)
    assert even["d"] == (1, 8.0) and even["f"] == (1, 1.0) and even["e"] == (0, None)


def test_ranking_ties_and_nan_order(spark):
    df = spark.createDataFrame([(i, 5.0) for i in range(4)], "id int, score double")
    rows = top_n_per_group(df.withColumn("g", F.lit(1)), ["g"],
                           [F.desc("score"), F.asc("id")], 3).collect()
    assert sorted(r.id for r in rows) == [0, 1, 2]
    vals = spark.createDataFrame([(float("nan"),), (2.0,), (1.0,), (None,)], "v double")
    got = [r.v for r in top_k(vals, [F.col("v").desc_nulls_last()], 4).collect()]
    assert math.isnan(got[0]) and got[1:] == [2.0, 1.0, None]


def test_number_rows_matches_row_number_on_skewed_groups(spark):
    # One hot group with a third of the rows, a null group and many small ones.
    rows = [(None if i % 11 == 0 else (0 if i % 3 == 0 else i % 17), float(i % 13), i)
            for i in range(3000)]
    df = spark.createDataFrame(rows, "k int, s double, id int")
    order = [F.col("s").desc(), F.col("id").asc()]
    got = number_rows(df, ["k"], order, out="pos", partitions=7)
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("k").orderBy(*order)))
    assert sorted(got.select("id", "pos").collect()) == sorted(want.select("id", "pos").collect())
    flat = number_rows(df, [], order, out="pos", partitions=5)
    want_flat = df.withColumn("pos", F.row_number().over(Window.orderBy(*order)))
    assert sorted(flat.select("id", "pos").collect()) == sorted(
        want_flat.select("id", "pos").collect())


def test_number_rows_without_broadcast_for_wide_keys(spark, monkeypatch):
    # Spans over the byte bound are joined by shuffle instead; the numbering is the same.
    from larkspur.operators import ranking

    monkeypatch.setattr(ranking, "MAX_BROADCAST_BYTES", 0)
    rows = [(None if i % 7 == 0 else "group-" + "x" * (i % 5), i % 4, i) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, s int, id int")
    order = [F.col("s").desc(), F.col("id").asc()]
    got = number_rows(df, ["k"], order, out="pos", partitions=4)
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("k").orderBy(*order)))
    assert sorted(got.select("id", "pos").collect()) == sorted(want.select("id", "pos").collect())
    assert "BroadcastHashJoin" not in got._jdf.queryExecution().executedPlan().toString()


def test_describe_numeric(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "x int")
    r = describe_numeric(df, ["x"]).collect()[0]
    assert (r["count"], r["mean"], r["stddev"], r["min"], r["max"]) == (3, 2.0, 1.0, 1.0, 3.0)
    one = describe_numeric(df.limit(1), ["x"]).collect()[0]
    assert one["stddev"] is None


def test_plain_decimal_text(spark):
    vals = [21.5, 19.07, -999.0, 1e7, 1.5e-4, 1.2345e20, None, float("nan"), 0.001, 123.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = [r.t for r in df.select(plain_decimal_text(F.col("v")).alias("t")).collect()]
    assert got == ["21.5", "19.07", "-999.0", "10000000.0", "0.00015",
                   "123450000000000000000.0", "null", "NaN", "0.001", "123.0"]


# Made-up payloads covering each reject reason and the accepted oddities.
PAYLOADS = [
    ('{oops', "invalid_json"),
    ('', "invalid_json"),
    ('[1, 2]', "invalid_json"),
    ('{"temperature": 1.0, "timestamp": 5}', "bad_device_id"),
    ('{"device_id": 7, "timestamp": 5}', "bad_device_id"),
    ('{"device_id": null, "timestamp": 5}', "bad_device_id"),
    ('{"device_id": "d", "timestamp": "5"}', "bad_timestamp"),
    ('{"device_id": "d"}', "bad_timestamp"),
    ('{"device_id": "d", "timestamp": 5, "temperature": "19.4"}', "bad_value"),
    ('{"device_id": "d", "timestamp": 5, "humidity": true}', "bad_value"),
    ('{"device_id": "d", "timestamp": 5, "temperature": {"a": 1, "a": 2}}', "bad_value"),
    ('{"device_id": {"a": 1, "a": 2}, "timestamp": 5}', "bad_device_id"),
    ('{"device_id": "d", "temperature": {"a": 1, "a": 2}, "timestamp": 5', "invalid_json"),
    ('{"device_id": "d", "timestamp": 1.9, "temperature": NaN, "humidity": null}', None),
    ('{"device_id": "D ", "timestamp": -1.9, "fw": "2", "temperature": -999.0}', None),
    ('{"timestamp": 1741316598606, "device_id": "d", "temperature": 20}', None),
    ('{"device_id": "d", "temperature": "x", "timestamp": 7.5, "temperature": 3}', None),
]


def test_decode_reasons_and_values(spark):
    df = spark.createDataFrame([(p,) for p, _ in PAYLOADS], "payload string")
    cols = decode_columns(F.col("payload"))
    out = df.select(*[c.alias(n) for n, c in cols.items()],
                    reading_key(cols["device_id"], cols["reading_ts"]).alias("key")).collect()
    assert [r.reason for r in out] == [reason for _, reason in PAYLOADS]
    ok = [r for r in out if r.reason is None]
    assert ok[0].key == "sensor:d:1" and math.isnan(ok[0].temperature) and ok[0].humidity is None
    assert ok[1].key == "sensor:D :-1" and ok[1].temperature == -999.0
    assert ok[2].key == "sensor:d:1741316598606" and ok[2].reading_ts == 1741316598606.0
    # A repeated key: the last occurrence counts, as in Python's json module.
    assert ok[3].key == "sensor:d:7" and ok[3].temperature == 3.0


def _envelopes(spark, rows):
    """Envelopes around made-up payloads, one second apart from T0 as given."""
    return spark.createDataFrame(
        [Row(msg_id=i, topic="sensors/temperature", client_id="edge-1", payload=p,
             arrival_time=T0 + timedelta(seconds=s)) for i, (p, s) in enumerate(rows)],
        "msg_id bigint, topic string, client_id string, payload string, arrival_time timestamp")


def test_last_arrival_wins_even_with_older_timestamp(spark):
    msgs = _envelopes(spark, [('{"device_id": "d", "timestamp": 100.9, "temperature": 1}', 0),
                              ('{"device_id": "d", "timestamp": 100.1, "temperature": 2}', 5)])
    rows = sensor_plan.latest_readings(msgs).collect()
    assert len(rows) == 1 and rows[0].reading_ts == 100.1 and rows[0].temperature == 2.0


def test_last_write_wins_even_with_null_values(spark):
    msgs = _envelopes(spark, [('{"device_id": "d", "timestamp": 5, "temperature": 20.5}', 0),
                              ('{"device_id": "d", "timestamp": 5.5, "temperature": null}', 9)])
    rows = sensor_plan.latest_readings(msgs).collect()
    assert len(rows) == 1 and rows[0].temperature is None and rows[0].reading_ts == 5.5


def test_expiry_follows_the_last_write(spark):
    writes = spark.createDataFrame(
        [("k", "v1", T0, 1), ("j", "w1", T0, 2), ("j", "w2", T0 + timedelta(seconds=1800), 3)],
        "key string, value string, t timestamp, seq int")

    def live(seconds):
        at = instant(T0 + timedelta(seconds=seconds))
        return {r.key: r.value for r in
                live_at(writes, "key", "t", ("t", "seq"), ("value",), at, 3600).collect()}

    assert live(3599) == {"k": "v1", "j": "w2"}
    assert live(3600) == {"j": "w2"}
    assert live(4000) == {"j": "w2"}
    assert live(5400) == {}
    assert latest_per_key(writes, "key", ("t", "seq"), ("value",)).count() == 2


def test_merge_twice_changes_nothing_and_sweep(spark):
    msgs = _envelopes(spark, [('{"device_id": "d", "timestamp": 10.5}', 0),
                              ('{"device_id": "d", "timestamp": 10.2}', 60),
                              ('{"device_id": "e", "timestamp": 3}', 60), ('{bad', 70)])
    # A made-up prior store: one key the messages overwrite, one long expired.
    store = spark.createDataFrame(
        [("sensor:d:10", "old", T0 - timedelta(seconds=10), T0 + timedelta(seconds=3590)),
         ("sensor:z:1", "z", T0 - timedelta(hours=2), T0 - timedelta(hours=1))],
        "store_key string, value string, written_at timestamp, expires_at timestamp")
    once = sensor_plan.merge_into_store(store, msgs)
    twice = sensor_plan.merge_into_store(once, msgs)
    assert sorted(once.collect()) == sorted(twice.collect())
    merged = {r.store_key: r for r in once.collect()}
    assert merged["sensor:d:10"].value == '{"device_id": "d", "timestamp": 10.2}'
    assert merged["sensor:d:10"].expires_at == T0.replace(tzinfo=None) + timedelta(seconds=3660)
    assert set(merged) == {"sensor:d:10", "sensor:e:3", "sensor:z:1"}
    swept = sensor_plan.sweep_expired(once, T0)
    assert {r.store_key for r in swept.collect()} == {"sensor:d:10", "sensor:e:3"}


def test_date_columns_are_missing_only_when_null(spark):
    df = spark.createDataFrame([(None,), ("2024-01-01",)], "d string").select(
        F.to_date("d").alias("d"))
    row = missing_profile(df).collect()[0]
    assert (row.missing_count, row.total_rows, row.missing_pct) == (1, 2, 50.0)


def test_lifetime_follows_arrival_not_reading_time(spark):
    day_old = (T0 - timedelta(days=1)).timestamp()
    # Made-up reading stamped a day before it arrives at T0.
    msgs = _envelopes(spark, [(f'{{"device_id": "d", "timestamp": {day_old}}}', 0)])
    live = sensor_plan.expire_after(msgs, T0 + timedelta(seconds=3599)).collect()
    assert len(live) == 1 and live[0].expires_at == T0.replace(tzinfo=None) + timedelta(hours=1)
    assert sensor_plan.expire_after(msgs, T0 + timedelta(seconds=3600)).count() == 0
