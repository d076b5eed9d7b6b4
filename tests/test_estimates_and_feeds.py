"""Rating estimates against brute force, hard cases of device time lines, and text feeds."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone

import pytest

from larkspur.plans import catalogue, sensors
from larkspur.sources.messages import read_text_feed, write_text_feed
from larkspur.sources.schemas import ENVELOPE_SCHEMA, FORWARDED_SCHEMA
from larkspur.sources.tables import read_table
from larkspur.streaming.messages import forward
from tests.conftest import assert_same_rows, data_dir

START = datetime(2025, 3, 1, tzinfo=timezone.utc)
FILMS = "film_id bigint, genres string, rating_score double"


def _estimates(spark, rows):
    return {r.film_id: r.estimated_rating
            for r in catalogue.rating_estimates(spark.createDataFrame(rows, FILMS)).collect()}


def test_estimates_equal_brute_force(spark):
    draw = random.Random(5)
    rows = [(draw.randrange(40), "/".join(draw.choices("abcd", k=2)), draw.choice([None, math.nan, 3.0, 7.5, 9.1]))
            for _ in range(90)] + [(100, None, 4.0), (101, "", None)]

    def mean_of_others(film, wanted, prior, start):
        held = [r for f, _, r in rows if f != film and f in wanted and r is not None and r == r]
        return (sum(held) + prior * start) / (len(held) + prior)

    genres = {f: {g for f2, text, _ in rows if f2 == f and text is not None for g in text.split("/")}
              for f, _, _ in rows}
    expected = {}
    for film, own in genres.items():
        overall = mean_of_others(film, genres, 0, 0)
        parts = [mean_of_others(film, {f for f, g in genres.items() if genre in g}, 5, overall) for genre in own]
        expected[film] = sum(parts) / len(parts) if parts else overall
    assert _estimates(spark, rows) == pytest.approx(expected)


def test_estimate_ignores_own_rating_and_follows_genres(spark):
    rows = [(i, f"g{i % 4}", 2.0 * (i % 4) + 1) for i in range(400)]
    films = spark.createDataFrame(rows, FILMS)
    error = catalogue.estimate_error(films, catalogue.rating_estimates(films)).first()
    assert error.ratings == 400 and error.error < error.error_of_mean / 2
    changed = [(0, "g0", 9.9), *rows[1:]]
    assert _estimates(spark, changed)[0] == pytest.approx(_estimates(spark, rows)[0])


def test_estimates_without_any_rating(spark):
    assert _estimates(spark, [(1, None, None), (2, "a", math.inf)]) == {1: 5.0, 2: 5.0}
    assert _estimates(spark, [(1, "a", 8.0)]) == {1: 5.0}


# Device messages made up for these tests.
def _messages(spark, rows):
    return spark.createDataFrame(
        [(i, topic, "edge", payload, START + timedelta(seconds=at)) for i, (topic, payload, at) in enumerate(rows)],
        ENVELOPE_SCHEMA)


def _reading(ts, device="a"):
    return "sensors/temperature", f'{{"device_id":"{device}","timestamp":{ts}}}'


def _status(ts, status, device="a"):
    return "sensors/status", f'{{"device_id":"{device}","timestamp":{ts},"status":"{status}"}}'


def test_silence_of_exactly_an_hour_is_no_outage(spark):
    messages = _messages(spark, [(*_reading(1), 100), (*_reading(1), 3700), (*_reading(1), 7300.5),
                                 (*_reading(1, "b"), 3000), ("other", "", 10901)])
    found = sensors.device_outages(messages).collect()
    assert_same_rows(found, [("a", START + timedelta(seconds=3700), START + timedelta(seconds=7300.5), 3600.5),
                             ("a", START + timedelta(seconds=7300.5), None, 3600.5),
                             ("b", START + timedelta(seconds=3000), None, 7901.0)])


def test_status_is_the_latest_up_to_the_reading(spark):
    messages = _messages(spark, [
        (*_reading(50), 0), (*_status(60, "old"), 0), (*_status(60, "same time"), 0), (*_reading(60), 0),
        (*_reading(1e12), 0), (*_status("NaN", "never"), 0), (*_reading("NaN"), 0), (*_reading(70, "A"), 0),
        ("sensors/status", '{"device_id":"a","timestamp":65,"status":1}', 0), (*_reading(-1), 0)])
    got = {r.msg_id: (r.status, r.status_ts) for r in sensors.readings_with_status(messages).collect()}
    none = (None, None)
    assert got == {0: none, 3: ("same time", 60.0), 4: ("same time", 60.0), 6: none, 7: none, 9: none}


def test_gateway_sends_each_message_once_across_restarts(spark, tmp_path):
    feed, out, checkpoint = (str(tmp_path / n) for n in ("feed", "out", "checkpoint"))
    odd = ["", '{"device_id":"a","timestamp":1,"note":"\\u2028\\t"}', 'cut "off\r\n  {', " spaces  "]
    first = _messages(spark, [("sensors/temperature", p, 0.123456) for p in odd] + [("other", "x", 1)])
    write_text_feed(first, feed)
    forward(spark, feed, out, checkpoint)
    write_text_feed(first, feed)  # delivered again: messages of their own
    forward(spark, feed, out, checkpoint)
    forward(spark, feed, out, checkpoint)
    at = START + timedelta(microseconds=123456)
    expected = [(i, "readings/clean" if i == 1 else "readings/rejected", p, at) for i, p in enumerate(odd)]
    assert_same_rows(read_text_feed(spark, out, FORWARDED_SCHEMA).collect(), expected * 2)


def test_a_feed_is_cut_into_files_without_moving_its_messages(spark, tmp_path):
    messages = read_table(spark, data_dir("sf0.001"), "sensor_messages", ENVELOPE_SCHEMA).coalesce(1)
    write_text_feed(messages, f"{tmp_path}/feed", 500)
    files = list((tmp_path / "feed").glob("part-*"))
    assert len(files) == -(-messages.count() // 500) > 1
    assert_same_rows(read_text_feed(spark, f"{tmp_path}/feed", ENVELOPE_SCHEMA).collect(), messages.collect())
