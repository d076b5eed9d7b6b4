"""Approximate queries checked against exact brute-force answers."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from larkspur.jobs import catalogue, sensors, text
from larkspur.operators.words import frequent_words
from larkspur.plans import catalogue as catalogue_plan
from larkspur.plans import sensors as sensor_plan
from larkspur.sources.schemas import ENVELOPE_SCHEMA, FILMS_SCHEMA, TEXT_LINES_SCHEMA
from larkspur.sources.tables import read_table
from tests.conftest import data_dir


def _check_heavy_hitters(result: dict[str, int], lines: list[str | None],
                         support: float, error: float) -> None:
    truth = collections.Counter(w for line in lines if line for w in line.split())
    total = sum(truth.values())
    for word, count in truth.items():
        if count >= support * total:
            assert word in result, word
        if count < error * total:
            assert word not in result, word
    for word, est in result.items():
        assert truth[word] - error * total <= est <= truth[word], word


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_top_words_bounds(spark, scale):
    lines = read_table(spark, data_dir(scale), "text_lines", TEXT_LINES_SCHEMA)
    result = {r.word: r.est_count for r in text.approx_top_words(spark, data_dir(scale)).collect()}
    _check_heavy_hitters(result, [r.line for r in lines.collect()], 0.001, 0.0005)


def test_frequent_words_prunes_under_small_capacity(spark):
    # Made-up text: a few frequent words among many rare ones, over several partitions.
    lines = [f"common rare{i} also{i % 7} x{i % 3}" for i in range(3000)]
    df = spark.createDataFrame([(s,) for s in lines], "line string").repartition(6)
    result = {r.word: r.est_count
              for r in frequent_words(df, "line", support=0.05, error=0.02).collect()}
    _check_heavy_hitters(result, lines, 0.05, 0.02)
    assert {"common", "x0", "x1", "x2"} <= set(result)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_reading_keys_within_five_percent(spark, scale):
    messages = read_table(spark, data_dir(scale), "sensor_messages", ENVELOPE_SCHEMA)
    exact = dict(sensor_plan.accepted(messages).groupBy("device_id")
                 .agg(F.count_distinct("store_key").alias("n")).collect())
    est = dict(sensors.approx_distinct_reading_keys(spark, data_dir(scale)).collect())
    assert est.keys() == exact.keys()
    for device, n in exact.items():
        if n < 100:
            assert est[device] == n, device
        else:
            assert abs(est[device] - n) <= 0.05 * n, device


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_rating_quantiles_rank_error(spark, scale):
    films = read_table(spark, data_dir(scale), "films", FILMS_SCHEMA)
    pairs = catalogue_plan.genre_pairs(catalogue_plan.analysis_base(films))
    usable = pairs.where(F.col("rating_score").isNotNull() & ~F.isnan("rating_score"))
    values = {r.genre: sorted(r.v) for r in
              usable.groupBy("genre").agg(F.collect_list("rating_score").alias("v")).collect()}
    rows = catalogue.approx_rating_quantiles(spark, data_dir(scale)).collect()
    assert {r.genre for r in rows} == set(values)
    for r in rows:
        v = values[r.genre]
        n = len(v)
        assert r.rated_count == n
        assert r.q25 <= r.q50 <= r.q75
        for q, target in ((r.q25, 0.25), (r.q50, 0.5), (r.q75, 0.75)):
            assert q in v
            # some rank holding the value q lies within 0.01 n of the target rank
            lo = v.index(q) + 1
            hi = n - v[::-1].index(q)
            assert lo - 0.01 * n - 1 <= target * n <= hi + 0.01 * n + 1, (r.genre, q)
