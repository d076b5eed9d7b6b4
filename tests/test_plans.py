"""Physical plans keep the shapes that make the queries scale."""

from __future__ import annotations

import re

from larkspur.jobs import catalogue, sensors, text
from tests.conftest import data_dir


def plan_of(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")  # untruncated scan details
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def scans(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan" in line]


def test_catalogue_queries_stay_in_the_jvm(spark):
    tables = data_dir("sf0.01")
    for job in (catalogue.genre_ratings, catalogue.yearly_trend, catalogue.country_ratings,
                catalogue.catalogue_missing_profile, catalogue.genre_ratings_rated_only):
        plan = plan_of(job(spark, tables))
        assert not re.search(r"Python|ArrowEval|BatchEval", plan), job.__name__


def test_top_k_and_top_n_per_group_limit_before_the_shuffle(spark):
    tables = data_dir("sf0.01")
    assert "TakeOrderedAndProject" in plan_of(catalogue.genre_ratings(spark, tables))
    assert "TakeOrderedAndProject" in plan_of(catalogue.most_rated(spark, tables))
    for job in (catalogue.top_rated_per_year, catalogue.top_films_per_genre,
                sensors.device_top_readings, text.top_words_per_source):
        plan = plan_of(job(spark, tables))
        assert "WindowGroupLimit" in plan and "Partial" in plan, job.__name__


def test_aggregations_combine_before_the_shuffle(spark):
    tables = data_dir("sf0.01")
    plan = plan_of(catalogue.genre_ratings(spark, tables))
    assert "partial_count" in plan and "partial_try_sum" in plan
    plan = plan_of(text.word_count(spark, tables))
    assert "partial_count" in plan


def test_profiles_scan_once(spark):
    tables = data_dir("sf0.01")
    assert len(scans(plan_of(catalogue.catalogue_missing_profile(spark, tables)))) == 1
    assert len(scans(plan_of(catalogue.catalogue_describe(spark, tables)))) == 1


def test_scans_read_only_needed_columns_and_push_filters(spark):
    tables = data_dir("sf0.01")
    scan = scans(plan_of(catalogue.most_rated(spark, tables)))[0]
    read_cols = re.search(r"FileScan parquet \[([^\]]*)\]", scan).group(1)
    assert "summary" not in read_cols and "genres" not in read_cols
    assert "IsNotNull(original_title)" in scan and "IsNotNull(year)" in scan
    live = plan_of(sensors.live_readings(spark, tables))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", live)
    assert any("GreaterThan(arrival_time" in p and "LessThanOrEqual(arrival_time" in p
               for p in pushed)


def test_decoding_starts_no_job_and_has_one_plan(spark):
    from larkspur.plans import sensors as sensor_plan

    # Made-up envelopes; only the plan matters here.
    rows = [(i, "sensors/temperature", "edge-1", '{"device_id": "d", "timestamp": 1}', None)
            for i in range(64)]
    msgs = spark.createDataFrame(
        rows, "msg_id bigint, topic string, client_id string, payload string, "
              "arrival_time timestamp")
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("decoding", "building the query")
    try:
        plans = [plan_of(sensor_plan.decode(msgs.repartition(n)).where("reason IS NULL"))
                 for n in (1, 64)]
        assert not tracker.getJobIdsForGroup("decoding")
    finally:
        spark.sparkContext.setJobGroup("default", "")
    assert all("Generate" not in p and p.count("Exchange") == 1 for p in plans)
