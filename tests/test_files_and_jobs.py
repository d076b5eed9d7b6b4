"""File round trips and whole-job laws."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from larkspur.jobs import catalogue as catalogue_jobs
from larkspur.jobs import text as text_jobs
from larkspur.plans import catalogue as plan
from larkspur.sources.csv import csv_scan, write_csv
from larkspur.sources.schemas import FILMS_SCHEMA
from larkspur.sources.tables import read_table
from larkspur.sources.text_files import lines_source, write_text_files
from tests.conftest import assert_same_rows, data_dir


def test_csv_round_trip_keeps_quotes_line_breaks_and_padding(spark):
    # Made-up catalogue rows with text that CSV must quote.
    rows = [(1, 'say "hi", ok', "line one\nline two", "  padded  ", float("nan"), 1994),
            (2, "", "中文，逗号", None, 7.5, None),
            (3, "plain", "a\r\nb", " ", None, 2001)]
    df = spark.createDataFrame(rows, "id bigint, a string, b string, c string, r double, y int")
    path = os.path.join(tempfile.mkdtemp(prefix="larkspur-csv-"), "out")
    write_csv(df.repartition(2), path)
    back = csv_scan(spark, path)
    assert dict(back.dtypes) == {"id": "int", "a": "string", "b": "string", "c": "string",
                                 "r": "double", "y": "int"}
    got = {r.id: r for r in back.collect()}
    assert got[1].a == 'say "hi", ok' and got[1].b == "line one\nline two"
    assert got[1].c == "  padded  " and math.isnan(got[1].r) and got[1].y == 1994
    assert got[2].a is None and got[2].b == "中文，逗号" and got[2].y is None
    assert got[3].b == "a\r\nb" and got[3].c == " " and got[3].r is None


def test_text_files_round_trip(spark):
    # Made-up lines: tabs, wide spaces, a trailing carriage return, a null line.
    rows = [(1, "f/a.txt", 1, "first\tline　x"), (2, "f/a.txt", 2, None),
            (3, "f/a.txt", 3, "ends in cr\r"), (4, "f/b.txt", 1, "  b one "),
            (5, "f/b.txt", 2, "")]
    df = spark.createDataFrame(rows, "line_id bigint, source string, line_no int, line string")
    path = os.path.join(tempfile.mkdtemp(prefix="larkspur-text-"), "files")
    write_text_files(df.repartition(3), path)
    folders = sorted(os.listdir(path))
    expected_folders = ["source=f%2Fa.txt", "source=f%2Fb.txt"]
    assert [f for f in folders if f.startswith("source=")] == expected_folders
    a_files = [f for f in os.listdir(os.path.join(path, folders[folders.index("source=f%2Fa.txt")]))
               if f.startswith("part-")]
    assert len(a_files) == 1
    a_path = os.path.join(path, "source=f%2Fa.txt", a_files[0])
    with open(a_path, encoding="utf-8", newline="") as fh:
        assert fh.read() == "first\tline　x\n\nends in cr\r\n"
    back = sorted(r.line for r in lines_source(spark, path).collect())
    assert back == sorted(["first\tline　x", "", "ends in cr", "  b one ", ""])


def test_text_lines_load_row_count(spark):
    tables = data_dir("odd")
    assert text_jobs.text_lines_load(spark, tables).count() == \
        read_table(spark, tables, "text_lines").count()


def test_cleaning_laws(spark):
    films = read_table(spark, data_dir("odd"), "films", FILMS_SCHEMA)
    once = plan.cleaned(films)
    twice = plan.cleaned(once)
    assert_same_rows(twice.collect(), once.collect())
    dropped = films.where(F.col("original_title").isNull() | F.col("directors").isNull())
    assert once.count() + dropped.count() == films.count()
    filled = plan.fill_missing_defaults(films)
    assert filled.count() == films.count()
    assert_same_rows(plan.fill_missing_defaults(filled).collect(), filled.collect())


def test_results_do_not_depend_on_partitioning(spark):
    films = read_table(spark, data_dir("sf0.01"), "films", FILMS_SCHEMA)
    for query in (plan.genre_ratings, plan.yearly_trend, plan.rating_rank_per_year,
                  plan.top_films_per_genre):
        assert_same_rows(query(films.repartition(7)).collect(), query(films).collect())


def test_clean_catalogue_writes_consistent_reports(spark):
    tables = data_dir("odd")
    cleaned = catalogue_jobs.clean_catalogue(spark, tables)
    part_file = cleaned.inputFiles()[0].replace("file:", "")
    run = os.path.dirname(os.path.dirname(part_file))
    audit = spark.read.parquet(os.path.join(run, "report_audit")).collect()[0]
    expected = catalogue_jobs.catalogue_cleaning_audit(spark, tables).collect()[0]
    assert audit.asDict() == expected.asDict()
    missing = spark.read.parquet(os.path.join(run, "report_missing"))
    assert missing.count() == len(FILMS_SCHEMA.fields)
    describe = spark.read.parquet(os.path.join(run, "report_describe"))
    assert sorted(r.column_name for r in describe.collect()) == sorted(plan.DESCRIBED)
    schema = spark.read.parquet(os.path.join(run, "report_schema")).orderBy("position")
    assert [r.column_name for r in schema.collect()] == FILMS_SCHEMA.fieldNames()


def test_analysis_run_holds_all_four_results(spark):
    out = catalogue_jobs.catalogue_analysis_run(spark, data_dir("sf0.01"))
    counts = dict(out.groupBy("result").count().collect())
    expected = {name: getattr(catalogue_jobs, name)(spark, data_dir("sf0.01")).count()
                for name in ("genre_ratings", "most_rated", "yearly_trend", "top_rated_per_year")}
    assert counts == expected


def test_command_line_runner_writes_a_job_result(spark):
    from larkspur.__main__ import main

    out = os.path.join(tempfile.mkdtemp(prefix="larkspur-cli-"), "result")
    main(["yearly_trend", data_dir("sf0.01"), "--out", out])
    expected = catalogue_jobs.yearly_trend(spark, data_dir("sf0.01")).collect()
    assert_same_rows(spark.read.parquet(out).collect(), expected)


def test_store_table_merges_idempotently(spark):
    from larkspur.jobs import sensors as sensor_jobs
    from larkspur.operators.keyed_store import create_store

    tables, table = data_dir("odd"), "test_reading_store"
    create_store(sensor_jobs.store(spark, tables), table)
    messages = sensor_jobs.messages(spark, tables)
    before = spark.table(table)
    held = before.count()
    sensor_jobs.upsert_store(spark, table, messages)
    once = spark.table(table).collect()
    sensor_jobs.upsert_store(spark, table, messages)
    assert_same_rows(spark.table(table).collect(), once)
    assert before.count() == held < len(once)  # who read the table before still can
    sensor_jobs.sweep_store(spark, table, "2025-03-07T00:00:00+00:00")
    swept = spark.table(table)
    assert swept.where(F.col("expires_at") <= F.lit("2025-03-07 00:00:00")).count() == 0


def test_failed_change_leaves_the_store_table(spark):
    from larkspur.operators.keyed_store import create_store, replace_records

    table = "test_unchanged_store"
    create_store(spark.createDataFrame([("a", 1)], "k string, v int"), table)
    with pytest.raises(Exception, match="no change"):
        replace_records(table, spark.table(table).withColumn("v", F.raise_error(F.lit("no change")).cast("int")))
    assert [tuple(r) for r in spark.table(table).collect()] == [("a", 1)]


def test_cleaning_report_pieces(spark):
    films = read_table(spark, data_dir("odd"), "films", FILMS_SCHEMA)
    report = plan.clean_catalogue(spark, films)
    assert report.cleaned.count() == plan.cleaned(films).count()
    audit = report.audit.collect()[0]
    assert audit.rows_before == films.count()
    assert audit.rows_after_drop == audit.rows_after_fill == report.cleaned.count()
    assert report.missing.count() == report.schema.count() == len(films.columns)
    assert report.describe.count() == len(plan.DESCRIBED)
