"""Filtering by keys without shuffling the rows that have no partner."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from larkspur.operators.key_filter import mark_possible, without_keys
from tests.llm.conftest import make_text


@pytest.fixture
def joins_shuffle(spark):
    """Small tables are joined as large ones are."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_keys_that_repeat_are_negative_or_missing(spark):
    rows = spark.createDataFrame([(k, str(i)) for i, k in enumerate([*range(-500, 500), 3, 3, None, 2**62])], "k long, v string")
    keys = spark.createDataFrame([(k,) for k in [*range(-500, 0, 2), 3, 3, None, 2**62]], "k long")
    left = without_keys(rows, keys, "k")
    assert left.columns == rows.columns
    assert Counter(left.collect()) == Counter(rows.join(keys, "k", "left_anti").collect())
    marked = mark_possible(rows, keys, "k", "mark").where("mark")
    assert marked.join(keys, "k", "left_semi").count() == rows.join(keys, "k", "left_semi").count()
    assert marked.count() < 300
    assert without_keys(rows, keys.limit(0), "k").count() == rows.count()


def test_documents_without_copies_are_not_shuffled(spark, joins_shuffle, tmp_path):
    rows = [(i, make_text(40, i)) for i in range(40)] + [(40, make_text(40, 0) + " x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, frame, str(tmp_path))
    # A row that was shuffled no longer knows the file it was read from.
    files = {r["doc_id"]: r["file"] for r in left.select("doc_id", F.input_file_name().alias("file")).collect()}
    assert set(files) == set(range(40)) and all(files.values())
