"""Streaming jobs: several micro-batches, restarts and replays give the batch answer."""

from __future__ import annotations

import json
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from larkspur.jobs import sensors_sql, text_sql
from larkspur.jobs import streams as stream_jobs
from larkspur.plans import sensors as sensor_plan
from larkspur.sources.schemas import ENVELOPE_SCHEMA, TEXT_LINES_SCHEMA
from larkspur.sources.tables import read_table
from larkspur.streaming import messages as msg_streams
from larkspur.streaming import words as word_streams
from tests.conftest import assert_same_rows, data_dir, duck_rows

FILES = 4


def land(df, order_col: str, folder: str, files: int = FILES) -> list[str]:
    """Lay ``df`` out as ``files`` Parquet files of consecutive key ranges; return them."""
    bounds = df.approxQuantile(order_col, [i / files for i in range(1, files)], 0.0)
    edges = [None, *bounds, None]
    chunks = []
    for i, (lo, hi) in enumerate(zip(edges[:-1], edges[1:])):
        part = df
        if lo is not None:
            part = part.where(F.col(order_col) > lo)
        if hi is not None:
            part = part.where(F.col(order_col) <= hi)
        path = os.path.join(folder, f"chunk-{i}")
        part.orderBy(order_col).coalesce(1).write.parquet(path)
        chunks.append(path)
    return chunks


def arrive(chunk: str, source: str) -> None:
    """Move one landed chunk's data file into the streaming source folder."""
    os.makedirs(source, exist_ok=True)
    for name in os.listdir(chunk):
        if name.endswith(".parquet"):
            target = os.path.join(source, os.path.basename(chunk) + ".parquet")
            shutil.copy(os.path.join(chunk, name), target)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="larkspur-stream-")


@pytest.fixture(scope="module")
def landed_messages(spark):
    folder = tempfile.mkdtemp(prefix="larkspur-landed-")
    df = read_table(spark, data_dir("sf0.01"), "sensor_messages", ENVELOPE_SCHEMA)
    return land(df, "msg_id", folder)


def test_ingest_equals_batch_answer_across_restarts(spark, landed_messages, scratch):
    source, store, ckpt = (os.path.join(scratch, n) for n in ("source", "store", "ckpt"))
    # Two chunks arrive, the job stops; the rest arrive and it restarts from its checkpoint.
    for chunk in landed_messages[:2]:
        arrive(chunk, source)
    msg_streams.ingest(spark, source, store, ckpt, max_files_per_trigger=1)
    for chunk in landed_messages[2:]:
        arrive(chunk, source)
    msg_streams.ingest(spark, source, store, ckpt, max_files_per_trigger=1)
    columns, expected = duck_rows(data_dir("sf0.01"), sensors_sql.SENSOR_INGEST)
    result = msg_streams.read_store(spark, store)
    assert result.columns == columns
    assert_same_rows(result.collect(), expected)
    # Quarantine and log cover every message of the topic exactly once.
    messages = read_table(spark, data_dir("sf0.01"), "sensor_messages", ENVELOPE_SCHEMA)
    assert_same_rows(msg_streams.read_quarantine(spark, store).collect(), sensor_plan.quarantine(messages).collect())
    assert_same_rows(msg_streams.read_log(spark, store).collect(), sensor_plan.reading_log_lines(messages).collect())


def forget_last_commit(ckpt: str) -> None:
    """Make the next start run the last micro-batch again, as after a crash."""
    commits = os.path.join(ckpt, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_replayed_batch_leaves_the_store_unchanged(spark, landed_messages, scratch):
    source, store, ckpt = (os.path.join(scratch, n) for n in ("source", "store", "ckpt"))
    for chunk in landed_messages:
        arrive(chunk, source)
    msg_streams.ingest(spark, source, store, ckpt, max_files_per_trigger=2)
    before, logged = msg_streams.read_store(spark, store).collect(), msg_streams.read_log(spark, store).count()
    forget_last_commit(ckpt)
    msg_streams.ingest(spark, source, store, ckpt, max_files_per_trigger=2)
    assert_same_rows(msg_streams.read_store(spark, store).collect(), before)
    assert msg_streams.read_log(spark, store).count() == logged


def test_latest_records_across_a_restart_and_a_replay(spark, landed_messages, scratch):
    source, ckpt = (os.path.join(scratch, n) for n in ("source", "ckpt"))
    for chunk in landed_messages[:2]:
        arrive(chunk, source)
    msg_streams.keep_latest(spark, source, ckpt, max_files_per_trigger=1)
    forget_last_commit(ckpt)
    for chunk in landed_messages[2:]:
        arrive(chunk, source)
    msg_streams.keep_latest(spark, source, ckpt, max_files_per_trigger=1)
    columns, expected = duck_rows(data_dir("sf0.01"), sensors_sql.SENSOR_INGEST)
    result = msg_streams.read_latest(spark, ckpt)
    assert result.columns == columns
    assert_same_rows(result.collect(), expected)


def test_snapshot_job_returns_the_resolved_store(spark, landed_messages, scratch):
    source = os.path.join(scratch, "source")
    for chunk in landed_messages:
        arrive(chunk, source)
    result = stream_jobs.store_compaction(spark, source)
    columns, expected = duck_rows(data_dir("sf0.01"), sensors_sql.STORE_COMPACTION)
    assert result.columns == columns
    assert_same_rows(result.collect(), expected)


@pytest.mark.parametrize("job", ["store_compaction", "sensor_ingest", "streaming_latest_per_key"])
def test_store_jobs_on_an_empty_landing(spark, scratch, job):
    source = os.path.join(scratch, "empty")
    os.makedirs(source)
    assert getattr(stream_jobs, job)(spark, source).count() == 0


def test_mirror_topic_delivers_each_message_once(spark, landed_messages, scratch):
    source, target, ckpt = (os.path.join(scratch, n) for n in ("source", "topic", "ckpt"))
    for chunk in landed_messages[:3]:
        arrive(chunk, source)
    msg_streams.mirror_topic(spark, source, target, ckpt, max_files_per_trigger=1)
    arrive(landed_messages[3], source)
    msg_streams.mirror_topic(spark, source, target, ckpt, max_files_per_trigger=1)
    columns, expected = duck_rows(data_dir("sf0.01"), sensors_sql.SUBSCRIBE_TOPIC)
    result = msg_streams.read_mirror(spark, target)
    assert result.columns == columns
    assert_same_rows(result.collect(), expected)


def test_publish_writes_each_reading_once_with_its_decoded_values(spark, landed_messages, scratch):
    source, target, ckpt = (os.path.join(scratch, n) for n in ("source", "out", "ckpt"))
    for chunk in landed_messages:
        arrive(chunk, source)
    msg_streams.publish(spark, source, target, ckpt, max_files_per_trigger=2)
    msg_streams.publish(spark, source, target, ckpt, max_files_per_trigger=2)  # nothing new
    out = msg_streams.read_published(spark, target)
    schema = "device_id string, temperature double, humidity double, timestamp double"
    parsed = out.select("msg_id", "topic", F.from_json("payload", schema).alias("p"),
                        F.json_object_keys("payload").alias("keys"))
    decoded = sensor_plan.decode_messages(
        read_table(spark, data_dir("sf0.01"), "sensor_messages", ENVELOPE_SCHEMA))
    joined = parsed.join(decoded, "msg_id", "full_outer")
    assert joined.count() == decoded.count() == out.count()
    assert joined.where(F.col("topic") != "readings/clean").count() == 0
    fields = F.array(*[F.lit(f) for f in ("device_id", "humidity", "temperature", "timestamp")])
    assert joined.where(F.array_sort("keys") != fields).count() == 0

    def same(a, b):
        # NaN is published as null; everything else must be equal.
        return a.eqNullSafe(b) | (F.isnan(b) & a.isNull())

    bad = joined.where(~(same(F.col("p.device_id"), F.col("device_id"))
                         & same(F.col("p.temperature"), F.col("temperature"))
                         & same(F.col("p.humidity"), F.col("humidity"))
                         & same(F.col("p.timestamp"), F.col("reading_ts"))))
    assert bad.count() == 0


def test_word_count_stream_equals_batch_count_after_restart(spark, scratch):
    lines = read_table(spark, data_dir("sf0.01"), "text_lines", TEXT_LINES_SCHEMA)
    chunks = land(lines, "line_id", os.path.join(scratch, "landed"))
    source, sink, ckpt = (os.path.join(scratch, n) for n in ("source", "sink", "ckpt"))
    for chunk in chunks[:2]:
        arrive(chunk, source)
    word_streams.count_words(spark, source, sink, ckpt, max_files_per_trigger=1)
    for chunk in chunks[2:]:
        arrive(chunk, source)
    word_streams.count_words(spark, source, sink, ckpt, max_files_per_trigger=1)
    columns, expected = duck_rows(data_dir("sf0.01"), text_sql.WORD_COUNT)
    result = word_streams.read_counts(spark, ckpt)
    assert result.columns == columns
    assert_same_rows(result.collect(), expected)
    # The table of changes tells the same.
    changes = spark.read.parquet(sink).groupBy("word").agg(F.max("word_count"))
    assert_same_rows(changes.collect(), expected)


def test_live_view_of_the_ingested_store(spark, landed_messages, scratch):
    from larkspur.operators.keyed_store import instant, live_at

    source, store, ckpt = (os.path.join(scratch, n) for n in ("source", "store", "ckpt"))
    for chunk in landed_messages:
        arrive(chunk, source)
    msg_streams.ingest(spark, source, store, ckpt, max_files_per_trigger=2)
    as_of = "2025-03-05T12:00:00+00:00"
    got = msg_streams.read_live(spark, store, as_of)
    messages = read_table(spark, data_dir("sf0.01"), "sensor_messages", ENVELOPE_SCHEMA)
    writes = sensor_plan.store_records(sensor_plan.accepted(messages))
    want = live_at(writes, "store_key", "written_at", ("written_at", "msg_id"),
                   [c for c in got.columns if c != "store_key"], instant(as_of), 3600)
    assert got.count() > 0
    assert_same_rows(got.collect(), want.select(*got.columns).collect())


def test_ingest_takes_any_stream_of_envelopes(spark, scratch):
    from larkspur.sources.messages import ENVELOPE_SCHEMA

    source, store, ckpt = (os.path.join(scratch, n) for n in ("json", "store", "ckpt"))
    os.makedirs(source)
    with open(os.path.join(source, "a.json"), "w") as f:  # one made-up message
        f.write(json.dumps({"msg_id": 1, "topic": "sensors/temperature", "client_id": "edge-1",
                            "payload": json.dumps({"device_id": "d", "timestamp": 5}),
                            "arrival_time": "2025-03-01T00:00:00Z"}) + "\n")
    stream = spark.readStream.schema(ENVELOPE_SCHEMA).json(source)
    msg_streams.ingest(spark, stream, store, ckpt)
    assert [r["store_key"] for r in msg_streams.read_store(spark, store).collect()] == ["sensor:d:5"]


def test_publish_through_a_writer_of_ones_own(spark, landed_messages, scratch):
    source, target, ckpt = (os.path.join(scratch, n) for n in ("source", "out", "ckpt"))
    arrive(landed_messages[0], source)
    msg_streams.publish(spark, source, lambda out: out.selectExpr("topic AS key", "payload AS value")
                        .writeStream.format("json").option("path", target), ckpt)
    sent = spark.read.json(target)
    assert sent.columns == ["key", "value"]
    landed = spark.read.schema(ENVELOPE_SCHEMA).parquet(source)
    assert sent.count() == sensor_plan.accepted(landed).count() > 0
