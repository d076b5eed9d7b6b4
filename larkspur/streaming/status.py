"""Readings of devices that have just reported their status, while messages stream in.

The stream works in slices of time as long as a report counts.  A report can only match
readings of its own slice and the next, so it is held for these two, and dropped when
they are over.  A slice is one group for many devices, which keeps groups few with many
devices and small with a busy one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from larkspur.functions.readings import STATUS_TOPIC, decode_parsed, device_status, parse_both, with_parses
from larkspur.plans import sensors as plan
from larkspur.sources.messages import message_stream
from larkspur.streaming.sinks import run_available

MARKED_SCHEMA = "msg_id long, device_id string, temperature double, report_id long, status string"
#: Groups that share the devices of one slice, so that several tasks can work on it.
DEVICE_GROUPS = 4
_REPORT = ["device_id", "at", "msg_id", "status"]


def _events(messages: DataFrame) -> DataFrame:
    """Usable readings and status reports, each payload parsed once."""
    topic, payload = F.col("topic"), F.col("payload")
    parsed = with_parses(messages, "parsed", F.struct(
        parse_both(F.when(topic == plan.READINGS_TOPIC, payload)).alias("reading"),
        parse_both(F.when(topic == STATUS_TOPIC, payload), {"device_id": "string", "status": "string"}).alias("report")))
    reading = decode_parsed(payload, F.col("parsed.reading.types"), F.col("parsed.reading.values"))
    report = device_status(payload, F.col("parsed.report.types"), F.col("parsed.report.values"))
    return (parsed.select("msg_id", "arrival_time", F.unix_micros("arrival_time").alias("at"), report.alias("report"),
                          *(reading[c].alias(c) for c in ("device_id", "temperature", "reason")))
            .where(F.col("report").isNotNull() | F.col("reason").isNull())
            .select("msg_id", "arrival_time", "at", F.coalesce("report.device_id", "device_id").alias("device_id"),
                    F.col("report").isNotNull().alias("is_report"), "report.status",
                    # As text, because pandas cannot tell a missing number from NaN.
                    F.when(F.col("report").isNull(), F.col("temperature").cast("string")).alias("temperature")))


def mark_readings(spark: SparkSession, source: str | DataFrame, target: str, checkpoint: str,
                  within_seconds: int = 600, lateness: str = "1 minute",
                  max_files_per_trigger: int | None = None, continuous: bool = False) -> StreamingQuery:
    """Append to ``target`` every reading whose device sent a report at most ``within_seconds`` before it.

    Messages count in the order of arrival, then id.  Messages that a later micro-batch
    brings more than ``lateness`` after the latest arrival before it are passed over.
    """
    limit = within_seconds * 1_000_000
    messages = message_stream(spark, source, max_files_per_trigger).withWatermark("arrival_time", lateness)
    start = F.col("at") - F.pmod("at", F.lit(limit))
    events = _events(messages).select(
        "*", F.pmod(F.hash("device_id"), F.lit(DEVICE_GROUPS)).alias("devices"),
        F.explode(F.when(F.col("is_report"), F.array(start, start + limit)).otherwise(F.array(start))).alias("slice"))

    def match(key: tuple[int, int], frames: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        rows = pd.concat(frames)
        if state.exists:
            held = pd.DataFrame(dict(zip(_REPORT, state.get))).assign(is_report=True, temperature=None)
            rows = pd.concat([held, rows])
        device = pd.factorize(rows["device_id"])[0]
        order = np.lexsort((rows["msg_id"], rows["at"], device))
        rows, device = rows.iloc[order], device[order]
        at, is_report = rows["at"].to_numpy(), rows["is_report"].to_numpy(dtype=bool)
        # Position of the last report up to each row, of whichever device.
        last = np.maximum.accumulate(np.where(is_report, np.arange(len(rows)), -1))
        found = ~is_report & (last >= 0) & (device[last] == device) & (at - at[last] <= limit)
        reports = rows[is_report]
        if len(reports):
            state.update(tuple(reports[c].tolist() for c in _REPORT))
            state.setTimeoutTimestamp(max((int(key[0]) + limit) // 1000, state.getCurrentWatermarkMs()) + 1)
        marked, by = rows[found], rows.iloc[last[found]]
        yield pd.DataFrame({"msg_id": marked["msg_id"].to_numpy(), "device_id": marked["device_id"].to_numpy(),
                            "temperature": marked["temperature"].to_numpy(), "report_id": by["msg_id"].to_numpy(),
                            "status": by["status"].to_numpy()})

    found = events.groupBy("slice", "devices").applyInPandasWithState(
        match, MARKED_SCHEMA.replace("double", "string"),
        "device_id array<string>, at array<long>, msg_id array<long>, status array<string>", "append",
        GroupStateTimeout.EventTimeTimeout).withColumn("temperature", F.col("temperature").cast("double"))
    return run_available(found.writeStream.format("parquet").option("path", target), checkpoint, continuous)


def read_marked(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(MARKED_SCHEMA).parquet(target)
