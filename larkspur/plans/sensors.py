"""Sensor readings: decoding, quarantine, store keys and the expiring keyed store.

Messages arrive in an envelope ``(msg_id, topic, client_id, payload,
arrival_time)``.  Only topic ``sensors/temperature`` carries readings; its
payloads are decoded once (``larkspur.functions.readings``) into accepted
readings and rejects with a reason.

Each accepted reading writes the store key ``sensor:<device_id>:<second>``.
Writes apply in arrival order ``(arrival_time, msg_id)`` and the last write
replaces the key's whole record - even one with an older reading timestamp.
A key lives for ``ttl`` seconds (one hour) after its last write.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.functions.numbers import mean_rounded, mean_rounding_aggs
from larkspur.functions.readings import (
    READINGS_TOPIC,
    STATUS_TOPIC,
    decode_columns,
    decode_parsed,
    is_plain_reading,
    parse_both,
    reading_json,
    reading_key,
    reading_log_line,
    repaired_columns,
    status_report,
    with_parses,
)
from larkspur.operators.cleaning import usable
from larkspur.operators.keyed_store import (
    expires_at,
    instant,
    latest_per_key,
    live_at,
    within_lifetime,
)
from larkspur.operators.profiling import percent_of
from larkspur.operators.ranking import number_rows, top_n_per_group
from larkspur.sources.schemas import QUARANTINE_SCHEMA

TTL_SECONDS = 3600
OUTGOING_TOPIC = "readings/clean"
REJECTED_TOPIC = "readings/rejected"
# What became of an ingested message.
STORED = "stored"
REJECTED = "rejected"
READING_COLUMNS = ("device_id", "reading_ts", "temperature", "humidity")
# Order of writes to the store: time, then store rows before messages, then msg_id.
WRITE_ORDER = ("written_at", "source_rank", "msg_id")


def on_topic(messages: DataFrame, topic: str = READINGS_TOPIC) -> DataFrame:
    """Messages of one topic, compared exactly (no case folding or wildcards)."""
    return messages.where(F.col("topic") == F.lit(topic))


def decode(messages: DataFrame) -> DataFrame:
    """Reading messages with typed fields and ``reason`` (null when accepted)."""
    cols = decode_columns(F.col("payload"))
    return on_topic(messages).select("*", *[c.alias(n) for n, c in cols.items()])


def accepted(messages: DataFrame) -> DataFrame:
    """Accepted readings: envelope columns, typed fields and ``store_key``."""
    return accepted_of(decode(messages))


def accepted_of(decoded: DataFrame) -> DataFrame:
    """Accepted rows of an already decoded frame, with their ``store_key``."""
    ok = decoded.where(F.col("reason").isNull()).drop("reason")
    return ok.withColumn("store_key", reading_key(F.col("device_id"), F.col("reading_ts")))


def rejects_of(decoded: DataFrame) -> DataFrame:
    """Rejected rows of an already decoded frame: msg_id, raw payload, reason, arrival."""
    return (decoded.where(F.col("reason").isNotNull())
            .select("msg_id", "payload", "reason", "arrival_time"))


def rejected(messages: DataFrame) -> DataFrame:
    """Unusable reading messages with their ``reason``.

    Plain readings are none, so only the few other payloads are parsed, each once.
    """
    payload = F.col("payload")
    others = on_topic(messages).where(~F.coalesce(is_plain_reading(payload), F.lit(False)))
    parsed = with_parses(others, "parsed", parse_both(payload))
    reason = decode_parsed(payload, F.col("parsed.types"), F.col("parsed.values"))["reason"]
    return with_parses(parsed, "reason", reason).where(F.col("reason").isNotNull()).drop("parsed")


def decode_messages(messages: DataFrame) -> DataFrame:
    """One row per accepted message with its typed reading."""
    return accepted(messages).select("msg_id", *READING_COLUMNS, "arrival_time")


def quarantine(messages: DataFrame) -> DataFrame:
    """Unusable reading messages with their raw payload and reason."""
    return rejects_of(rejected(messages))


def rejects_by_reason(messages: DataFrame) -> DataFrame:
    """Quarantined messages counted per (client_id, reason)."""
    return rejected(messages).groupBy("client_id", "reason").agg(F.count(F.lit(1)).alias("rejected"))


class CleanReadings(NamedTuple):
    """Where a cleaning run wrote its tables, and how many messages it mended, superseded and set aside."""

    readings: str
    quarantine: str
    repaired: int
    replaced: int
    quarantined: int


def clean_readings(spark: SparkSession, messages: DataFrame, folder: str) -> CleanReadings:
    """Write a clean reading history to ``folder``, and the unusable messages beside it.

    One reading stays per device and whole second: the last to arrive, with all its own
    values.  Payloads are parsed once; both tables and the counts come from that.
    """
    fields = repaired_columns(F.col("payload"))
    on_topic(messages).select("*", *(c.alias(n) for n, c in fields.items())).write.parquet(f"{folder}/parsed")
    parsed = spark.read.parquet(f"{folder}/parsed")
    parsed.where("reason is not null").select(*QUARANTINE_SCHEMA.fieldNames()).write.parquet(f"{folder}/quarantine")
    usable_ones = parsed.where("reason is null").withColumn("second", F.floor("reading_ts"))
    (top_n_per_group(usable_ones, ["device_id", "second"], [F.desc("arrival_time"), F.desc("msg_id")], 1)
     .select("msg_id", *READING_COLUMNS, "arrival_time").write.parquet(f"{folder}/readings"))
    usable_count, repaired, quarantined = parsed.agg(
        F.count_if(F.col("reason").isNull()), F.count_if(F.col("reason").isNull() & F.col("repaired")),
        F.count_if(F.col("reason").isNotNull())).first()
    kept = spark.read.parquet(f"{folder}/readings").count()
    return CleanReadings(f"{folder}/readings", f"{folder}/quarantine", repaired, usable_count - kept, quarantined)


def reading_keys(messages: DataFrame) -> DataFrame:
    return accepted(messages).select("msg_id", "store_key")


def log_lines(readings: DataFrame) -> DataFrame:
    """One ``Stored: ...`` line per stored reading."""
    return readings.select("msg_id", reading_log_line(
        F.col("store_key"), F.col("temperature"), F.col("humidity")).alias("log_line"))


def reading_log_lines(messages: DataFrame) -> DataFrame:
    return log_lines(accepted(messages))


def published(messages: DataFrame, topic: str = OUTGOING_TOPIC) -> DataFrame:
    """Each accepted reading re-encoded as a clean JSON message on ``topic``."""
    return accepted(messages).select(
        "msg_id", F.lit(topic).alias("topic"),
        reading_json(F.col("device_id"), F.col("temperature"), F.col("humidity"),
                     F.col("reading_ts")).alias("payload"))


def forwarded(messages: DataFrame) -> DataFrame:
    """Reading messages, payload untouched, on a topic for usable or for unusable ones."""
    topic = F.when(F.col("reason").isNull(), F.lit(OUTGOING_TOPIC)).otherwise(F.lit(REJECTED_TOPIC))
    return decode(messages).select("msg_id", topic.alias("topic"), "payload", "arrival_time")


def late_readings(messages: DataFrame, min_lag_seconds: float = 600) -> DataFrame:
    """Accepted readings that arrived more than ``min_lag_seconds`` after their timestamp."""
    lag = F.unix_micros(F.col("arrival_time")) / F.lit(1e6) - F.col("reading_ts")
    return (accepted(messages).withColumn("lag_seconds", lag)
            .where(F.col("lag_seconds") > min_lag_seconds)
            .select("msg_id", "device_id", "reading_ts", "arrival_time", "lag_seconds"))


def device_top_readings(messages: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` hottest readings of each device (null and NaN left out)."""
    ok = accepted(messages).where(usable(F.col("temperature")))
    ranked = top_n_per_group(ok, ["device_id"], [F.desc("temperature"), F.asc("msg_id")], n)
    return ranked.select("device_id", "rank", "msg_id", "temperature")


def repeated_keys(messages: DataFrame) -> DataFrame:
    """Keys written at least twice: writes, distinct payload texts, first and last arrival."""
    return (accepted(messages).groupBy("store_key")
            .agg(F.count(F.lit(1)).alias("writes"),
                 F.count_distinct("payload").alias("distinct_payloads"),
                 F.min("arrival_time").alias("first_arrival"),
                 F.max("arrival_time").alias("last_arrival"))
            .where(F.col("writes") >= 2))


def distinct_keys_per_device(messages: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct store keys per device with an HLL sketch.

    ``lg_config_k = 14`` gives a relative standard error near 0.8%; small counts
    are kept exactly while the sketch is still a list of coupons.  Sketches merge
    partially, so a hot device is summarised on every partition first.
    """
    return (accepted(messages).groupBy("device_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("store_key", lg_config_k))
                 .cast("bigint").alias("est_keys")))


def reading_missing_profile(messages: DataFrame) -> DataFrame:
    """Missing fields among accepted readings, with the share of messages."""
    ok = accepted(messages)
    missing = {
        "device_id": F.col("device_id").isNull() | (F.col("device_id") == ""),
        "timestamp": ~usable(F.col("reading_ts")),
        "temperature": ~usable(F.col("temperature")),
        "humidity": ~usable(F.col("humidity")),
    }
    counts = ok.agg(F.count(F.lit(1)).alias("total"),
                    *[F.count_if(cond).alias(f"_m_{name}") for name, cond in missing.items()])
    entries = F.array(*[F.struct(F.lit(name).alias("field"),
                                 F.col(f"_m_{name}").alias("missing_count"))
                        for name in missing])
    return (counts.select("total", F.inline(entries))
            .select("field", "missing_count", "total",
                    percent_of("missing_count", "total").alias("missing_pct")))


def reading_describe(messages: DataFrame) -> DataFrame:
    """Count, mean, sample stddev, min and max of temperature and humidity.

    Only values that are neither null nor NaN count; -999.0 is an ordinary value.
    """
    ok = accepted(messages)
    aggs, entries = [], []
    for i, field in enumerate(("temperature", "humidity")):
        v = F.when(usable(F.col(field)), F.col(field))
        aggs += [F.count(v).alias(f"_n{i}"), F.avg(v).alias(f"_a{i}"),
                 F.stddev_samp(v).alias(f"_s{i}"), F.min(v).alias(f"_lo{i}"),
                 F.max(v).alias(f"_hi{i}")]
        entries.append(F.struct(F.lit(field).alias("field"), F.col(f"_n{i}").alias("count"),
                                F.col(f"_a{i}").alias("mean"), F.col(f"_s{i}").alias("stddev"),
                                F.col(f"_lo{i}").alias("min"), F.col(f"_hi{i}").alias("max")))
    return ok.agg(*aggs).select(F.inline(F.array(*entries)))


def silences(seen: DataFrame, key: str, messages: DataFrame, limit: int) -> DataFrame:
    """(key, last, back, silence) in microseconds of every gap of more than ``limit`` between rows of ``seen``.

    A gap that lasts until the latest of ``messages`` has no ``back``.  Arrivals are
    first reduced to the first and last of each span of that length: no silence fits
    inside a span, so only neighbouring spans need comparing, however many rows a key has.
    """
    arrival = F.unix_micros(F.col("arrival_time"))
    spans = (seen.groupBy(key, (arrival - F.pmod(arrival, F.lit(limit))).alias("span"))
             .agg(F.min(arrival).alias("first"), F.max(arrival).alias("last")))
    following = F.lead("first").over(Window.partitionBy(key).orderBy("span"))
    end = messages.agg(F.max(arrival)).scalar()
    return (spans.withColumn("back", following)
            .withColumn("silence", F.coalesce("back", end) - F.col("last"))
            .where(F.col("silence") > limit).select(key, "last", "back", "silence"))


def device_outages(messages: DataFrame, silence_seconds: int = TTL_SECONDS) -> DataFrame:
    """Periods of more than ``silence_seconds`` without an accepted message of a device.

    One that lasts until the latest message of any kind has no ``back_at``.
    """
    return silences(accepted(messages), "device_id", messages, silence_seconds * 1_000_000).select(
        "device_id", F.timestamp_micros("last").alias("last_seen"), F.timestamp_micros("back").alias("back_at"),
        (F.col("silence") / F.lit(1e6)).alias("silent_seconds"))


def readings_with_status(messages: DataFrame, span_seconds: int = 3600) -> DataFrame:
    """Each accepted reading with its device's latest status report up to its timestamp.

    Of reports with equal timestamps the one with the highest msg_id counts.  NaN has
    no place in time: such reports are passed over, such readings get no status.
    A device's time line is cut into spans that are searched side by side; a reading
    with no report before it in its own span takes the last one of the spans before.
    """
    ts = F.col("ts")
    readings = accepted(messages).select(
        "device_id", F.col("reading_ts").alias("ts"), "msg_id", "temperature",
        F.lit(None).cast("struct<ts double, msg_id bigint, status string, battery double>").alias("report"))
    reports = (on_topic(messages, STATUS_TOPIC).select("msg_id", status_report(F.col("payload")).alias("r"))
               .where(F.col("r").isNotNull() & ~F.isnan("r.timestamp"))
               .select("r.device_id", F.col("r.timestamp").alias("ts"), "msg_id",
                       F.lit(None).cast("double").alias("temperature"),
                       F.struct(F.col("r.timestamp").alias("ts"), "msg_id", "r.status", "r.battery").alias("report")))
    events = readings.unionByName(reports).withColumn("span", F.floor(ts / F.lit(span_seconds)))
    in_span = (Window.partitionBy("device_id", "span").orderBy("ts", F.col("report").isNull(), "msg_id")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = Window.partitionBy("device_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = (events.groupBy("device_id", "span").agg(F.max("report").alias("newest"))
               .select("device_id", "span", F.last("newest", ignorenulls=True).over(before).alias("earlier")))
    found = F.when(~F.isnan(ts), F.coalesce("latest", "earlier"))
    return (events.withColumn("latest", F.last("report", ignorenulls=True).over(in_span))
            .where(F.col("report").isNull())
            .join(carried, ["device_id", "span"])
            .withColumn("found", found)
            .select("msg_id", "device_id", ts.alias("reading_ts"), "temperature", "found.status",
                    "found.battery", F.col("found.ts").alias("status_ts")))


def temperature_outliers(messages: DataFrame, reach: float = 1.5, tolerance: float = 1e-6) -> DataFrame:
    """Readings whose temperature lies beyond their device's quartiles by ``reach`` times their distance.

    Quartiles are exact, interpolated between neighbours.  Temperatures are numbered in
    order per device across partitions, so no task sorts all readings of one device.
    """
    finite = accepted(messages).where(F.abs("temperature") < F.lit(float("inf")))
    placed = number_rows(finite.select("msg_id", "device_id", "temperature"), ["device_id"], [F.asc("temperature")])
    counts = placed.groupBy("device_id").agg(F.count("*").alias("n"))

    def quartile(k: int) -> Column:
        steps = (F.col("n") - 1) * k  # the quartile's place, counted from 0, in quarters
        below = F.floor(steps / 4) + 1
        low = F.max(F.when(F.col("position") == below, F.col("temperature")))
        high = F.max(F.when(F.col("position") == F.least(below + 1, F.col("n")), F.col("temperature")))
        return low + (high - low) * F.max(steps % 4) / 4

    fences = (placed.join(counts, "device_id").groupBy("device_id")
              .agg(quartile(1).alias("q1"), quartile(3).alias("q3"))
              .select("device_id", (F.col("q1") - reach * (F.col("q3") - F.col("q1"))).alias("low"),
                      (F.col("q3") + reach * (F.col("q3") - F.col("q1"))).alias("high")))
    return (placed.join(fences, "device_id")
            .where((F.col("temperature") < F.col("low") - tolerance) | (F.col("temperature") > F.col("high") + tolerance))
            .select("msg_id", "device_id", "temperature", "low", "high"))


# -- the keyed store ----------------------------------------------------------------

def message_writes(messages: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Store writes made by accepted messages (arriving by ``as_of`` when given)."""
    ok = accepted(messages)
    if as_of is not None:
        ok = ok.where(F.col("arrival_time") <= as_of)
    return ok.select("store_key", F.col("payload").alias("value"),
                     F.col("arrival_time").alias("written_at"),
                     F.lit(1).alias("source_rank"), "msg_id")


def attempted_writes(messages: DataFrame) -> DataFrame:
    """Every message, of any topic, as a store write; one that writes nothing has no key."""
    cols = decode_columns(F.when(F.col("topic") == F.lit(READINGS_TOPIC), F.col("payload")))
    decoded = messages.select("*", *[c.alias(n) for n, c in cols.items()])
    key = F.when(F.col("reason").isNull(), reading_key(F.col("device_id"), F.col("reading_ts")))
    return decoded.select(key.alias("store_key"), F.col("payload").alias("value"),
                          F.col("arrival_time").alias("written_at"), F.lit(1).alias("source_rank"), "msg_id")


def store_writes(store: DataFrame) -> DataFrame:
    """Existing store rows as earlier writes (they lose ties against messages)."""
    return store.select("store_key", "value", "written_at", F.lit(0).alias("source_rank"),
                        F.lit(None).cast("bigint").alias("msg_id"))


def latest_readings(messages: DataFrame) -> DataFrame:
    """The last accepted write of each key, with its decoded reading."""
    values = ("msg_id", *READING_COLUMNS, "written_at")
    writes = accepted(messages).withColumn("written_at", F.col("arrival_time"))
    return latest_per_key(writes, "store_key", ("arrival_time", "msg_id"), values)


STORE_RECORD = ("msg_id", "value", *READING_COLUMNS, "written_at")


def store_records(readings: DataFrame, *more: str) -> DataFrame:
    """Accepted readings as store records: key, msg_id, raw value, reading, written_at, and ``more``."""
    return readings.select("store_key", "msg_id", F.col("payload").alias("value"),
                           *READING_COLUMNS, F.col("arrival_time").alias("written_at"), *more)


def received(messages: DataFrame) -> DataFrame:
    """Every reading message as a store record with its log line, or with the reason of its rejection."""
    stored = F.col("reason").isNull()
    key = F.when(stored, reading_key(F.col("device_id"), F.col("reading_ts")))
    return (store_records(decode(messages).withColumn("store_key", key), "reason")
            .withColumn("log_line", F.when(stored, reading_log_line(*map(F.col, ("store_key", "temperature", "humidity")))))
            .withColumn("outcome", F.when(stored, STORED).otherwise(REJECTED)))


def resolve_records(records: DataFrame) -> DataFrame:
    """The last write of each key among store records, ordered by (written_at, msg_id)."""
    return latest_per_key(records, "store_key", ("written_at", "msg_id"), STORE_RECORD)


def ingested_store(messages: DataFrame) -> DataFrame:
    """The keyed store after ingesting ``messages``: last write per key with raw value."""
    return resolve_records(store_records(accepted(messages)))


def expire_after(messages: DataFrame, as_of: datetime | str,
                 ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    """Accepted writes still within their lifetime at ``as_of`` (arrival-based)."""
    t = instant(as_of)
    writes = accepted(messages)
    return (within_lifetime(writes, "arrival_time", t, ttl_seconds)
            .select("msg_id", "store_key", "arrival_time",
                    expires_at("arrival_time", ttl_seconds).alias("expires_at")))


def live_readings(store: DataFrame, messages: DataFrame, as_of: datetime | str,
                  ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    """Live records at ``as_of``: prior store rows plus messages arrived by then."""
    t = instant(as_of)
    writes = store_writes(store).unionByName(message_writes(messages, t))
    live = live_at(writes, "store_key", "written_at", WRITE_ORDER, ("value", "written_at"),
                   t, ttl_seconds)
    return live.select("store_key", "value", "written_at",
                       expires_at("written_at", ttl_seconds).alias("expires_at"))


def live_reading_values(store: DataFrame, messages: DataFrame, as_of: datetime | str,
                        ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    """``live_readings`` with each stored value decoded into typed fields."""
    live = live_readings(store, messages, as_of, ttl_seconds)
    cols = decode_columns(F.col("value"))
    return live.select("store_key", *[cols[c].alias(c) for c in READING_COLUMNS],
                       "written_at")


def merge_into_store(store: DataFrame, messages: DataFrame,
                     ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    """The store after upserting every accepted message; expired keys stay."""
    writes = store_writes(store).unionByName(message_writes(messages))
    merged = latest_per_key(writes, "store_key", WRITE_ORDER, ("value", "written_at"))
    return merged.select("store_key", "value", "written_at",
                         expires_at("written_at", ttl_seconds).alias("expires_at"))


def sweep_expired(store: DataFrame, as_of: datetime | str) -> DataFrame:
    """Store entries not yet expired at ``as_of`` (``expires_at > as_of``)."""
    return store.where(F.col("expires_at") > instant(as_of))


def live_keys_per_device(store: DataFrame, messages: DataFrame, as_of: datetime | str,
                         ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    """Live keys per device at ``as_of``, with the device's latest live write.

    The device is read from each live record's stored value.
    """
    live = live_reading_values(store, messages, as_of, ttl_seconds)
    return (live.groupBy("device_id")
            .agg(F.count(F.lit(1)).alias("live_keys"), F.max("written_at").alias("last_write")))


def device_hourly_stats(messages: DataFrame) -> DataFrame:
    """Accepted readings per device and arrival hour, with mean temperature and humidity.

    Hours are UTC hours whatever the session time zone.  Means are over values
    that are neither null nor NaN (-999.0 is a value), rounded exactly to two
    decimals with halves away from zero.
    """
    hour_us = 3_600_000_000
    start = F.floor(F.unix_micros(F.col("arrival_time")) / F.lit(hour_us)) * F.lit(hour_us)
    ok = accepted(messages).withColumn("hour", F.timestamp_micros(start.cast("bigint")))

    def usable_value(field: str) -> Column:
        return F.when(usable(F.col(field)), F.col(field))

    return (ok.groupBy("device_id", "hour")
            .agg(F.count(F.lit(1)).alias("readings"),
                 *mean_rounding_aggs(usable_value("temperature"), "_t"),
                 *mean_rounding_aggs(usable_value("humidity"), "_h"))
            .select("device_id", "hour", "readings",
                    mean_rounded("_t").alias("mean_temperature"),
                    mean_rounded("_h").alias("mean_humidity")))
