"""What the message history tells about devices: temperature series, shifts and silences.

Device ids lose outer spaces and upper case here, because some firmware writes them so,
and only temperatures that a sensor can measure count.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larkspur.operators.ranking import number_rows
from larkspur.plans.sensors import TTL_SECONDS, accepted, silences

#: Temperatures in °C that count: from absolute zero to far above any device's range.
MEASURABLE = (-273.15, 1000.0)

#: Consecutive readings of a device whose sums are taken together.
_BLOCK = 4096

_HOUR = 3_600_000_000


def device_temperatures(messages: DataFrame) -> DataFrame:
    """(msg_id, device_id, arrival_time, temperature) of accepted readings with a measurable temperature."""
    device = F.translate(F.btrim("device_id", F.lit(" ")), string.ascii_uppercase, string.ascii_lowercase)
    return (accepted(messages).where(F.col("temperature").between(*MEASURABLE))
            .select("msg_id", device.alias("device_id"), "arrival_time", "temperature"))


def temperature_shifts(messages: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """The best split of each device's temperatures into an earlier and a later level.

    The split leaves the least squared distance from the two means; the earliest of
    splits within ``tolerance`` of it, as a share of the undivided sum, wins.  Sums up
    to each reading come from sums of blocks of readings, so no task holds a device.
    """
    placed = number_rows(device_temperatures(messages), ["device_id"], [F.asc("arrival_time"), F.asc("msg_id")])
    devices = placed.groupBy("device_id").agg(
        F.count("*").alias("readings"), F.avg("temperature").alias("mean"),
        (F.min("temperature") == F.max("temperature")).alias("flat")).where("readings > 1")
    off = F.when(F.col("flat"), 0.0).otherwise(F.col("temperature") - F.col("mean"))
    centred = (placed.join(devices, "device_id").withColumn("off", off)
               .withColumn("block", F.floor((F.col("position") - 1) / _BLOCK)))

    device = Window.partitionBy("device_id")
    earlier = device.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (centred.groupBy("device_id", "block").agg(F.sum("off").alias("off"), F.sum(F.col("off") ** 2).alias("square"))
              .select("device_id", "block", F.coalesce(F.sum("off").over(earlier), F.lit(0.0)).alias("carried"),
                      F.sum("square").over(device).alias("undivided")))
    inside = Window.partitionBy("device_id", "block").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    before, n = F.col("position") - 1, F.col("readings")  # a reading may start the later part
    splits = (centred.withColumn("inside", F.coalesce(F.sum("off").over(inside), F.lit(0.0)))
              .join(blocks, ["device_id", "block"]).where("position > 1")
              .withColumn("sum", F.col("carried") + F.col("inside"))
              .withColumn("gain", F.col("sum") ** 2 * (1 / before + 1 / (n - before))))
    best = splits.groupBy(F.col("device_id").alias("named")).agg(F.max("gain").alias("most"))
    split = F.struct("position", "arrival_time", "readings", "mean", "sum", "gain", "undivided")
    first = (splits.join(best, F.col("device_id") == F.col("named"))
             .where(F.col("gain") >= F.col("most") - tolerance * F.col("undivided"))
             .groupBy("device_id").agg(F.min(split).alias("s")).select("device_id", "s.*"))
    return first.select(
        "device_id", "readings", F.col("arrival_time").alias("shifted_at"),
        (F.col("mean") + F.col("sum") / before).alias("level_before"),
        (F.col("mean") - F.col("sum") / (n - before)).alias("level_after"),
        F.when(F.col("undivided") > 0, F.col("gain") / F.col("undivided")).otherwise(0.0).alias("explained"))


def hourly_grid(messages: DataFrame) -> DataFrame:
    """Readings and mean temperature of each device in every hour from its first to its last.

    The temperature of hours without readings lies on the line between the nearest hours with some.
    """
    arrival = F.unix_micros("arrival_time")
    hours = (device_temperatures(messages).groupBy("device_id", F.floor(arrival / _HOUR).alias("at"))
             .agg(F.count("*").alias("readings"), F.avg("temperature").alias("temperature")))
    device = Window.partitionBy("device_id").orderBy("at")
    steps = F.coalesce(F.col("next_at") - F.col("at"), F.lit(1))
    rise = F.coalesce((F.col("next_temperature") - F.col("temperature")) / steps, F.lit(0.0))
    return (hours.withColumn("next_at", F.lead("at").over(device))
            .withColumn("next_temperature", F.lead("temperature").over(device))
            .select("*", F.explode(F.sequence(F.lit(0), steps - 1)).alias("step"))
            .select("device_id", F.timestamp_micros((F.col("at") + F.col("step")) * _HOUR).alias("hour"),
                    F.when(F.col("step") == 0, F.col("readings")).otherwise(0).alias("readings"),
                    (F.col("temperature") + rise * F.col("step")).alias("temperature")))


def silent_clients_peak(messages: DataFrame, silence_seconds: int = TTL_SECONDS) -> DataFrame:
    """The periods in which most clients were silent at once, and how many.

    A client is silent from ``silence_seconds`` after a message until its next one.
    Starts and ends of silences are swept in order of time, hour by hour: each hour
    begins with the number that the hours before it leave.
    """
    limit = silence_seconds * 1_000_000
    silent = silences(messages, "client_id", messages, limit)
    turns = silent.select(F.explode(F.array(
        F.struct((F.col("last") + limit).alias("at"), F.lit(1).alias("change")),
        F.struct((F.col("last") + F.col("silence")).alias("at"), F.lit(-1).alias("change")))).alias("turn")).select("turn.*")
    changes = (turns.groupBy("at").agg(F.sum("change").alias("change")).where("change <> 0")
               .withColumn("span", F.floor(F.col("at") / _HOUR)))
    spans = Window.orderBy("span")  # one row for each hour of the record
    hours = (changes.groupBy("span").agg(F.sum("change").alias("total"), F.min("at").alias("first"))
             .select("span", (F.sum("total").over(spans) - F.col("total")).alias("carried"),
                     F.lead("first").over(spans).alias("following")))
    inside = Window.partitionBy("span").orderBy("at")
    levels = (changes.withColumn("inside", F.sum("change").over(inside)).withColumn("next", F.lead("at").over(inside))
              .join(hours, "span")
              .select("at", F.coalesce("next", "following").alias("until"),
                      (F.col("carried") + F.col("inside")).alias("silent_clients")))
    return (levels.where(F.col("silent_clients") == levels.agg(F.max("silent_clients")).scalar())
            .where("silent_clients > 0")
            .select(F.timestamp_micros("at").alias("starts_at"), F.timestamp_micros("until").alias("ends_at"),
                    "silent_clients"))
