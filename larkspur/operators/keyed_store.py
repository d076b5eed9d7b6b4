"""An expiring keyed store kept as Parquet tables.

A write replaces the *whole* record of its key, and the last write wins: writes
are ordered by an ``order`` struct such as ``(written_at, source, msg_id)``,
regardless of the reading's own timestamp.  A key expires ``ttl`` seconds after
its last write; a new write restarts the clock.

* ``latest_per_key`` keeps the newest write per key; each partition keeps only
  its newest write per key before the shuffle.
* ``live_at`` first keeps the writes inside ``(as_of - ttl, as_of]`` and then
  resolves them.  That is exact - if a key has any write in the window, its
  last write up to ``as_of`` is in the window too - and it lets the time filter
  reach the Parquet scan, so only the last hour of writes is read.
* ``create_store`` keeps a store as a catalogue table; ``replace_records`` writes the
  changed records to a new folder and then points the table to it, so readers see the
  old records or the new ones and a write that dies half-way changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur.session import run_folder


def instant(value: datetime | str | int) -> Column:
    """A timestamp literal from an aware datetime, ISO text with offset, or epoch µs."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=timezone.utc)
        delta = value - datetime(1970, 1, 1, tzinfo=timezone.utc)
        value = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(int(value)))


def latest_per_key(writes: DataFrame, key: str, order: Sequence[str],
                   values: Sequence[str]) -> DataFrame:
    """One row per ``key``: the ``values`` of its greatest write in ``order``.

    Planned as ``row_number() = 1`` per key, which Spark limits on every
    partition before the shuffle (``WindowGroupLimit``): each partition sends
    at most one write per key, like a partial aggregate.
    """
    newest_first = Window.partitionBy(key).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return (writes.withColumn("_newest", F.row_number().over(newest_first))
            .where(F.col("_newest") == 1)
            .select(key, *values))


def within_lifetime(writes: DataFrame, time_col: str, as_of: Column,
                    ttl_seconds: int) -> DataFrame:
    """Writes made in ``(as_of - ttl, as_of]``: still alive at ``as_of``."""
    t = F.col(time_col)
    start = as_of - F.make_interval(secs=F.lit(ttl_seconds))
    return writes.where((t > start) & (t <= as_of))


def expires_at(time_col: str, ttl_seconds: int) -> Column:
    return F.col(time_col) + F.make_interval(secs=F.lit(ttl_seconds))


def live_at(writes: DataFrame, key: str, time_col: str, order: Sequence[str],
            values: Sequence[str], as_of: Column, ttl_seconds: int) -> DataFrame:
    """Live records at ``as_of``: the last write of each key written within ttl."""
    recent = within_lifetime(writes, time_col, as_of, ttl_seconds)
    return latest_per_key(recent, key, order, values)


def create_store(records: DataFrame, table: str) -> None:
    """Keep ``records`` as the catalogue table ``table``, which must be new."""
    records.write.option("path", run_folder(records.sparkSession, "store")).saveAsTable(table)


def replace_records(table: str, records: DataFrame) -> None:
    """Let ``table`` hold ``records``, which may be derived from what it holds now.

    For one writer at a time: of two at once, the last to finish wins.
    """
    spark = records.sparkSession
    folder = run_folder(spark, "store")
    records.write.parquet(folder)
    location = folder.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
