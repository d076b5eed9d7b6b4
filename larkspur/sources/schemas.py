"""Declared schemas of the raw tables and of the tables the jobs write."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES: dict[str, DataType] = {
    "bigint": LongType(), "int": IntegerType(), "string": StringType(),
    "double": DoubleType(), "timestamp": TimestampType(), "boolean": BooleanType(),
}


def struct(*fields: tuple[str, str]) -> StructType:
    """A nullable StructType from ``(name, type name)`` pairs."""
    return StructType([StructField(name, _TYPES[kind], True) for name, kind in fields])


FILMS_SCHEMA = struct(
    ("film_id", "bigint"), ("title", "string"), ("original_title", "string"),
    ("directors", "string"), ("genres", "string"), ("countries", "string"),
    ("summary", "string"), ("year", "int"), ("rating_score", "double"),
    ("rating_count", "bigint"), ("collect_count", "bigint"),
)
TEXT_LINES_SCHEMA = struct(
    ("line_id", "bigint"), ("source", "string"), ("line_no", "int"), ("line", "string"),
)
ENVELOPE_SCHEMA = struct(
    ("msg_id", "bigint"), ("topic", "string"), ("client_id", "string"),
    ("payload", "string"), ("arrival_time", "timestamp"),
)
STORE_SCHEMA = struct(
    ("store_key", "string"), ("value", "string"), ("written_at", "timestamp"),
    ("expires_at", "timestamp"),
)
STORE_RECORD_SCHEMA = struct(
    ("store_key", "string"), ("msg_id", "bigint"), ("value", "string"),
    ("device_id", "string"), ("reading_ts", "double"), ("temperature", "double"),
    ("humidity", "double"), ("written_at", "timestamp"),
)
QUARANTINE_SCHEMA = struct(
    ("msg_id", "bigint"), ("payload", "string"), ("reason", "string"),
    ("arrival_time", "timestamp"),
)
# What the ingest stream writes: records, log lines and rejects in one table.
INGESTED_SCHEMA = struct(*((f.name, f.dataType.simpleString()) for f in STORE_RECORD_SCHEMA),
                         ("log_line", "string"), ("reason", "string"), ("outcome", "string"))
LOG_SCHEMA = struct(("msg_id", "bigint"), ("log_line", "string"))
PUBLISHED_SCHEMA = struct(("msg_id", "bigint"), ("topic", "string"), ("payload", "string"))
FORWARDED_SCHEMA = struct(("msg_id", "bigint"), ("topic", "string"), ("payload", "string"),
                          ("arrival_time", "timestamp"))
WORD_COUNTS_SCHEMA = struct(("word", "string"), ("word_count", "bigint"))
