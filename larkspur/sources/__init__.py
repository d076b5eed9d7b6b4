"""Readers and writers: Parquet tables, CSV exports, text files, message envelopes."""

from larkspur.sources.csv import csv_scan, write_csv
from larkspur.sources.messages import ENVELOPE_SCHEMA, STORE_SCHEMA, message_stream
from larkspur.sources.tables import FILMS_SCHEMA, TEXT_LINES_SCHEMA, read_table
from larkspur.sources.text_files import lines_source, write_text_files

__all__ = [
    "ENVELOPE_SCHEMA",
    "FILMS_SCHEMA",
    "STORE_SCHEMA",
    "TEXT_LINES_SCHEMA",
    "csv_scan",
    "lines_source",
    "message_stream",
    "read_table",
    "write_csv",
    "write_text_files",
]
