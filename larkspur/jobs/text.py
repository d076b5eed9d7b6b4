"""Text jobs over ``<tables_dir>/text_lines.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larkspur.plans import text as plan
from larkspur.session import run_folder
from larkspur.sources.tables import TEXT_LINES_SCHEMA, read_table
from larkspur.sources.text_files import lines_source, write_text_files


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the landed text files."""
    return read_table(spark, tables_dir, "text_lines", TEXT_LINES_SCHEMA)


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.top_words(text_lines(spark, tables_dir))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.word_counts(text_lines(spark, tables_dir))


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.tokenize_lines(text_lines(spark, tables_dir))


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.approx_top_words(text_lines(spark, tables_dir))


def top_words_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.top_words_per_source(text_lines(spark, tables_dir))


def source_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.source_keywords(text_lines(spark, tables_dir))


def frequent_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.frequent_phrases(text_lines(spark, tables_dir))


def text_source_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.source_stats(text_lines(spark, tables_dir))


def text_lines_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one text file per source, then load every file back as lines."""
    out = run_folder(spark, "text_files")
    write_text_files(text_lines(spark, tables_dir), f"{out}/files")
    return lines_source(spark, f"{out}/files")
