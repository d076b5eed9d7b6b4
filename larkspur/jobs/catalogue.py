"""Catalogue jobs over ``<tables_dir>/films.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from larkspur.operators.cleaning import keep_at_least, keep_between
from larkspur.operators.profiling import (
    cleaning_audit,
    describe_numeric,
    missing_profile,
    row_count,
    schema_report,
)
from larkspur.plans import catalogue as plan
from larkspur.session import run_folder
from larkspur.sources.csv import csv_scan, write_csv
from larkspur.sources.tables import FILMS_SCHEMA, read_table


def films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw catalogue, read with its declared schema."""
    return read_table(spark, tables_dir, "films", FILMS_SCHEMA)


# -- preparation jobs that write ---------------------------------------------

def clean_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the catalogue, write it and its reports, and return the cleaned table.

    Reports (schema, missing values, row counts, statistics) are written as small
    tables beside ``cleaned/`` in the run folder.  The raw catalogue is scanned
    twice: once for the missing-value profile (which also gives the row count)
    and once to write the cleaned table.  Row counts after cleaning and the
    statistics are then read from the written table.
    """
    out = run_folder(spark, "clean_catalogue")
    raw = films(spark, tables_dir)
    plan.cleaned(raw).write.parquet(f"{out}/cleaned")
    cleaned = spark.read.parquet(f"{out}/cleaned")
    schema_report(spark, raw).coalesce(1).write.parquet(f"{out}/report_schema")
    missing_profile(raw).coalesce(1).write.parquet(f"{out}/report_missing")
    missing = spark.read.parquet(f"{out}/report_missing")
    before = F.coalesce(missing.select(F.max("total_rows")).scalar(), F.lit(0))
    audit = cleaned.agg(F.count(F.lit(1)).alias("rows_after_drop")).select(
        before.cast("bigint").alias("rows_before"), "rows_after_drop",
        (before - F.col("rows_after_drop")).cast("bigint").alias("rows_dropped"),
        F.col("rows_after_drop").alias("rows_after_fill"))
    audit.write.parquet(f"{out}/report_audit")
    describe_numeric(cleaned, plan.DESCRIBED).coalesce(1).write.parquet(f"{out}/report_describe")
    return cleaned


def analysis_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the prepared analysis table and return it."""
    out = run_folder(spark, "analysis_base")
    plan.analysis_base(films(spark, tables_dir)).write.parquet(f"{out}/analysis_base")
    return spark.read.parquet(f"{out}/analysis_base")


def catalogue_analysis_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analysis job as a whole: prepare once, then four results, each shown.

    The prepared table is written once and all four queries read it.  Returns
    the four results stacked as ``(result, row)``, each row as JSON text.
    """
    base = analysis_base(spark, tables_dir)
    # The prepared table already had the drop and fill applied; re-applying
    # them is a no-op, so the plans can take it as their input.
    results = {
        "genre_ratings": plan.genre_ratings(base),
        "most_rated": plan.most_rated(base),
        "yearly_trend": plan.yearly_trend(base),
        "top_rated_per_year": plan.top_rated_per_year(base),
    }
    stacked = None
    for name, result in results.items():
        df = result.checkpoint()  # small, and read twice: to show and to return
        df.show(50, truncate=False)
        rows = df.select(F.lit(name).alias("result"),
                         F.to_json(F.struct(*df.columns)).alias("row"))
        stacked = rows if stacked is None else stacked.unionByName(rows)
    return stacked


def catalogue_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the catalogue as headered UTF-8 CSV and load it back with inferred types.

    CSV cannot tell '' from null, so empty text comes back null.  Text columns are
    read as text even if all their values look like numbers (``007`` stays); the
    others are cast back to the catalogue's types.
    """
    out = run_folder(spark, "catalogue_csv")
    write_csv(films(spark, tables_dir), f"{out}/films_csv")
    declared = {f.name: f.dataType for f in FILMS_SCHEMA.fields}
    inferred = StructType([
        StructField(f.name, StringType() if declared.get(f.name) == StringType() else f.dataType)
        for f in csv_scan(spark, f"{out}/films_csv").schema.fields])
    loaded = csv_scan(spark, f"{out}/films_csv", inferred)
    cols = []
    for f in FILMS_SCHEMA.fields:
        c = F.col(f.name).cast(f.dataType)
        if f.dataType.simpleString() == "string":
            c = F.nullif(c, F.lit(""))
        cols.append(c.alias(f.name))
    return loaded.select(*cols)


def current_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the latest scrape of every film, and the row counts before and after beside it."""
    out = run_folder(spark, "current_catalogue")
    raw = films(spark, tables_dir)
    plan.current_catalogue(raw).write.parquet(f"{out}/current")
    current = spark.read.parquet(f"{out}/current")
    counts = current.agg(F.count("*").alias("rows_after")).select(
        raw.select(F.count("*")).scalar().alias("rows_before"), "rows_after").checkpoint()
    counts.write.parquet(f"{out}/report_counts")
    counts.show()
    return current


def rating_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write an estimated rating for every film, and the estimates' error beside it.

    No estimate is learned from its own film, so the error over all rated films is one
    on unseen films.
    """
    out = run_folder(spark, "rating_estimates")
    raw = films(spark, tables_dir)
    plan.rating_estimates(raw).write.parquet(f"{out}/estimates")
    estimates = spark.read.parquet(f"{out}/estimates")
    error = plan.estimate_error(raw, estimates).checkpoint()
    error.write.parquet(f"{out}/report_error")
    error.show()
    return estimates


# -- read-only queries --------------------------------------------------------

def similar_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.similar_films(films(spark, tables_dir))


def similar_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.similar_titles(films(spark, tables_dir))


def director_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.director_rank(films(spark, tables_dir))


def genre_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.genre_ratings(films(spark, tables_dir))


def most_rated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.most_rated(films(spark, tables_dir))


def yearly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.yearly_trend(films(spark, tables_dir))


def top_rated_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.top_rated_per_year(films(spark, tables_dir))


def genre_ratings_all_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.genre_ratings_all_years(films(spark, tables_dir))


def genre_ratings_rated_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.genre_ratings_rated_only(films(spark, tables_dir))


def genre_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.genre_explode(films(spark, tables_dir))


def genre_stats_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.genre_stats_full(films(spark, tables_dir))


def genre_rated_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.genre_rated_stats(films(spark, tables_dir))


def rating_rank_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.rating_rank_per_year(films(spark, tables_dir))


def top_films_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.top_films_per_genre(films(spark, tables_dir))


def catalogue_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.catalogue_sorted(films(spark, tables_dir))


def genre_year_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.genre_year_stats(films(spark, tables_dir))


def country_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.country_ratings(films(spark, tables_dir))


def approx_rating_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.rating_quantiles(films(spark, tables_dir))


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.rating_histogram(films(spark, tables_dir))


def genres_min_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.genres_min_count(films(spark, tables_dir))


def catalogue_missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_profile(films(spark, tables_dir))


def catalogue_cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning_audit(films(spark, tables_dir), plan.REQUIRED)


def catalogue_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.catalogue_describe(films(spark, tables_dir))


def catalogue_schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the catalogue as Spark reads it (schema inferred from the file)."""
    return schema_report(spark, read_table(spark, tables_dir, "films"))


def catalogue_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five records by film_id (ties by vote and collect counts), in full."""
    return plan.preview(films(spark, tables_dir), 5,
                        order_by=("film_id", "rating_count", "collect_count"))


def drop_unrated_or_undirected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.drop_unrated_or_undirected(films(spark, tables_dir))


def fill_missing_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.fill_missing_defaults(films(spark, tables_dir))


def missing_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.missing_flags(films(spark, tables_dir))


def films_in_year_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keep_between(films(spark, tables_dir), "year", 1990, 2025)


def films_min_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keep_at_least(films(spark, tables_dir), "rating_count", 10_000)


def film_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return row_count(films(spark, tables_dir), F.col("year").between(2015, 2020))
