"""Preparing a training corpus: from raw documents to shards.

``STAGES`` are applied in order, each to all that the one before kept.  A stage is a
function of (spark, docs, tables_dir) that returns documents with all their columns,
texts included; the last one adds each document's ``shard`` and its ``slot`` there.
Documents may have any other columns: they pass through unchanged, whatever their names.
A table without documents gives none.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm import jobs
from larkspur.llm.decontamination import find_contained
from larkspur.llm.mixing import mix_sources
from larkspur.llm.near_duplicates import near_duplicates
from larkspur.llm.quality import score_quality
from larkspur.llm.sharding import assign_shards
from larkspur.operators.key_filter import without_keys
from larkspur.session import run_folder
from larkspur.sources.tables import read_table


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

#: Columns that the stages work with.
USED = ("doc_id", "text", "source")


def with_all_columns(stage: Stage) -> Stage:
    """``stage`` with the columns it does not use out of the way, under names that clash with nothing.

    A column that the stage adds ends in ``_`` if the documents have one of its name.
    """

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        names = list(docs.columns)
        inner = docs.toDF(*(c if c in USED else f"_column_{i}_" for i, c in enumerate(names)))
        left = stage(spark, inner, tables_dir)
        added = [c for c in left.columns if c not in inner.columns]
        left = left.select(*inner.columns, *added)
        for name in added:
            while name.lower() in (c.lower() for c in names):
                name += "_"
            names.append(name)
        return left.toDF(*names)

    return run_stage


@with_all_columns
def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier does not take for debris."""
    model = jobs.quality_model(spark, docs, tables_dir)
    scored = score_quality(docs, model, keep=docs.columns)
    return scored.where(F.col("score") >= jobs.LEAST_QUALITY).select(*docs.columns)


@with_all_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates; of rows that repeat a document, one.

    Rows are told apart by a number of their own, because a ``doc_id`` may be missing or
    name several texts.  The smallest ``doc_id`` of a group stays.
    """
    folder = run_folder(spark, "numbered-documents")
    docs.withColumn("_row_", F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    wordless = F.col("n_shingles") == 0  # in no group: only the same document again is a copy
    kept = (near_duplicates(rows, key="_row_")
            .join(rows.select("_row_", "doc_id", F.sha2("text", 256).alias("_digest_")), "_row_")
            .groupBy(F.when(~wordless, F.col("component_id")), F.when(wordless, F.col("doc_id")),
                     F.when(wordless, F.col("_digest_")), wordless)
            .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row_"))["_row_"].alias("_row_")))
    dropped = rows.select("_row_").join(kept, "_row_", "left_anti").checkpoint()
    return without_keys(rows, dropped, "_row_").select(*docs.columns)


@with_all_columns
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark, whatever their ``doc_id``."""
    named = docs.withColumn("_digest_", F.sha2("text", 256))
    leaks = find_contained(named, read_table(spark, tables_dir, "benchmark"), key="_digest_").select("_digest_").distinct()
    return named.join(leaks, "_digest_", "left_anti").select(*docs.columns)


@with_all_columns
def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, each copy a row."""
    copies = (mix_sources(docs, jobs.MIX_WEIGHTS).groupBy(F.col("doc_id").alias("_key_"))
              .agg(F.max("copies").alias("_copies_")).where("_copies_ > 0"))
    return (docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_key_")))
            .withColumn("_copy_", F.explode(F.sequence(F.lit(1), F.col("_copies_").cast("int"))))
            .select(*docs.columns))


@with_all_columns
def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document with its shard and its slot there."""
    others = [c for c in docs.columns if c != "doc_id"]
    return assign_shards(docs, [1.0] * jobs.SHARDS, keep=others).select(*docs.columns, "shard", "slot")


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` of ``tables_dir``, each written before the next reads it."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
