"""Corpus jobs over whole tables: ``job(spark, tables_dir) -> DataFrame``.

Each reads ``<tables_dir>/documents.parquet`` (doc_id, text, lang, source, n_chars)
and, where it says so, ``labels`` or ``benchmark``.  Vocabulary files come from the
folder in the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.decontamination import find_contained
from larkspur.llm.exact_copies import find_copies
from larkspur.llm.fingerprints import similar_fingerprints
from larkspur.llm.license_notices import find_licenses
from larkspur.llm.line_dedup import add_documents, drop_repeated_lines, new_index
from larkspur.llm.manifest import build_manifest, folded_root, leaf_digest, siblings_digest
from larkspur.llm.mixing import mix_sources
from larkspur.llm.near_duplicates import near_duplicates
from larkspur.llm.quality import QualityModel, fit_quality, score_quality
from larkspur.llm.secret_spans import find_secrets
from larkspur.llm.sharding import assign_shards
from larkspur.llm.token_counts import count_tokens
from larkspur.llm.whitening import fit_whitening, fixed_point, whiten, whitening_error
from larkspur.session import run_folder
from larkspur.sources.tables import read_table

#: Tokens that fit a training sequence.
SEQUENCE_TOKENS = 512

#: Weights that the sources of a mix get in turn.
MIX_WEIGHTS = (5.0, 2.0, 1.0)

SHARDS = 16

#: Documents that score lower are taken for debris.
LEAST_QUALITY = 0.3

#: Components of whitened embeddings, and the columns that list them.
COMPONENTS = 8
WHITENED = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
            "identity_error double")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and how many characters fit one training sequence.

    Both are read from a table in the job's run folder, which also keeps the count at
    every prefix (``prefix_steps``).
    """
    docs = read_table(spark, tables_dir, "documents")
    docs = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = run_folder(spark, "token-counts")
    count_tokens(docs, vocabulary, SEQUENCE_TOKENS, keep=("doc_id", "n_bytes")).write.parquet(folder)
    return spark.read.parquet(folder).select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"),
                          "fitting_chars")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a weighted mix of the sources takes from every document."""
    return mix_sources(read_table(spark, tables_dir, "documents"), MIX_WEIGHTS).select(
        "doc_id", "size", "source_size", "target", "taken", "inclusion")


def shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, and its shard after one more is added."""
    placed = assign_shards(read_table(spark, tables_dir, "documents"), [1.0] * SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return find_licenses(read_table(spark, tables_dir, "documents"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document."""
    return find_secrets(read_table(spark, tables_dir, "documents"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document that stays for every document, of those with equal text."""
    return find_copies(read_table(spark, tables_dir, "documents"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), words=3, percent=85)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain an item of ``benchmark``, and which."""
    return find_contained(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def quality_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> QualityModel:
    """Quality model from ``labels``, without the fifth of them that is held out."""
    labels = read_table(spark, tables_dir, "labels")
    return fit_quality(docs, labels.where(~held_out("doc_id")))


def held_out(key: str) -> Column:
    """Whether a document's label is kept for testing: one in five, by its key."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, from 0 to 1."""
    docs = read_table(spark, tables_dir, "documents")
    scored = score_quality(docs, quality_model(spark, docs, tables_dir))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the lines that five or more share."""
    docs = read_table(spark, tables_dir, "documents")
    cleaned = drop_repeated_lines(docs, add_documents(new_index(), docs))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle leaf, roots and witness digest of every document, and a trial of the witnesses.

    The trial presents one document in five with its letters lower-cased, as if tampered
    with; ``verified`` tells whether the witness still leads to the root.
    """
    fields = ("doc_id", "source", "lang", "n_chars", "text")
    docs = read_table(spark, tables_dir, "documents").select(*fields)
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    presented = leaf_digest(*(F.when(held_out("doc_id"), lowered).otherwise(F.col(f)) if f == "text" else F.col(f)
                              for f in fields))
    manifest = build_manifest(docs.withColumn("presented", presented), fields, keep=("presented",))
    return manifest.select("doc_id", "leaf", "subroot", "root", siblings_digest(F.col("path")).alias("proof_sha256"),
                           folded_root(F.col("presented"), F.col("path")).alias("folded_root")
                           ).withColumn("verified", F.col("folded_root") == F.col("root"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first components of every embedding, whitened: one row per vector and component.

    Embeddings are taken in steps of 1/1024.  ``deviation`` is null where it is too large
    for a long.
    """
    vectors = fixed_point(read_table(spark, tables_dir, "embeddings"), "embedding", 1024, 100_000)
    fitted = fit_whitening(vectors, COMPONENTS)
    if fitted is None or not len(fitted.variances):  # nothing that varies has no components
        return spark.createDataFrame([], WHITENED)
    explained = F.array(*(F.lit(float(v / fitted.total_variance)) for v in fitted.variances))
    return (whiten(vectors, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"),
                    F.expr("try_cast(deviation as long)").alias("deviation"), "whitened",
                    F.get(explained, F.col("at")).alias("explained"),
                    F.lit(whitening_error(vectors, fitted)).alias("identity_error")))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document, and its group of nearly equal ones."""
    found = similar_fingerprints(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
