"""Phrases of any length that recur across texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larkspur.functions.text import tokenize
from larkspur.session import run_folder


def frequent_phrases(texts: DataFrame, text: str, least: int = 10, one_in: int = 10_000,
                     out: str = "text_count") -> DataFrame:
    """(phrase, words, ``out``) of every phrase of two or more words that many texts contain.

    That is at least ``least`` texts, and one in ``one_in`` of all.  A phrase that is part of
    a longer one found in as many texts is left out.

    Phrases grow word by word: only places where a frequent phrase starts and the next
    place starts another can hold a longer one, so each round reads what the last one
    kept.  There are as many rounds as the longest phrase has words.  A phrase is
    named by the first place where it stands, so its text is only put together at the end.
    """
    spark = texts.sparkSession
    folder = run_folder(spark, "frequent_phrases")
    texts.select(F.monotonically_increasing_id().alias("id"), tokenize(text).alias("words")).write.parquet(f"{folder}/texts")
    split = spark.read.parquet(f"{folder}/texts")
    needed = max(least, -(-split.count() // one_in))

    def counted(places: DataFrame, *key: str) -> DataFrame:
        """Frequent phrases among ``places``, with their name and count."""
        # Once per text first, so that no text counts twice.
        return (places.groupBy(*key, "id").agg(F.min("place").alias("place"))
                .groupBy(*key).agg(F.count("*").alias("count"), F.min(F.struct("id", "place")).alias("name"))
                .where(F.col("count") >= needed))

    places = split.select("id", F.posexplode("words").alias("place", "word"))
    frequent = places.join(counted(places, "word"), "word").select("id", "place", "name")
    following = Window.partitionBy("id").orderBy("place")
    length, found = 1, []
    while True:
        frequent.write.parquet(f"{folder}/places-{length}")
        next_ = F.lead(F.struct("place", "name")).over(following)
        pairs = (spark.read.parquet(f"{folder}/places-{length}").withColumn("next", next_)
                 .where(F.col("next.place") == F.col("place") + 1)
                 .select("id", "place", F.col("name").alias("left"), F.col("next.name").alias("right")))
        length += 1
        counted(pairs, "left", "right").write.parquet(f"{folder}/phrases-{length}")
        phrases = spark.read.parquet(f"{folder}/phrases-{length}")
        found.append(phrases.withColumn("length", F.lit(length)))
        if phrases.isEmpty():
            break
        frequent = pairs.join(phrases, ["left", "right"]).select("id", "place", "name")

    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    parts = every.select(F.explode(F.array("left", "right")).alias("name"), (F.col("length") - 1).alias("length"), "count")
    whole = every.join(parts, ["name", "length", "count"], "left_anti").select("name.id", "name.place", "length", "count")
    phrase = F.array_join(F.slice("words", F.col("place") + 1, F.col("length")), " ")
    return whole.join(split, "id").select(phrase.alias("phrase"), F.col("length").alias("words"), F.col("count").alias(out))
