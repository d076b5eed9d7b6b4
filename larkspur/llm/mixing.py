"""Mixing sources to target weights by Pareto order sampling.

A source whose target is several times its size gives every document that many
whole copies.  What remains of the target is a sample of fixed size, in which long
documents are likelier than short ones: a document draws random odds, divides them by
the odds of its inclusion, and the smallest quotients of each source are taken until the
words reach the target.

The quotients are never sorted.  Three rounds of counting words in cells, each a
1024th of the one before, find where the target is reached, so that no task holds
more than the cells of a source however many documents it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur.llm.texts import column
from larkspur.operators.ranking import number_rows
from larkspur.session import shared_root

#: Sources up to which their targets are sent to every task instead of shuffled.
BROADCAST_SOURCES = 100_000

WORD = r"[^ \t-\r]+"
_BITS = 10
_ROUNDS = 3


def _length() -> Column:
    """From -1 for an empty text over 0 for one of 256 words to 1, times 2 ** _BITS; whole, so that sums are exact."""
    return F.floor((1 - 32 / (F.sqrt("size") + 16)) * (1 << _BITS))


def source_targets(sources: DataFrame, share: float, most_copies: float) -> DataFrame:
    """Words to take from each source of (source, weight, source_size).

    The targets add up to ``share`` of all words in proportion to the weights, but
    none exceeds ``most_copies`` times its source's size; the excess is shared out
    again by weight until none does.
    """
    limit = F.col("source_size") * F.lit(float(most_copies))
    level, before = 0.0, None
    while level != before:  # each time, sources that the last level put beyond their limit stop there
        stopped = limit <= level * F.col("weight")
        total, taken, weight = sources.agg(
            F.sum("source_size"), F.sum(F.when(stopped, limit)), F.sum(F.when(~stopped, F.col("weight")))).first()
        level, before = max((share * (total or 0) - (taken or 0.0)) / weight if weight else level, level), level
    return sources.withColumn("target", F.least(limit, F.lit(level) * F.col("weight")))


def repeating_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give the sources ``weights`` in turn, in code-point order with null last."""
    values = F.array(*(F.lit(float(w)) for w in weights))
    return (number_rows(sources, [], [F.col("source").asc_nulls_last()], out="turn")
            .withColumn("weight", F.get(values, (F.col("turn") - 1) % len(weights))).drop("turn"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...], *, share: float = 1.0, most_copies: float = 3.0,
                seed: int = 7, text: str = "text", key: str = "doc_id", source: str = "source") -> DataFrame:
    """How many copies of every document a weighted mix of the sources takes.

    Returns one row per row of ``docs``: the key, ``size`` (words of the text, none
    if null), ``source_size`` and ``target`` of its source, ``copies`` and
    ``taken`` (size times copies).  A source's taken words differ from its target
    by less than the size of its best-fitting document.  ``inclusion`` is the chance
    that the sample takes a document once more than its source's whole copies.  The
    draw depends on the seed and the key alone, so reruns agree; rows that share a key are drawn
    together.  Texts without words are never taken more often than the source's
    whole copies.
    """
    spark = docs.sparkSession
    shared_root(spark)
    chance = (F.pmod(F.xxhash64(F.lit(seed), column(key)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rows = docs.select(
        column(key).alias("id"), column(source).alias("source"), chance.alias("chance"),
        F.regexp_count(F.coalesce(column(text).cast("string"), F.lit("")), F.lit(WORD)).cast("long").alias("size"),
        F.monotonically_increasing_id().alias("row")).checkpoint()

    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(F.col("size") * _length()).alias("length"))
    targets = source_targets(repeating_weights(sources, weights).checkpoint(), share, most_copies)
    ratio = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    targets = targets.withColumn("whole", F.floor(ratio)).withColumn("part", ratio - F.floor(ratio)).checkpoint()
    few = targets.count() <= BROADCAST_SOURCES

    def with_source(left: DataFrame, right: DataFrame) -> DataFrame:
        right = right.withColumnRenamed("source", "named")
        return left.join(F.broadcast(right) if few else right, F.col("source").eqNullSafe(F.col("named"))).drop("named")

    # Inclusion is between part ** 2 and part * (2 - part), and a source's words keep their expected sum.
    longer = (_length() - F.try_divide("length", "source_size")) / (2 << _BITS)
    inclusion = F.coalesce(F.col("part") * (1 + (1 - F.col("part")) * longer), F.lit(0.0))
    odds = F.col("chance") / (1 - F.col("chance"))
    quotient = odds * (1 - F.col("inclusion")) / F.col("inclusion")
    place = F.floor(quotient / (1 + quotient) * (1 << _BITS * _ROUNDS))
    drawn = (with_source(rows, targets).withColumn("inclusion", inclusion)
             .withColumn("place", F.when(F.col("part") > 0, place)))

    # edge: the cell of each source in which its target is reached, and the words still missing before it.
    edge = targets.where("part > 0").select(
        "source", F.lit(0).cast("long").alias("cell"), (F.col("part") * F.col("source_size")).alias("missing"))
    for left in range(_ROUNDS - 1, -1, -1):
        shift = left * _BITS
        inside = with_source(drawn.select("source", "place", "size"), edge).where(
            F.shiftright("place", shift + _BITS) == F.col("cell"))
        cells = inside.groupBy("source", F.shiftright("place", shift).alias("cell")).agg(
            F.sum("size").alias("words"), F.first("missing").alias("missing"))
        before = F.sum("words").over(Window.partitionBy("source").orderBy("cell")) - F.col("words")
        edge = (cells.withColumn("missing", F.col("missing") - before)
                .where((F.col("missing") >= 0) & (F.col("missing") < F.col("words"))).drop("words"))

    edge = edge.checkpoint()
    reached = with_source(drawn, targets.select("source").join(
        edge.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named")), "left").drop("named"))
    # One more document fills the gap that is left: the one whose size fits it best.
    fit = F.struct(F.abs(F.col("size") - F.col("missing")).alias("off"), "place", "id", "row")
    last = (reached.where((F.col("place") >= F.col("cell")) & (F.col("size") < 2 * F.col("missing")))
            .groupBy("source").agg(F.min(fit)["row"].alias("last_row")))
    last = targets.select("source").join(last.withColumnRenamed("source", "named"),
                                         F.col("source").eqNullSafe(F.col("named")), "left").drop("named")
    extra = (F.coalesce(F.col("place") < F.col("cell"), F.lit(False))
             | F.coalesce(F.col("row") == F.col("last_row"), F.lit(False)))
    return (with_source(reached, last)
            .withColumn("copies", F.col("whole") + extra.cast("long"))
            .select(F.col("id").alias(key), "size", "source_size", "target", "copies", "inclusion",
                    (F.col("size") * F.col("copies")).alias("taken")))
