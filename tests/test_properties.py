"""Properties checked on random inputs: exact rounding, row numbering."""

from __future__ import annotations

from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from larkspur.operators.grouping import rating_stats, usable_stats

# Ratings with one decimal between -10 and 10, as tenths.
_TENTHS = st.integers(min_value=-100, max_value=100)
_GROUPS = st.lists(st.tuples(st.integers(0, 3), _TENTHS), min_size=1, max_size=60)


def _expected(rows, mode):
    by_group: dict[int, list[Decimal]] = {}
    for g, tenths in rows:
        by_group.setdefault(g, []).append(Decimal(tenths) / 10)
    return {g: float((sum(v) / len(v)).quantize(Decimal("0.01"), rounding=mode))
            for g, v in by_group.items()}


@settings(max_examples=40, deadline=None)
@given(_GROUPS)
def test_rounded_means_equal_decimal_arithmetic(spark, rows):
    df = spark.createDataFrame([(g, t / 10) for g, t in rows], "g int, r double").repartition(3)
    half_up = {r.g: r.m for r in rating_stats(df, ["g"], "r", "n", "m").collect()}
    assert half_up == _expected(rows, ROUND_HALF_UP)
    half_even = {r.g: r.m for r in usable_stats(df, ["g"], "r", rounded_name="m").collect()}
    assert half_even == _expected(rows, ROUND_HALF_EVEN)


_ROWS = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 4)),
                           st.one_of(st.none(), st.integers(0, 5))),
                 min_size=1, max_size=80)


@settings(max_examples=15, deadline=None)
@given(_ROWS, st.integers(min_value=1, max_value=9))
def test_number_rows_equals_row_number(spark, rows, partitions):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from larkspur.operators.ranking import number_rows

    df = spark.createDataFrame([(k, s, i) for i, (k, s) in enumerate(rows)],
                               "k int, s int, id int")
    order = [F.col("s").desc_nulls_last(), F.col("id").asc()]
    got = number_rows(df, ["k"], order, out="pos", partitions=partitions)
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("k").orderBy(*order)))
    assert sorted(got.select("id", "pos").collect()) == sorted(want.select("id", "pos").collect())
