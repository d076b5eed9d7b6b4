"""Exact rounding of means, and plain decimal text for doubles.

Rounding a floating-point mean to two decimals is fragile: the same ratings
may average to 6.644999... or 6.645000... depending on the order in which
partitions were summed.  Instead the values are summed as decimals with 18
places, which is exact and independent of order, and ``sum / count`` is rounded
with decimal arithmetic.  Groups with a value that is no such decimal (NaN,
infinite, or 1e20 and more), or whose sum is none, have the plain double mean.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = "decimal(38,18)"
_STEPS_LIMIT = "9e18D"  # whole steps of the last kept digit are counted in a bigint


def mean_rounding_aggs(value: Column, prefix: str) -> list[Column]:
    """Aggregate Columns whose results ``mean_rounded`` turns into a rounded mean.

    Produces ``{prefix}_n`` (non-null values, NaN included), ``{prefix}_sum``
    (their decimal sum, null if it overflows), ``{prefix}_odd`` (values that are
    no decimals) and ``{prefix}_dbl`` (plain double mean, for the groups that need
    it).  All four are partial aggregates, so they combine map-side before a shuffle.
    """
    exact = value.try_cast(_DECIMAL)
    return [
        F.count(value).alias(f"{prefix}_n"),
        F.try_sum(exact).alias(f"{prefix}_sum"),
        F.count_if(value.isNotNull() & exact.isNull()).alias(f"{prefix}_odd"),
        F.avg(value).alias(f"{prefix}_dbl"),
    ]


def mean_rounded(prefix: str, digits: int = 2, half_even: bool = False) -> Column:
    """Mean from ``mean_rounding_aggs`` rounded to ``digits`` decimals, as double.

    Halves go away from zero, or to the even neighbour when ``half_even``.
    Null when there are no values; NaN (or infinite) when any value was.
    """
    n, total = f"`{prefix}_n`", f"`{prefix}_sum`"
    odd, dbl = f"`{prefix}_odd`", f"`{prefix}_dbl`"
    count = f"CAST({n} AS DECIMAL(19,0))"
    denom = f"({count} * {10**-digits:.{digits}f}BD)"
    half = f"({count} * {5 * 10**-(digits + 1):.{digits + 1}f}BD)"
    quotient = f"(abs({total}) div {denom})"
    remainder = f"(abs({total}) % {denom})"
    if half_even:
        bump = f"({remainder} > {half} OR ({remainder} = {half} AND {quotient} % 2 = 1))"
        fallback = f"bround({dbl}, {digits})"
    else:
        bump = f"({remainder} >= {half})"
        fallback = f"round({dbl}, {digits})"
    steps = f"({quotient} + IF({bump}, 1, 0))"
    exact = f"CAST(IF({total} < 0, -{steps}, {steps}) AS DOUBLE) / {10**digits}.0D"
    return F.expr(
        f"CASE WHEN {n} = 0 THEN CAST(NULL AS DOUBLE) "
        f"WHEN {odd} > 0 OR {total} IS NULL OR abs({dbl}) * {10**digits} >= {_STEPS_LIMIT} "
        f"THEN {fallback} ELSE {exact} END"
    )


def mean_exact(prefix: str) -> Column:
    """Unrounded mean from ``mean_rounding_aggs``: the exact decimal sum divided once.

    The same value whatever the partitioning or summation order (a double
    ``avg`` may differ in its last bits between runs).  Null with no values,
    NaN (or infinite) when any value was.
    """
    n, total = f"`{prefix}_n`", f"`{prefix}_sum`"
    odd, dbl = f"`{prefix}_odd`", f"`{prefix}_dbl`"
    return F.expr(
        f"CASE WHEN {n} = 0 THEN CAST(NULL AS DOUBLE) WHEN {odd} > 0 OR {total} IS NULL THEN {dbl} "
        f"ELSE CAST({total} AS DOUBLE) / CAST({n} AS DOUBLE) END"
    )


def plain_decimal_text(value: Column) -> Column:
    """Shortest round-trip decimal text of a double, never in exponent form.

    ``21.5``, ``19.07``, ``-999.0``, ``10000000.0``; null gives ``null`` and NaN
    gives ``NaN``.  Spark's double-to-string cast gives the shortest digits but
    switches to exponent form outside [1e-3, 1e7); that form is expanded here.
    """
    text = value.cast("string")
    sci = r"^(-?)(\d)\.(\d+)E(-?\d+)$"
    sign = F.regexp_extract(text, sci, 1)
    lead = F.regexp_extract(text, sci, 2)
    frac = F.regexp_extract(text, sci, 3)
    frac = F.when(frac == "0", F.lit("")).otherwise(frac)
    exp = F.regexp_extract(text, sci, 4).cast("int")
    digits = F.concat(lead, frac)
    n_digits = F.length(digits)
    int_len = exp + F.lit(1)  # digits before the point when exp >= 0
    big = F.when(
        n_digits <= int_len,
        F.concat(digits, F.repeat(F.lit("0"), int_len - n_digits), F.lit(".0")),
    ).otherwise(
        F.concat(digits.substr(F.lit(1), int_len), F.lit("."),
                 digits.substr(int_len + F.lit(1), n_digits))
    )
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - F.lit(1)), digits)
    expanded = F.concat(sign, F.when(exp >= 0, big).otherwise(small))
    return (
        F.when(value.isNull(), F.lit("null"))
        .when(F.isnan(value), F.lit("NaN"))
        .when(F.instr(text, "E") > 0, expanded)
        .otherwise(text)
    )
