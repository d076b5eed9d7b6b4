"""Table profiles computed in a single scan each.

Every profile is one aggregate over the whole table (partial aggregation on
each partition, then a single tiny merge), unpivoted into one row per column
with ``inline``.  Nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.missing import is_missing
from larkspur.operators.cleaning import all_present


def schema_report(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column: position (1-based), name, SQL type name, nullability.

    Reads only the schema; no data is scanned.
    """
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable)
            for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(
        rows, "position int, column_name string, data_type string, nullable boolean")


def row_count(df: DataFrame, where: Column | None = None) -> DataFrame:
    """One row: ``total_rows`` and, if ``where`` is given, ``matching_rows``."""
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    if where is not None:
        aggs.append(F.count_if(where).alias("matching_rows"))
    return df.agg(*aggs)


def missing_profile(df: DataFrame, cols: Sequence[str] | None = None,
                    total_name: str = "total_rows") -> DataFrame:
    """Missing values per column: position, column_name, missing_count, total, missing_pct.

    ``missing_pct`` is ``100 * missing_count / total`` rounded to one decimal,
    halves to even, and null for an empty table.
    """
    fields = [f for f in df.schema.fields if cols is None or f.name in cols]
    positions = {f.name: i + 1 for i, f in enumerate(df.schema.fields)}
    counts = df.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(is_missing(F.col(f.name), f.dataType)).alias(f"_m{i}")
          for i, f in enumerate(fields)],
    )
    entries = F.array(*[
        F.struct(F.lit(positions[f.name]).alias("position"),
                 F.lit(f.name).alias("column_name"),
                 F.col(f"_m{i}").alias("missing_count"))
        for i, f in enumerate(fields)
    ])
    return (counts.select(F.col("_total"), F.inline(entries))
            .select("position", "column_name", "missing_count",
                    F.col("_total").alias(total_name),
                    percent_of("missing_count", "_total").alias("missing_pct")))


def percent_of(part: str, whole: str) -> Column:
    """``100 * part / whole`` rounded to one decimal, halves to even; null if whole is 0."""
    return F.bround(F.try_divide(F.col(part) * F.lit(100.0), F.col(whole)), 1)


def missing_flags(df: DataFrame, key: str, flags: dict[str, str],
                  counted: Sequence[str]) -> DataFrame:
    """Per row: ``key``, one boolean per ``flags`` entry (name -> column) and
    ``missing_fields``, the number of missing values among ``counted`` columns."""
    types = {f.name: f.dataType for f in df.schema.fields}
    flag_cols = [is_missing(F.col(c), types[c]).alias(name) for name, c in flags.items()]
    n_missing = sum((is_missing(F.col(c), types[c]).cast("int") for c in counted),
                    F.lit(0))
    return df.select(key, *flag_cols, n_missing.cast("int").alias("missing_fields"))


def describe_numeric(df: DataFrame, cols: Sequence[str],
                     name: str = "column_name") -> DataFrame:
    """Per column: non-null count (NaN counts), mean, sample stddev, min, max.

    Statistics are doubles; stddev is null below two values, and all are null
    with no value.  A NaN makes mean and stddev NaN and is the maximum.
    """
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"_n{i}"), F.avg(v).alias(f"_a{i}"),
                 F.stddev_samp(v).alias(f"_s{i}"), F.min(v).alias(f"_lo{i}"),
                 F.max(v).alias(f"_hi{i}")]
    entries = F.array(*[
        F.struct(F.lit(c).alias(name), F.col(f"_n{i}").alias("count"),
                 F.col(f"_a{i}").alias("mean"), F.col(f"_s{i}").alias("stddev"),
                 F.col(f"_lo{i}").alias("min"), F.col(f"_hi{i}").alias("max"))
        for i, c in enumerate(cols)
    ])
    return df.agg(*aggs).select(F.inline(entries))


def cleaning_audit(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """One row: rows before, after dropping rows missing a required column,
    dropped, and after filling defaults (filling never changes the count)."""
    counts = df.agg(F.count(F.lit(1)).alias("rows_before"),
                    F.count_if(all_present(df, required)).alias("rows_after_drop"))
    return counts.select(
        "rows_before", "rows_after_drop",
        (F.col("rows_before") - F.col("rows_after_drop")).alias("rows_dropped"),
        F.col("rows_after_drop").alias("rows_after_fill"),
    )
