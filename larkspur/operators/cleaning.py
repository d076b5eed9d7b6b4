"""Row filters and null handling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def all_present(df: DataFrame, required: Sequence[str]) -> Column:
    """True when no ``required`` column is null (or NaN, for floats); '' is present."""
    types = {f.name: f.dataType for f in df.schema.fields}
    keep = F.lit(True)
    for c in required:
        present = F.col(c).isNotNull()
        if isinstance(types[c], (DoubleType, FloatType)):
            present = present & ~F.isnan(F.col(c))
        keep = keep & present
    return keep


def drop_missing(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Drop rows where any ``required`` column is null (or NaN, for floats).

    Empty strings are present values and survive.  Same rows as
    ``df.na.drop(subset=required)``, but written as ``IS NOT NULL`` tests, which
    the Parquet scan can use to skip row groups.
    """
    return df.where(all_present(df, required))


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls with one constant per column; nothing else changes."""
    return df.na.fill(dict(defaults))


def keep_not_null(df: DataFrame, col: str) -> DataFrame:
    """Keep rows where ``col`` is not null (NaN is kept)."""
    return df.where(F.col(col).isNotNull())


def keep_between(df: DataFrame, col: str, lo: object, hi: object) -> DataFrame:
    """Keep rows with ``lo <= col <= hi`` (both ends included, nulls dropped)."""
    return df.where(F.col(col).between(lo, hi))


def keep_at_least(df: DataFrame, col: str, minimum: object) -> DataFrame:
    """Keep rows with ``col >= minimum`` (nulls dropped)."""
    return df.where(F.col(col) >= minimum)


def usable(value: Column) -> Column:
    """True for a number that is neither null nor NaN."""
    return value.isNotNull() & ~F.isnan(value)
