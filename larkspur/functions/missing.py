"""What counts as a missing value in a profile.

A value is missing when it is null.  Text is also missing when it is empty or,
after trimming white space, reads ``nan`` in any case; floating columns are also
missing when NaN.  A lone space is *not* missing.  Every other type is missing
only when null, so the test never casts and is safe under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

from larkspur.functions.text import strip_whitespace


def is_missing(col: Column | str, dtype: DataType) -> Column:
    """Boolean Column: true when ``col`` (of type ``dtype``) holds a missing value."""
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(dtype, StringType):
        # The cheap substring test guards the regular expression.
        reads_nan = F.when(F.lower(c).contains("nan"), F.lower(strip_whitespace(c)) == "nan")
        return c.isNull() | (c == "") | F.coalesce(reads_nan, F.lit(False))
    if isinstance(dtype, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()
