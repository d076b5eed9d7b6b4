"""Headered UTF-8 CSV, the form in which catalogue exports arrive.

Fields are quoted when needed and a quote inside a field is doubled, as
spreadsheet tools do; the reader therefore sets ``escape='"'`` and
``multiLine`` so long texts with commas, quotes or line breaks survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_DIALECT = {"header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"',
            # Keep padding: the writer would otherwise trim it.
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headered UTF-8 CSV part files under ``path``."""
    df.write.options(**_DIALECT).option("nullValue", "").csv(path)


def csv_scan(spark: SparkSession, path: str, schema: StructType | None = None,
             **options: str) -> DataFrame:
    """Read headered UTF-8 CSV, inferring column types unless ``schema`` is given.

    ``multiLine`` is on, so each file is read by one task: write exports as many
    part files for a parallel read.  Extra ``options`` override the dialect.
    """
    reader = spark.read.options(**_DIALECT).option("multiLine", "true")
    reader = reader.options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)
