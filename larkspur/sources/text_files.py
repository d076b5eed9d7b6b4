"""Plain-text files: one row per physical line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_text_files(lines: DataFrame, path: str, file_col: str = "source",
                     order_col: str = "line_no", text_col: str = "line") -> None:
    """Write one UTF-8 text file per ``file_col`` value, lines in ``order_col`` order.

    Each line is followed by ``\\n``; a null line is written as an empty line.
    Files land in ``path/<file_col>=<value>/`` folders.
    """
    (lines.select(file_col, order_col, F.coalesce(F.col(text_col), F.lit("")).alias("value"))
     .repartition(file_col)
     .sortWithinPartitions(file_col, order_col)
     .drop(order_col)
     .write.partitionBy(file_col)
     .text(path))


def lines_source(spark: SparkSession, lines_or_path: str | list[str]) -> DataFrame:
    """Table ``line string`` from text files (a path or glob) or a list of strings.

    Files are split at ``\\n`` or ``\\r\\n``; the break is not kept, and any other
    carriage return is part of its line.
    """
    if isinstance(lines_or_path, str):
        return (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n")
                .text(lines_or_path)
                .withColumn("value", F.regexp_replace("value", r"\r\z", ""))
                .withColumnRenamed("value", "line"))
    return spark.createDataFrame([(s,) for s in lines_or_path], "line string")
