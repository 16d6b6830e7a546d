"""Delimited text with a header line, read as text columns.

Fields are split on the separator only: quoting is off by default, so `"`
and `,` stay data, and white space is kept. Every column is a string unless
``infer`` asks Spark to infer types (a second pass over the input).

Spark takes the column names of all files of one read from a single header.
Files that order their columns differently are therefore read apart.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.tables import union_by_name


def files_by_header(spark: SparkSession, paths) -> list[list[str]]:
    """The files below ``paths``, those with equal first lines together; empty files are left out."""
    lines = spark.read.text(paths).where(F.col("_metadata.file_block_start") == 0).select(
        F.col("_metadata.file_path").alias("path"), F.monotonically_increasing_id().alias("id"), F.rtrim("value").alias("value"))
    first = lines.groupBy("path").agg(F.min_by("value", "id").alias("header"))
    groups = first.groupBy("header").agg(F.sort_array(F.collect_list("path")).alias("paths")).orderBy(F.col("paths")[0])
    # One path a file, which the session had to list anyway.
    return [[unquote(p) for p in r.paths] for r in groups.collect()]


def read_delimited(spark: SparkSession, paths, sep: str = "|", infer: bool = False,
                   quote: str | None = None, header: bool = True) -> DataFrame:
    """Read delimited files; ``quote`` enables a quote character.

    With a ``header``, columns are matched by name; those that a file lacks are NULL.
    """
    reader = (spark.read.option("header", header).option("sep", sep)
              .option("inferSchema", infer)
              .option("quote", quote if quote is not None else "\u0000")
              .option("escape", quote if quote is not None else "\u0000")
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False)
              .option("mode", "PERMISSIVE"))
    groups = files_by_header(spark, paths) if header else []
    return union_by_name(*map(reader.csv, groups)) if groups else reader.csv(paths)
