"""The parcel feed: raw lines of pipe-delimited files inside ZIP archives.

Each row is one line of one member: ``archive``, ``member``, ``line_no``
(1-based, line 1 is the header), ``extracted_at`` (one value per archive)
and ``line`` (the raw bytes without the newline).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (BinaryType, LongType, StringType, StructField,
                               StructType, TimestampType)

from .tables import read_table

PARCEL_LINES_SCHEMA = StructType([
    StructField("archive", StringType()),
    StructField("member", StringType()),
    StructField("line_no", LongType()),
    StructField("extracted_at", TimestampType()),
    StructField("line", BinaryType()),
])


def read_parcel_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "parcel_lines", PARCEL_LINES_SCHEMA)
