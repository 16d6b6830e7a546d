"""Assessed value history of parcels: the periods in which a value stayed the same.

The listings that count are kept as a table, one row per parcel and delivery
date. Late archives can then be merged in any order: periods are always
derived from all listings, and a parcel's listings are few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.tables import last_by_order
from ..session import work_path
from ..sources.markers import latest_version, next_version
from ..sources.parcels import read_parcel_lines
from ..sources.sinks import write_table
from .parcels import listings, parse_lines

LISTING_COLUMNS = ["clip", "extracted_at", "archive", "line_no", "total_value_calculated"]


def merge_listings(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """One listing per parcel and delivery date: that of the greatest archive name and line."""
    rows = incoming.select(*LISTING_COLUMNS)
    rows = rows if stored is None else stored.select(*LISTING_COLUMNS).unionByName(rows)
    return last_by_order(rows, ["clip", "extracted_at"], ["archive", "line_no"])


def value_periods(counted: DataFrame) -> DataFrame:
    """Runs of consecutive listings with one value; ``valid_to`` is the next run's start."""
    in_time = Window.partitionBy("clip").orderBy("extracted_at")
    value = F.struct("total_value_calculated")
    starts = ~F.lag(value).over(in_time).eqNullSafe(value)
    periods = (counted.withColumn("starts", starts.cast("int"))
               .withColumn("period", F.sum("starts").over(in_time))
               .groupBy("clip", "period")
               .agg(F.min("extracted_at").alias("valid_from"), F.count(F.lit(1)).alias("listings"),
                    F.max("total_value_calculated").alias("total_value_calculated")))
    following = F.lead("valid_from").over(Window.partitionBy("clip").orderBy("valid_from"))
    return periods.withColumn("valid_to", following).select(
        "clip", "valid_from", "valid_to", "total_value_calculated", "listings")


def merge_history(spark: SparkSession, lines: DataFrame, table: str) -> DataFrame:
    """Merge parcel lines into the listings stored at ``table``, as a new version,
    and return the periods of all parcels."""
    latest = latest_version(spark, table)
    merged = merge_listings(spark.read.parquet(latest) if latest else None, listings(parse_lines(lines)))
    path = f"{table}/v={next_version(spark, table)}"
    write_table(merged, path)
    return value_periods(spark.read.parquet(path))


def parcel_value_history(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Every parcel's value periods after merging the feed into ``table``."""
    return merge_history(spark, read_parcel_lines(spark, root), table or work_path(spark, "value_history"))
