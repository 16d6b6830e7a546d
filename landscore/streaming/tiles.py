"""Streaming tile jobs over map service responses that arrive in any order,
late retries included.

``TileFeaturesStream`` keeps the best usable response per (run, tile) and
replaces a tile's school points whenever a better response arrives.
``TileHourlyStream`` is a stateful windowed aggregation by fetch hour with
no watermark, so late rows still update their hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from ..operators.tables import last_by_order
from ..plans import locations as lc
from .batches import committed_path, latest_batch, read_batches, write_batch

TILE_RESPONSES_SCHEMA = StructType([
    StructField("run_id", LongType()),
    StructField("grid_n", IntegerType()),
    StructField("tile_id", IntegerType()),
    StructField("fetched_at", TimestampType()),
    StructField("http_status", IntegerType()),
    StructField("body", StringType()),
])

BEST_SCHEMA = ("run_id long, tile_id int, grid_n int, complete boolean, fetched_at timestamp, "
               "truncated boolean, features string, won_batch long")


def tile_response_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Responses arriving as Parquet files in ``path``."""
    return (spark.readStream.schema(TILE_RESPONSES_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch).parquet(path))


def _run(query_writer, checkpoint: str) -> StreamingQuery:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


class TileFeaturesStream:
    """Flattened school points, one usable response per (run, tile)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.best = f"{root}/best"
        self.points = f"{root}/points"

    def _points_schema(self):
        empty = self.spark.createDataFrame([], BEST_SCHEMA)
        return lc.features_to_points(lc.response_features(empty)).schema

    def current_best(self, before: int | None = None) -> DataFrame | None:
        b = latest_batch(self.spark, self.best, before)
        return None if b is None else \
            self.spark.read.schema(BEST_SCHEMA).parquet(committed_path(self.spark, self.best, b))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        fresh = lc.picked_responses(batch).withColumn("won_batch", F.lit(batch_id).cast("long"))
        old = self.current_best(before=batch_id)
        if old is None:
            merged = fresh
        else:
            # On a tie (a copy of the current best arriving again) the stored
            # row wins, so the tile's points are not rewritten.
            both = old.withColumn("_old", F.lit(1)).unionByName(
                fresh.select(*old.columns).withColumn("_old", F.lit(0)))
            merged = last_by_order(both, ["run_id", "tile_id"],
                                   ["complete", "fetched_at", "_old"]).drop("_old")
        merged = merged.persist()
        write_batch(merged, self.best, batch_id)
        changed = merged.where(F.col("won_batch") == batch_id)
        write_batch(lc.features_to_points(lc.response_features(changed)), self.points, batch_id)
        merged.unpersist()

    def run(self, source: DataFrame) -> StreamingQuery:
        return _run(source.writeStream.foreachBatch(self.process), f"{self.root}/_checkpoint")

    def result(self) -> DataFrame:
        best = self.current_best()
        if best is None:
            return self.spark.createDataFrame([], self._points_schema()).select(*lc.POINT_COLUMNS)
        pts = read_batches(self.spark, self.points, self._points_schema())
        keep = best.select("run_id", "tile_id", F.col("won_batch").alias("batch"))
        return pts.join(keep, ["run_id", "tile_id", "batch"]).select(*lc.POINT_COLUMNS)


HOURLY_SCHEMA = ("window_start timestamp, responses long, complete_rows long, "
                 "truncated_rows long, failed_rows long")


class TileHourlyStream:
    """Responses per UTC fetch hour by outcome; late rows update their hour."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.updates = f"{root}/updates"

    def aggregate(self, source: DataFrame) -> DataFrame:
        c = lc.classify_responses(source)
        cat = F.col("category")
        return c.groupBy(F.window("fetched_at", "1 hour").alias("w")).agg(
            F.count(F.lit(1)).alias("responses"),
            F.count(F.when(cat == lc.COMPLETE, 1)).alias("complete_rows"),
            F.count(F.when(cat == "truncated", 1)).alias("truncated_rows"),
            F.count(F.when(cat.isin("http", "invalid", "error"), 1)).alias("failed_rows"),
        ).select(F.col("w.start").alias("window_start"), "responses", "complete_rows",
                 "truncated_rows", "failed_rows")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, self.updates, batch_id)

    def run(self, source: DataFrame) -> StreamingQuery:
        w = self.aggregate(source).writeStream.outputMode("update").foreachBatch(self.process)
        return _run(w, f"{self.root}/_checkpoint")

    def result(self) -> DataFrame:
        ups = read_batches(self.spark, self.updates, HOURLY_SCHEMA)
        return last_by_order(ups, ["window_start"], ["batch"]).drop("batch")
