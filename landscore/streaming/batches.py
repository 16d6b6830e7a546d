"""Batch-keyed tables for exactly-once ``foreachBatch`` sinks.

Every micro-batch writes its rows into a new attempt folder
``<table>/batch=<id>/attempt=<uuid>`` and then commits it with a marker
``<table>/batch=<id>/_COMMITTED`` naming that attempt. Readers only read
committed attempts. When Spark replays a batch after a failure, a batch that
was already committed is skipped, and one that was not gets a new attempt,
so every batch counts exactly once and nothing is ever deleted. Readers of
batch ``b`` only look at earlier batches, which keeps a replay's inputs
identical to the first attempt's.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..sources.markers import list_names, read_marker, write_marker

MARKER = "_COMMITTED"


def committed_path(spark: SparkSession, table: str, batch_id: int) -> str | None:
    m = read_marker(spark, f"{table}/batch={batch_id}/{MARKER}")
    return None if m is None else f"{table}/batch={batch_id}/attempt={m['attempt']}"


def batch_ids(spark: SparkSession, table: str) -> list[int]:
    """Ids of committed batches under ``table``."""
    ids = []
    for name in list_names(spark, table):
        if name.startswith("batch=") and name[6:].lstrip("-").isdigit():
            if committed_path(spark, table, int(name[6:])) is not None:
                ids.append(int(name[6:]))
    return sorted(ids)


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write and commit this batch's rows, unless the batch is committed."""
    spark = df.sparkSession
    if committed_path(spark, table, batch_id) is not None:
        return
    attempt = uuid.uuid4().hex
    df.write.mode("errorifexists").parquet(f"{table}/batch={batch_id}/attempt={attempt}")
    write_marker(spark, f"{table}/batch={batch_id}/{MARKER}", {"attempt": attempt})


def read_batches(spark: SparkSession, table: str, schema: StructType | str,
                 before: int | None = None, upto: int | None = None) -> DataFrame:
    """Rows of all committed batches (``< before`` or ``<= upto``), with a
    ``batch`` column; an empty frame of ``schema`` when there are none."""
    ids = batch_ids(spark, table)
    if before is not None:
        ids = [i for i in ids if i < before]
    if upto is not None:
        ids = [i for i in ids if i <= upto]
    if not ids:
        return spark.createDataFrame([], schema).withColumn("batch", F.lit(None).cast("long"))
    paths = [committed_path(spark, table, i) for i in ids]
    return (spark.read.schema(schema).parquet(*paths)
            .withColumn("batch", F.regexp_extract(F.col("_metadata.file_path"),
                                                  r"batch=(-?[0-9]+)", 1).cast("long")))


def latest_batch(spark: SparkSession, table: str, before: int | None = None) -> int | None:
    ids = batch_ids(spark, table)
    if before is not None:
        ids = [i for i in ids if i < before]
    return ids[-1] if ids else None
