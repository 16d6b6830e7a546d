"""Streaming parcel jobs: state extract, current-parcel upsert and county
counts over archive lines that arrive in any order.

A data line can arrive before its archive's header. Each micro-batch stores
the headers it sees, parses the lines whose header is known and parks the
others in a pending table; parked lines are released in the batch where
their header first arrives. Undecodable lines need no header and are
quarantined as they arrive. All tables are batch-keyed (see
:mod:`landscore.streaming.batches`), so a replayed batch replaces its own
output and every line is delivered once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.text import is_valid_utf8
from ..operators.tables import first_by_order, null_safe_join
from ..plans import parcels as pc
from ..sources.parcels import PARCEL_LINES_SCHEMA
from .batches import batch_ids, committed_path, read_batches, write_batch


def _headers_schema(spark: SparkSession):
    empty = spark.createDataFrame([], PARCEL_LINES_SCHEMA)
    return pc.bind_headers(empty).schema


class HeaderHold:
    """Binds streamed lines to their archive's header, parking early lines."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.headers = f"{root}/headers"
        self.pending = f"{root}/pending"
        self.header_schema = _headers_schema(spark)

    def resolve(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Parsed data lines of this batch that can be read now (see
        :func:`landscore.plans.parcels.parse_lines`)."""
        spark, key = self.spark, pc.FILE_KEY
        lines = pc.with_file_key(lines)
        write_batch(pc.bind_headers(lines), self.headers, batch_id)
        known = read_batches(spark, self.headers, self.header_schema, upto=batch_id)
        first = first_by_order(known, key, ["batch"])
        earlier = read_batches(spark, self.headers, self.header_schema, before=batch_id) \
            .select(*key).distinct()
        fresh = first.where(F.col("batch") == batch_id).select(*key) \
            .join(earlier, key, "left_anti")
        data = lines.where(F.col("line_no") > 1)
        decodable = is_valid_utf8(F.col("line"))
        waiting = data.where(decodable).join(first.select(*key), key, "left_anti")
        write_batch(waiting, self.pending, batch_id)
        ready = data.join(first.select(*key), key, "left_semi") \
            .unionByName(data.where(~decodable).join(first.select(*key), key, "left_anti"))
        released = read_batches(spark, self.pending, PARCEL_LINES_SCHEMA, before=batch_id) \
            .drop("batch").join(fresh, key, "left_semi")
        headers = first.drop("batch")
        # parse_lines also filters line_no > 1; header rows are not in these frames.
        return pc.parse_lines(ready.unionByName(released), headers)


def _run(source: DataFrame, process, checkpoint: str) -> StreamingQuery:
    q = (source.writeStream.foreachBatch(process)
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return q


class StateExtractStream:
    """Continuously extract one state's lines; ``rows`` holds every kept line
    once and ``quarantine`` the unreadable ones."""

    def __init__(self, spark: SparkSession, root: str, state: str = pc.DEFAULT_STATE):
        self.spark, self.root, self.state = spark, root, state
        self.hold = HeaderHold(spark, root)
        self.rows = f"{root}/rows"
        self.quarantine = f"{root}/quarantine"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        classified = self.hold.resolve(batch, batch_id).withColumn(
            "status", pc.line_status(self.state)).persist()
        write_batch(pc.extract_rows(classified), self.rows, batch_id)
        write_batch(pc.extract_quarantine(classified), self.quarantine, batch_id)
        classified.unpersist()
        batch.unpersist()

    def run(self, source: DataFrame) -> StreamingQuery:
        return _run(source, self.process, f"{self.root}/_checkpoint")

    def result(self) -> DataFrame:
        schema = "archive string, line_no long, clip string, line string"
        return read_batches(self.spark, self.rows, schema).drop("batch")


#: Runs of one size that are merged into the next larger one.
RUNS_MERGED = 8


def live_runs(batches: list[int]) -> list[int]:
    """The batches whose runs together hold the table after all of ``batches`` (ascending).

    Every ``RUNS_MERGED``-th run also takes in the ones of its size before it, so a
    run holds a power of ``RUNS_MERGED`` batches, larger ones first.
    """
    size = 1
    while size * RUNS_MERGED <= len(batches):
        size *= RUNS_MERGED
    end, runs = 0, []
    while size:
        while end + size <= len(batches):
            end += size
            runs.append(batches[end - 1])
        size //= RUNS_MERGED
    return runs


class ParcelUpsertStream:
    """Keep the current one-row-per-CLIP table up to date; an older listing
    never replaces a newer one, whatever the arrival order.

    The table is stored as a few runs, each with one row per CLIP. A batch merges
    its listings by CLIP into a new run, together with the earlier runs that this
    one replaces (see :func:`live_runs`), and readers merge what is left. So a
    row is written again a few times, not in every later batch.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.hold = HeaderHold(spark, root)
        self.table = f"{root}/current"

    def _schema(self):
        empty = self.spark.createDataFrame([], PARCEL_LINES_SCHEMA)
        return pc.listings(pc.parse_lines(empty)).schema

    def _read(self, runs: list[int]) -> DataFrame:
        return self.spark.read.schema(self._schema()).parquet(
            *[committed_path(self.spark, self.table, b) for b in runs])

    def current(self, before: int | None = None) -> DataFrame | None:
        runs = live_runs([b for b in batch_ids(self.spark, self.table) if before is None or b < before])
        if not runs:
            return None
        rows = self._read(runs)
        return rows if len(runs) == 1 else pc.upsert_parcels(None, rows)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        incoming = pc.listings(self.hold.resolve(batch, batch_id))
        earlier = [b for b in batch_ids(self.spark, self.table) if b < batch_id]
        kept = live_runs([*earlier, batch_id])
        replaced = [b for b in live_runs(earlier) if b not in kept]
        merged = pc.upsert_parcels(self._read(replaced) if replaced else None, incoming)
        write_batch(merged, self.table, batch_id)
        batch.unpersist()

    def run(self, source: DataFrame) -> StreamingQuery:
        return _run(source, self.process, f"{self.root}/_checkpoint")

    def result(self) -> DataFrame:
        cur = self.current()
        if cur is None:
            return self.spark.createDataFrame([], self._schema())
        return cur


class CountyCountsStream:
    """Running line and distinct-parcel counts per county code.

    Each batch stores its per-county line counts and the (county, CLIP)
    pairs not seen in earlier batches, so the running result is a sum and a
    count over compact tables, exact at every batch.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.hold = HeaderHold(spark, root)
        self.counts = f"{root}/counts"
        self.seen = f"{root}/seen"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        parsed = self.hold.resolve(batch, batch_id)
        counted = parsed.where(F.col("valid") & (F.col("n_fields") >= F.col("field_count"))) \
            .select(pc.field("FIPS CODE").alias("fips_code"), pc.field(pc.CLIP_FIELD).alias("clip")) \
            .persist()
        write_batch(counted.groupBy("fips_code").agg(F.count(F.lit(1)).alias("lines")),
                    self.counts, batch_id)
        pairs = counted.where(F.col("clip").isNotNull()).distinct()
        old = read_batches(self.spark, self.seen, "fips_code string, clip string",
                           before=batch_id).drop("batch")
        new = pairs.join(old, pairs.fips_code.eqNullSafe(old.fips_code)
                         & (pairs.clip == old.clip), "left_anti")
        write_batch(new, self.seen, batch_id)
        counted.unpersist()
        batch.unpersist()

    def run(self, source: DataFrame) -> StreamingQuery:
        return _run(source, self.process, f"{self.root}/_checkpoint")

    def result(self) -> DataFrame:
        counts = read_batches(self.spark, self.counts, "fips_code string, lines long") \
            .groupBy("fips_code").agg(F.sum("lines").alias("lines"))
        seen = read_batches(self.spark, self.seen, "fips_code string, clip string") \
            .groupBy("fips_code").agg(F.count(F.lit(1)).alias("parcels"))
        j = null_safe_join(counts, seen, ["fips_code"], "left")
        total = counts.agg(F.sum("lines")).scalar()
        return j.select("fips_code", F.col("lines").cast("bigint").alias("lines"),
                        F.coalesce("parcels", F.lit(0)).cast("bigint").alias("parcels"),
                        (F.col("lines") / total).alias("share"))


def parcel_line_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Archive lines arriving as Parquet files in ``path``."""
    return (spark.readStream.schema(PARCEL_LINES_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch).parquet(path))
