"""Lines of members of ZIP archives, read in place on the executors.

``spark.read.format("zip_lines")`` yields one row per line: ``archive`` (file
name), ``member``, ``line_no`` (1-based), ``extracted_at`` (the member's
timestamp in the archive, taken as UTC) and ``line`` (raw bytes without the
line break). Each (archive, member) is one input partition, streamed in
bounded Arrow batches, so memory stays flat for any member size. A deflated
member cannot be split, so a huge member is one task: land the scan once as
Parquet (:func:`land_archives`) and let later jobs read that in parallel.

Archive paths must be readable by the executors' Python workers (a local or
shared mounted file system).
"""

from __future__ import annotations

import datetime as dt
import json
import os
import zipfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = "archive string, member string, line_no long, extracted_at timestamp, line binary"


class _Member(InputPartition):
    def __init__(self, path: str, member: str):
        super().__init__((path, member))
        self.path, self.member = path, member


class ZipLinesReader(DataSourceReader):
    def __init__(self, options: dict, batch_rows: int):
        self.paths = json.loads(options["paths"])
        self.member = options.get("member")
        self.batch_rows = batch_rows

    def partitions(self):
        parts = []
        for path in self.paths:
            with zipfile.ZipFile(path) as z:
                names = [i.filename for i in z.infolist() if not i.is_dir()]
            if self.member is not None:
                if self.member not in names:
                    raise FileNotFoundError(f"{path} has no member {self.member!r}")
                names = [self.member]
            parts += [_Member(path, n) for n in names]
        return parts

    def read(self, partition: _Member):
        import pyarrow as pa

        archive = os.path.basename(partition.path)
        with zipfile.ZipFile(partition.path) as z:
            info = z.getinfo(partition.member)
            stamp = dt.datetime(*info.date_time, tzinfo=dt.timezone.utc)
            with z.open(partition.member) as f:
                lines, start, n = [], 1, 0
                for raw in f:
                    n += 1
                    lines.append(raw[:-1] if raw.endswith(b"\n") else raw)
                    if len(lines) >= self.batch_rows:
                        yield self._batch(pa, archive, partition.member, start, stamp, lines)
                        start, lines = n + 1, []
                if lines:
                    yield self._batch(pa, archive, partition.member, start, stamp, lines)

    @staticmethod
    def _batch(pa, archive, member, start, stamp, lines):
        k = len(lines)
        return pa.RecordBatch.from_arrays(
            [pa.array([archive] * k, pa.string()), pa.array([member] * k, pa.string()),
             pa.array(range(start, start + k), pa.int64()),
             pa.array([stamp] * k, pa.timestamp("us", tz="UTC")),
             pa.array(lines, pa.binary())],
            names=["archive", "member", "line_no", "extracted_at", "line"])


class ZipLinesDataSource(DataSource):
    """``spark.read.format("zip_lines").option("paths", json_list)``;
    options: ``member`` (one member name, default all), ``batch_rows``."""

    @classmethod
    def name(cls):
        return "zip_lines"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return ZipLinesReader(self.options, int(self.options.get("batch_rows", 10000)))


def read_zip_lines(spark: SparkSession, paths: list[str], member: str | None = None,
                   batch_rows: int = 10000) -> DataFrame:
    """Lines of the given archives (all members, or only ``member``)."""
    spark.dataSource.register(ZipLinesDataSource)
    reader = spark.read.format("zip_lines").option("paths", json.dumps(list(paths))) \
        .option("batch_rows", str(batch_rows))
    if member is not None:
        reader = reader.option("member", member)
    return reader.load()


def land_archives(spark: SparkSession, paths: list[str], out: str,
                  member: str | None = None) -> DataFrame:
    """Scan archives once into a Parquet lines table and return it.

    The scan is rebalanced before writing so one large member does not
    become one large file.
    """
    lines = read_zip_lines(spark, paths, member)
    lines.repartition(max(1, spark.sparkContext.defaultParallelism)).write \
        .mode("errorifexists").parquet(out)
    return spark.read.parquet(out)
