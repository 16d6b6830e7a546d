"""A state extract that can stop and resume without losing or repeating lines.

Archives are the unit of progress. A run writes the lines of the archives it
handles into its own run folder, and only after that write has succeeded it
publishes each archive by writing a small completion marker that names the
run folder. A restart reads the markers, skips published archives and redoes
the rest in a new run folder. Output of an interrupted run is never
published, so readers see every kept line exactly once; nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.markers import list_names, read_marker, write_marker
from ..sources.parcels import read_parcel_lines
from ..sources.sinks import write_table
from ..session import work_path
from . import parcels as pc

ROWS_SCHEMA = "archive string, line_no long, clip string, line string"
QUARANTINE_SCHEMA = "archive string, line_no long, reason string, line_text string"


class RestartableExtract:
    def __init__(self, spark: SparkSession, out: str, state: str = pc.DEFAULT_STATE):
        self.spark, self.out, self.state = spark, out.rstrip("/"), state
        self.markers = f"{self.out}/_published"

    # -- markers -----------------------------------------------------------
    def published(self) -> dict[str, str]:
        """archive -> run folder holding its published lines."""
        out = {}
        for name in list_names(self.spark, self.markers):
            if name.endswith(".json"):
                m = read_marker(self.spark, f"{self.markers}/{name}")
                out[m["archive"]] = m["run"]
        return out

    def _publish(self, archive: str, run: str) -> None:
        name = uuid.uuid5(uuid.NAMESPACE_URL, archive).hex + ".json"
        write_marker(self.spark, f"{self.markers}/{name}", {"archive": archive, "run": run})

    # -- runs --------------------------------------------------------------
    def run(self, lines: DataFrame, max_archives: int | None = None,
            archives_per_job: int = 16) -> list[str]:
        """Extract unpublished archives; stop after ``max_archives`` of them.

        Archives are handled ``archives_per_job`` at a time: each group is one
        distributed write, then its archives are published. Returns the
        archives published by this run.
        """
        done = self.published()
        names = [r.archive for r in lines.select("archive").distinct().collect()]
        todo = sorted(a for a in names if a not in done)
        if max_archives is not None:
            todo = todo[:max_archives]
        run = f"{self.out}/runs/{uuid.uuid4().hex}"
        finished = []
        for i in range(0, len(todo), archives_per_job):
            group = todo[i:i + archives_per_job]
            part = f"{run}/part={i // archives_per_job}"
            classified = pc.classify_lines(lines.where(F.col("archive").isin(group)), self.state)
            write_table(pc.extract_rows(classified), f"{part}/rows")
            write_table(pc.extract_quarantine(classified), f"{part}/quarantine")
            for a in group:
                self._publish(a, part)
            finished += group
        return finished

    def _read(self, kind: str, schema: str) -> DataFrame:
        by_run: dict[str, list[str]] = {}
        for archive, run in self.published().items():
            by_run.setdefault(run, []).append(archive)
        frames = [self.spark.read.schema(schema).parquet(f"{run}/{kind}")
                  .where(F.col("archive").isin(archives)) for run, archives in by_run.items()]
        if not frames:
            return self.spark.createDataFrame([], schema)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def result(self) -> DataFrame:
        return self._read("rows", ROWS_SCHEMA)

    def quarantine(self) -> DataFrame:
        return self._read("quarantine", QUARANTINE_SCHEMA)


def parcel_extract_restart(spark: SparkSession, root: str, out: str | None = None,
                           max_archives: int | None = None) -> DataFrame:
    """Run (or resume) the restartable extract into ``out`` and return the
    published lines. With ``max_archives`` the run stops after that many."""
    job = RestartableExtract(spark, out or work_path(spark, "extract_restart"))
    job.run(read_parcel_lines(spark, root), max_archives=max_archives)
    return job.result()
