"""Writers for job outputs.

Writers write from the executors (no rows pass through the Spark driver) and
never replace existing data: the target must not exist yet, so a job writes
each output into a new folder. Replacing a dataset is done by writing a new
version next to the old one (see :mod:`landscore.sources.markers`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Save a typed table as Parquet into a new folder."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """UTF-8 CSV part files, each with a header row, in a new folder."""
    (df.write.mode("errorifexists").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("encoding", "UTF-8").csv(path))


def write_text_files(df: DataFrame, line: str, folders: list[str], order: list[str],
                     path: str) -> None:
    """Write the text column ``line`` exactly as it is, one file for each
    combination of the ``folders`` columns, its lines in ``order``.

    A missing folder value counts as empty. All lines of a file pass through one
    task, so the ``folders`` must keep files to a size that a task can sort.
    """
    # Columns that cannot be NULL let the writer keep the order given here.
    named = df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in folders], *order, line)
    (named.repartition(*folders).sortWithinPartitions(*folders, *order).select(*folders, line)
     .write.mode("errorifexists").partitionBy(*folders).text(path))
