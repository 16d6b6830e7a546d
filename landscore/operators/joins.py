"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import work_path
from ..sources.sinks import write_table


def stored_side(df: DataFrame) -> DataFrame:
    """``df`` written to the session's shared work folder and read back.

    A table derived from a large scan looks as large as that scan to the
    optimizer. Once it is stored, Spark knows its size in bytes, and sends it
    to every task or shuffles both sides by its own broadcast threshold.
    """
    path = work_path(df.sparkSession, "join-side")
    write_table(df, path)
    return df.sparkSession.read.parquet(path)
