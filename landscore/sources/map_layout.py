"""Tables of points laid out for maps.

A map shows a small box of a large table. Rows are therefore stored along a
space-filling curve: what is near on the ground is near in the files, so each row group
covers a small area, and Parquet's own statistics let a reader skip the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.neighbours import curve_position

#: Bytes of a row group: small enough to cover a few streets, large enough to read well.
GROUP_BYTES = 8 << 20


def write_for_maps(points: DataFrame, path: str, lat: str, lon: str, group_bytes: int = GROUP_BYTES) -> None:
    """Write ``points`` to the new folder ``path``, neighbours together.

    Rows without a coordinate are kept, and stored together. Many rows at one place may fill several files.
    """
    def position(y: pd.Series, x: pd.Series) -> pd.Series:
        return pd.Series(curve_position(y.fillna(0).to_numpy(), x.fillna(0).to_numpy()))

    y, x = F.col(lat).cast("double"), F.col(lon).cast("double")
    placed = points.select(F.struct("*").alias("row"), F.when(
        y.isNotNull() & x.isNotNull(), F.pandas_udf(position, "long")(y, x)).alias("at"))
    # The hash only cuts places that hold more rows than a file should.
    order = ["at", F.xxhash64("row")]
    (placed.repartitionByRange(*order).sortWithinPartitions("at").select("row.*")
     .write.mode("errorifexists").option("parquet.block.size", group_bytes).parquet(path))


def read_box(spark: SparkSession, path: str, lat: str, lon: str, box: Sequence[float]) -> DataFrame:
    """The rows of a table of points inside ``box`` (south, north, west, east; borders included)."""
    south, north, west, east = map(float, box)
    return spark.read.parquet(path).where(F.col(lat).between(south, north) & F.col(lon).between(west, east))
