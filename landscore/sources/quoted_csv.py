"""CSV files read in parallel although quoted cells can hold line breaks.

Whether a line break ends a record depends on the number of quotes before it, all the way
from the start of the file. So every part of a file counts its quotes, and the
records that it would begin if it started outside or inside a quoted cell.
Added up over the parts, which are few, the counts tell which case holds.
Only records of several lines are moved to be put together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import stored_side

_LINES = "path string, part long, line long, before int, outside long, inside long, quotes int, blank boolean, value string"


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds what came before each line in its part of the file; lines arrive in order."""
    here, line, odd, begun = None, 0, 0, [0, 0]
    for batch in batches:
        if not batch.num_rows:
            continue
        path, part = batch["path"].dictionary_encode(), batch["part"].to_numpy()
        codes = path.indices.to_numpy()
        cuts = np.flatnonzero((np.diff(codes) != 0) | (np.diff(part) != 0)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            place = path.dictionary[codes[a]].as_py(), int(part[a])
            if place != here:
                here, line, odd, begun = place, 0, 0, [0, 0]
            rows = batch.slice(a, b - a)
            quotes = rows["quotes"].to_numpy()
            total = odd + np.cumsum(quotes)
            before = (total - quotes) % 2
            full = ~rows["blank"].to_numpy(zero_copy_only=False)
            starts = [begun[state] + np.cumsum((before == state) & full) for state in (0, 1)]
            yield pa.record_batch({
                "path": rows["path"], "part": rows["part"], "line": line + np.arange(b - a), "before": before.astype(np.int32),
                "outside": starts[0], "inside": starts[1], "quotes": rows["quotes"], "blank": rows["blank"], "value": rows["value"]})
            line, odd, begun = line + b - a, int(total[-1]) % 2, [int(s[-1]) for s in starts]


def csv_records(spark: SparkSession, paths) -> DataFrame:
    """``path``, ``record_no`` (from 1) and ``record``, the text of each record of the CSV files below ``paths``.

    Cells that hold quotes or line breaks are quoted, and quotes in them doubled. Blank
    lines between records are skipped. A file that ends inside a quoted cell is an error.
    """
    value = F.col("value")
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("part"),
        (F.length(value) - F.length(F.replace(value, F.lit('"'), F.lit("")))).alias("quotes"),
        F.trim(F.regexp_replace(value, "[\r\ufeff]", "")).eqNullSafe("").alias("blank"), value)
    # Stored, so that later steps see the files cut in the same places.
    lines = stored_side(lines.mapInArrow(_counted, _LINES))
    earlier = Window.partitionBy("path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.groupBy("path", "part").agg(F.sum("quotes").alias("quotes"), F.max("outside").alias("outside"),
                                              F.max("inside").alias("inside"))

    def before(count: Column) -> Column:
        return F.coalesce(F.sum(count).over(earlier), F.lit(0))

    parts = parts.withColumn("odd", (before(F.col("quotes")) % 2).cast("int"))
    parts = stored_side(parts.select("path", "part", "odd", (F.col("quotes") % 2).alias("flips"),
                                     before(F.when(F.col("odd") == 0, F.col("outside")).otherwise(F.col("inside"))).alias("records")))
    open_file = parts.groupBy("path").agg((F.sum("flips") % 2).alias("open")).where("open = 1").first()
    if open_file:
        raise ValueError(f"{open_file.path} ends inside a quoted cell")

    within = F.col("before") != F.col("odd")
    placed = lines.join(parts, ["path", "part"]).where(within | ~F.col("blank")).select(
        "path", (F.col("records") + F.when(F.col("odd") == 0, F.col("outside")).otherwise(F.col("inside"))).alias("record_no"),
        (within | (F.col("quotes") % 2 == 1)).alias("several"), "part", "line", "value")
    joined = placed.where("several").groupBy("path", "record_no").agg(
        F.sort_array(F.collect_list(F.struct("part", "line", "value"))).alias("lines"))
    records = placed.where("not several").select("path", "record_no", "value").unionAll(
        joined.select("path", "record_no", F.array_join("lines.value", "\n")))
    return records.select("path", "record_no", F.regexp_replace("value", "\r$", "").alias("record"))


def csv_cells(record: Column, width: int) -> Column:
    """The first ``width`` cells of a record as an array; an empty cell without quotes is NULL."""
    schema = ", ".join(f"c{i} string" for i in range(width))
    row = F.from_csv(record, schema, {"escape": '"', "emptyValue": "", "multiLine": "true", "maxColumns": str(width + 20480)})
    return F.array(*[row[f"c{i}"] for i in range(width)])
