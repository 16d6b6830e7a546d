"""Measures of single documents, added to their rows without moving them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def measured(docs: DataFrame, text_col: str, measure: Callable[[pa.Array], dict[str, pa.Array]],
             result: str, keep: list[str] | None = None) -> DataFrame:
    """``document``, a struct of the columns ``keep`` (all by default), and the results of ``measure``.

    ``measure`` gets the texts of a batch, NULL as empty, and returns a column
    for each name in ``result``. As the input's columns stay inside
    ``document``, their names cannot clash with those of the results.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")
    rows = docs.select(F.struct(*(keep or ["*"])).alias("document"), text)
    schema = StructType([StructField("document", rows.schema["document"].dataType), *StructType.fromDDL(result)])
    names = schema.names[1:]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                got = measure(batch["text"])
                yield pa.record_batch([batch["document"], *[got[n] for n in names]], names=["document", *names])

    return rows.mapInArrow(run, schema)
