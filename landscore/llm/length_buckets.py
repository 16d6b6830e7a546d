"""Packs documents into training batches of similar length.

The lengths of all sequences form one histogram. Dynamic programming over it
chooses the bucket lengths that need the least padding. Batches with a fixed
budget of tokens are then formed inside each bucket.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landscore.llm.keys import stored
from landscore.llm.rowwise import measured
from landscore.llm.tokens import word_tokenizer

#: Full batches that one task forms from the sequences of a bucket.
_BATCHES = 200
#: Bucket lengths that are compared at a time.
_COLUMNS = 256


def best_lengths(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The bucket lengths with the least padding; ``lengths`` ascend, the last one is always chosen."""
    n = len(lengths)
    before = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    cost = np.concatenate([[0.0], np.full(n, np.inf)])
    choices = []
    for _ in range(min(buckets, n)):
        choice, least = [], []
        for at in range(0, n, _COLUMNS):
            # totals[i, j]: the first i lengths as before, those from i to at + j padded to the longest of them.
            padded = lengths[None, at: at + _COLUMNS]
            totals = cost[:-1, None] + padded * (before[None, at + 1: at + 1 + _COLUMNS] - before[:-1, None])
            totals[np.arange(n)[:, None] > np.arange(at, at + padded.shape[1])] = np.inf
            choice.append(totals.argmin(0))
            least.append(totals.min(0))
        choices.append(np.concatenate(choice))
        cost = np.concatenate([[np.inf], *least])
    chosen, j = [], n - 1
    for choice in reversed(choices):
        chosen.append(int(lengths[j]))
        j = int(choice[j]) - 1
        if j < 0:
            break
    return chosen[::-1]


def pack_by_length(docs: DataFrame, vocabulary: str, max_tokens: int = 2048, budget: int = 65536, buckets: int = 12,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The place of every sequence in the training batches.

    A document has its token ids and one end id. It is cut into sequences of
    ``max_tokens``; the last may be shorter. Each sequence is padded to the
    length of its bucket, and a batch takes as many as fit ``budget``.

    Returns a row for each sequence: ``id_col``, ``first_token``, ``n_tokens``,
    ``bucket_length``, ``batch`` and ``slot`` (its place in the batch, from 0).
    A NULL or empty text gives a sequence of the end id alone. Rows alike are
    packed each for itself; an empty table gives no rows.
    """
    def count(column: pa.Array) -> dict[str, pa.Array]:
        tokenizer = word_tokenizer(vocabulary)
        n = [len(ids) // tokenizer.dtype.itemsize + 1 for ids in tokenizer.encode_column(column)]
        return {"tokens": pa.array(n, pa.int64())}

    counted = measured(docs, text_col, count, "tokens long", [id_col])
    starts = F.sequence(F.lit(0).cast("long"), F.col("tokens") - 1, F.lit(max_tokens).cast("long"))
    pieces = counted.select(F.col(f"document.{id_col}").alias(id_col), "tokens", F.explode(starts).alias("first_token"))
    pieces = stored(pieces.select(id_col, "first_token", F.least(F.col("tokens") - F.col("first_token"),
                                                                 F.lit(max_tokens)).alias("n_tokens")), "sequences")
    # At most max_tokens rows.
    histogram = pieces.groupBy("n_tokens").count().orderBy("n_tokens").toPandas()
    if histogram.empty:
        return pieces.select(id_col, "first_token", "n_tokens", F.lit(0).cast("long").alias("bucket_length"),
                             F.lit("").alias("batch"), F.lit(0).alias("slot"))
    lengths, counts = histogram["n_tokens"].to_numpy(), histogram["count"].to_numpy()
    rows, low = [], 0
    for length in best_lengths(lengths, counts, buckets):
        held = int(counts[(lengths > low) & (lengths <= length)].sum())
        fits = max(1, budget // length)
        rows += [(n, length, fits, held // (fits * _BATCHES) + 1) for n in range(low + 1, length + 1)]
        low = length
    table = docs.sparkSession.createDataFrame(rows, "n_tokens long, bucket_length long, fits long, shares long")
    # Each share of a bucket forms its own batches, so no task orders a whole bucket.
    share = F.pmod(F.xxhash64(id_col, "first_token", F.rand(0)), F.col("shares"))
    place = F.row_number().over(Window.partitionBy("bucket_length", "share").orderBy(id_col, "first_token")) - 1
    return (pieces.join(F.broadcast(table), "n_tokens").withColumn("share", share).withColumn("place", place)
            .select(id_col, "first_token", "n_tokens", "bucket_length",
                    F.concat_ws("-", "bucket_length", "share", F.floor(F.col("place") / F.col("fits"))).alias("batch"),
                    (F.col("place") % F.col("fits")).cast("int").alias("slot")))
