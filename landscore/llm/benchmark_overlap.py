"""Finds passages of evaluation benchmarks in training documents.

The benchmark's word windows form a hash set that every task holds. Tasks
slide over the windows of their documents; a hash that is in the set counts
only if the words themselves are the same.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landscore.llm.rowwise import measured
from landscore.llm.words import ALNUM, Texts, Words, hash_words, slices, split_words, window_hashes

#: Benchmark text held by the tasks at a time; a larger benchmark is taken in several passes.
BLOCK_BYTES = 32 << 20
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class BenchmarkWindows:
    """The word windows of benchmark items, by their number of words."""

    def __init__(self, ids: list[str], texts: pa.Array, size: int) -> None:
        self.items: dict[bytes, list[str]] = {}
        found: dict[int, list[np.ndarray]] = {}
        for part in slices(texts):
            words = split_words(part, ALNUM)
            hashes = hash_words(part, words, lower=True)
            counts = np.diff(words.first)
            for n in np.unique(np.minimum(counts[counts > 0], size)).tolist():
                at = words.windows(n)
                rows = words.rows()[at]
                fits = (counts[rows] == n) | (n == size)
                at, rows = at[fits], rows[fits]
                found.setdefault(n, []).append(window_hashes(hashes, n)[at])
                for a, row in zip(at.tolist(), rows.tolist()):
                    owners = self.items.setdefault(_spelled(part, words, a, n), [])
                    if ids[part.first + row] not in owners:
                        owners.append(ids[part.first + row])
        self.hashes = {n: np.unique(np.concatenate(h)) for n, h in found.items()}
        self.maybe = {n: np.bincount((h & np.uint64(0xFFFF)).astype(int), minlength=1 << 16) > 0
                      for n, h in self.hashes.items()}

    def hits(self, texts: Texts) -> tuple[Words, np.ndarray, dict[int, set[str]]]:
        """The texts' words, which of them lie in benchmark windows, and the items by row."""
        words = split_words(texts, ALNUM)
        hashes, rows = hash_words(texts, words, lower=True), words.rows()
        edges, items = np.zeros(len(hashes) + 1, np.int32), {}
        for n, wanted in self.hashes.items():
            at = words.windows(n)
            got = window_hashes(hashes, n)[at]
            maybe = self.maybe[n][(got & np.uint64(0xFFFF)).astype(np.int64)]
            at, got = at[maybe], got[maybe]
            place = np.minimum(np.searchsorted(wanted, got), len(wanted) - 1)
            for a in at[wanted[place] == got].tolist():
                owners = self.items.get(_spelled(texts, words, a, n))
                if owners:
                    edges[a] += 1
                    edges[a + n] -= 1
                    items.setdefault(int(rows[a]), set()).update(owners)
        return words, np.cumsum(edges[:-1]) > 0, items


def _spelled(texts: Texts, words: Words, at: int, size: int) -> bytes:
    spans = zip(words.start[at: at + size].tolist(), words.end[at: at + size].tolist())
    return b" ".join(_LOWER[texts.data[a:b]].tobytes() for a, b in spans)


def _scan(docs: DataFrame, windows: BenchmarkWindows, text_col: str, keep: list[str] | None) -> DataFrame:
    held = docs.sparkSession.sparkContext.broadcast(windows)

    def measure(column: pa.Array) -> dict[str, pa.Array]:
        counts, places, items = [], [], []
        for texts in slices(column):
            words, hit, found = held.value.hits(texts)
            counts.extend(np.diff(words.first).tolist())
            for row in range(len(texts)):
                items.append(sorted(found.get(row, ())))
                places.append(np.flatnonzero(hit[words.first[row]: words.first[row + 1]]).tolist()
                              if row in found else [])
        return {"n_words": pa.array(counts, pa.int64()), "hit_words": pa.array(places, pa.list_(pa.int32())),
                "items": pa.array(items, pa.list_(pa.string()))}

    return measured(docs, text_col, measure, "n_words long, hit_words array<int>, items array<string>", keep)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, size: int = 13, keep: list[str] | None = None,
                            text_col: str = "text", item_col: str = "item_id",
                            item_text_col: str = "text") -> DataFrame:
    """The words of each document that lie in a window of a benchmark item.

    Words are runs of letters, digits and non-ASCII characters, compared
    without regard to the case of A-Z. A window is ``size`` consecutive words
    of an item; an item of fewer words is one window.

    Returns ``document`` (a struct of the columns ``keep``, all by default),
    ``n_words``, ``hit_words`` (places from 0, ascending) and ``items`` (ids as
    text, sorted). A NULL text has no words, and neither has a NULL item; an
    item without an id counts as one with an empty id. Equal rows each get
    the same result. The benchmark is a query set: it is held by the tasks,
    at most ``BLOCK_BYTES`` of text at a time.
    """
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"),
                             F.coalesce(F.col(item_text_col), F.lit("")).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    if blocks > 1:
        # The passes are joined by document, and rows alike in what is kept may differ in their texts.
        text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
        docs = docs.select(F.struct(*(keep or ["*"])).alias("document"), F.sha2(text.cast("binary"), 256).alias("digest"),
                           text.alias("text"))
        keep, text_col = ["document", "digest"], "text"
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        windows = BenchmarkWindows(rows["item"].to_pylist(), rows["text"], size)
        found.append(_scan(docs, windows, text_col, keep))
    if blocks == 1:
        return found[0]
    return (reduce(DataFrame.unionAll, found).groupBy("document", "n_words")
            .agg(F.count("*").alias("copies"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("hit_words")))).alias("hit_words"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
            .withColumn("copies", F.explode(F.sequence(F.lit(1), (F.col("copies") / blocks).cast("int"))))
            .withColumn("document", F.col("document.document")).drop("copies"))


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least a twentieth of the words come from a benchmark."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
