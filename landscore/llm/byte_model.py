"""Prediction by partial matching over bytes, as a language model for whole corpora.

The model knows byte contexts of up to four bytes. In a context, a byte
seen there gets its share of the counts; the rest of the probability escapes
to the context one byte shorter, from which the bytes already seen are
excluded. Counts cover every training text, and every context counts. Those
that occur most often are nodes of a trie of limited size, which all tasks
hold; what bytes are worth in the others is a table (``gram_chances``).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landscore.llm.keys import stored
from landscore.llm.words import Texts, slices

ORDER = 4
#: Never occurs in UTF-8; stands before a text, and once behind it.
EDGE = 255
#: Contexts in the trie. A node takes 1.5 KB in each task.
NODES = 32768
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


def _symbols(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts with edges between them, the places of predicted bytes, and where each text's begin."""
    n = np.diff(texts.bounds)
    starts = texts.bounds[:-1] + (ORDER + 1) * np.arange(len(n)) + ORDER
    places = np.arange(len(texts.data)) + np.repeat((ORDER + 1) * np.arange(len(n)) + ORDER, n)
    data = np.full(len(texts.data) + (ORDER + 1) * len(n), EDGE, np.uint8)
    data[places] = _FOLD[texts.data]
    first = texts.bounds[:-1] + np.arange(len(n))
    return data, np.insert(places, texts.bounds[1:], starts + n), first


def _merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate(p) for p in zip(*parts))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(counts, first)


def _grams(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The four bytes before each place and the one there, as one number."""
    grams = np.zeros(len(places), np.int64)
    for back in range(ORDER, -1, -1):
        grams = grams << 8 | data[places - back]
    return grams


def count_contexts(texts: DataFrame, held_out: Column | None = None) -> DataFrame:
    """``gram`` (a context of four bytes and the byte after it, as one number) and ``n``, over all texts.

    Texts that are ``held_out`` (never NULL) add their grams, but nothing to ``n``.
    """
    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for weight, some in ((0, batch["held_out"]), (1, pc.invert(batch["held_out"]))):
                for part in slices(batch["text"].filter(some)):
                    data, places, _ = _symbols(part)
                    grams, n = np.unique(_grams(data, places), return_counts=True)
                    parts.append((grams, n * weight))
                    if len(parts) == 16:
                        parts = [_merge(parts)]
        if parts:
            grams, n = _merge(parts)
            for at in range(0, len(grams), 100_000):
                yield pa.record_batch({"gram": grams[at: at + 100_000], "n": n[at: at + 100_000]})

    held_out = F.lit(False) if held_out is None else held_out
    return (texts.select("text", held_out.alias("held_out")).mapInArrow(counted, "gram long, n long")
            .groupBy("gram").agg(F.sum("n").alias("n")))


def gram_chances(grams: DataFrame) -> DataFrame:
    """``gram`` and ``log``, the log10 probability of its last byte after the others, of all counted grams.

    Goes from the shortest contexts to the longest. A context has at most 256
    bytes after it and 256 before it, so no key gathers many rows.
    """
    found = None
    for length in range(ORDER + 1):
        rows = grams.groupBy(F.col("gram").bitwiseAND(F.lit((1 << 8 * (length + 1)) - 1)).alias("gram")).agg(
            F.sum("n").alias("n"))
        if found is None:
            rows = rows.withColumn("below", F.lit(1 / 256))
        else:
            shorter = F.col("gram").bitwiseAND(F.lit((1 << 8 * length) - 1))
            rows = rows.withColumn("shorter", shorter).join(found, "shorter")
        context = Window.partitionBy(F.shiftright("gram", 8))
        seen = F.col("n") > 0
        rows = rows.withColumns({"total": F.sum("n").over(context), "kinds": F.count_if(seen).over(context),
                                 "taken": F.sum(F.when(seen, F.col("below")).otherwise(0.0)).over(context)})
        # Nothing escapes from a context that all bytes follow.
        kinds = F.when(F.col("kinds") < 256, F.col("kinds")).otherwise(0)
        chance = (F.when(seen, F.col("n") / (F.col("total") + kinds)).when(F.col("total") == 0, F.col("below"))
                  .otherwise(kinds / (F.col("total") + kinds) * F.col("below") / (1 - F.col("taken"))))
        found = rows.select(F.col("gram").alias("shorter"), chance.alias("below"))
    return found.select(F.col("shorter").alias("gram"), F.log10("below").alias("log"))


class ByteModel:
    """The probability of each byte in each context of the trie.

    ``contexts`` lists the nodes as (length, bytes as a number), shorter ones
    first and with all their prefixes and suffixes; ``counts`` has a row of 256
    for each. The trie is ``whole`` if it has every context of the training texts.
    """

    def __init__(self, contexts: list[tuple[int, int]], counts: np.ndarray, whole: bool = True) -> None:
        self.whole = whole
        node = {c: i for i, c in enumerate(contexts)}
        none = len(contexts)
        self.next = np.full((none + 1, 256), none, np.uint16 if none < 1 << 16 else np.int32)
        chances = np.zeros((none, 256))
        for i, (length, number) in enumerate(contexts):
            seen, row = counts[i] > 0, counts[i]
            below = chances[node[length - 1, number & ((1 << 8 * (length - 1)) - 1)]] if length else np.full(256, 1 / 256)
            if length:
                self.next[node[length - 1, number >> 8], number & 255] = i
            total, kinds = row.sum(), seen.sum()
            left = below[~seen].sum()
            escape = kinds / (total + kinds) if left > 0 else 0.0
            chances[i] = np.where(seen, row / total * (1 - escape), below * (escape / left if left > 0 else 0))
        self.log = np.log10(np.maximum(chances, 1e-30)).astype(np.float32)

    def _look_up(self, data: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The node of the longest context before each place, and where a longer one may be missing here."""
        none = len(self.log)
        state = np.zeros(len(data), self.next.dtype)
        best = np.zeros(len(places), self.next.dtype)
        for length in range(1, ORDER + 1):
            # state[j]: the node of the bytes from j on, now one byte longer.
            state = self.next[state[: len(data) - length + 1], data[length - 1:]]
            found = state[places - length]
            best = np.where(found != none, found, best)
        return best, (found == none) & (not self.whole)

    def scores(self, texts: Texts) -> np.ndarray:
        """The log10 probability of each text and its end, without the bytes in ``rest``."""
        if not len(texts):
            return np.zeros(0)
        data, places, first = _symbols(texts)
        best, missing = self._look_up(data, places)
        return np.add.reduceat(np.where(missing, 0, self.log[best, data[places]].astype(np.float64)), first)

    def rest(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The text and the gram of each byte whose context may be missing in the trie; a whole one leaves none."""
        data, places, first = _symbols(texts)
        at = np.flatnonzero(self._look_up(data, places)[1])
        return np.searchsorted(first, at, "right") - 1, _grams(data, places[at])


def frequent_contexts(grams: DataFrame, nodes: int = NODES) -> ByteModel:
    """The model of counted grams with at most ``nodes`` contexts; without any, every byte is as likely."""
    each = grams.where("n > 0").select("n", (F.col("gram").bitwiseAND(F.lit(255))).alias("symbol"), F.explode(F.array(*[
        F.struct(F.lit(k).alias("length"), F.shiftright("gram", 8).bitwiseAND(F.lit((1 << 8 * k) - 1)).alias("context"))
        for k in range(ORDER + 1)])).alias("at")).select("n", "symbol", "at.*")
    often = (each.groupBy("length", "context").agg(F.sum("n").alias("n"))
             .orderBy(F.desc("n"), "length", "context").limit(nodes).select("length", "context"))
    often = stored(often, "trie-nodes")
    # At most 256 rows a node.
    rows = (each.join(F.broadcast(often), ["length", "context"]).groupBy("length", "context", "symbol")
            .agg(F.sum("n").alias("n")).orderBy("length", "context").toArrow())
    if not rows.num_rows:
        return ByteModel([(0, 0)], np.ones((1, 256)))
    length, context, symbol, n = (rows[c].to_numpy() for c in ("length", "context", "symbol", "n"))
    new = (np.diff(length, prepend=-1) != 0) | (np.diff(context, prepend=-1) != 0)
    counts = np.zeros((int(new.sum()), 256))
    counts[np.cumsum(new) - 1, symbol] = n
    return ByteModel(list(zip(length[new].tolist(), context[new].tolist())), counts, whole=len(counts) < nodes)


def train(texts: DataFrame) -> ByteModel:
    """The model of a column ``text`` (never NULL)."""
    return frequent_contexts(stored(count_contexts(texts), "byte-contexts"))
