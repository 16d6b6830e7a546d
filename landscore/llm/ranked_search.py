"""Ranks all documents of a corpus for each of a set of queries.

Only the words of the queries matter for a document's scores, and its length
only through one small number. Documents that agree in both are one class and
have the same score for every query. So texts are reduced to bags of query
words, equal bags are joined, each class is scored once, and its members take
their places in the order of their ids.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landscore.llm.keys import NO_ID, original_id, stored
from landscore.llm.words import ALNUM, U64, column_bytes, hash_words, slices, split_words

#: Query text whose words the tasks hold at a time; more is taken in several passes.
BLOCK_BYTES = 32 << 20
#: Classes that are scored together.
_TOGETHER = 256
#: Numbers that one step of scoring holds.
_CELLS = 1 << 21


def _entries(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, term (its place in ``vocabulary``) and number of places of the texts' known words; and all words by row."""
    parts, total = [], []
    for part in slices(texts):
        words = split_words(part, ALNUM)
        hashes = hash_words(part, words, lower=True)
        term = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        known = vocabulary[term] == hashes
        key, count = np.unique(words.rows()[known] * len(vocabulary) + term[known], return_counts=True)
        parts.append((key // len(vocabulary) + part.first, key % len(vocabulary), count))
        total.append(np.diff(words.first))
    return *(np.concatenate(p) for p in zip(*parts)), np.concatenate(total)


def _bags(docs: DataFrame, vocabulary: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """``key_id``, ``n`` (words) and ``bag`` (known terms and their counts, ascending) of each document."""
    held = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def reduced(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            row, term, count, total = _entries(batch["text"], held.value)
            data = np.stack([term, count], 1).astype("<u4").tobytes()
            cuts = np.searchsorted(row, np.arange(batch.num_rows + 1)) * 8
            bags = pa.Array.from_buffers(pa.binary(), batch.num_rows,
                                         [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data)])
            yield pa.record_batch({"key_id": batch["key_id"], "n": pa.array(total, pa.int64()), "bag": bags})

    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("key_id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return stored(rows.mapInArrow(reduced, "key_id long, n long, bag binary"), "bags")


def _holders(bags: DataFrame, terms: int) -> np.ndarray:
    """The number of documents that hold each term."""
    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(terms, np.int64)
        for batch in batches:
            data, _ = column_bytes(batch["bag"])
            sums += np.bincount(data.view("<u4")[::2], minlength=terms)
        at = np.flatnonzero(sums)
        yield pa.record_batch({"term": at, "n": sums[at]})

    rows = bags.select("bag").mapInArrow(counted, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    holders = np.zeros(terms, np.int64)
    holders[rows["term"].to_numpy()] = rows["n"].to_numpy()
    return holders


class _Best:
    """The best classes of each query so far: scores, first members, and all members."""

    def __init__(self, queries: int, k: int) -> None:
        self.k, self.least = k, np.ones(queries, np.int64)
        self.query = self.score = self.first = np.zeros(0, np.int64)
        self.members: list[list[int]] = []

    def add(self, query: np.ndarray, score: np.ndarray, which: np.ndarray, members: list[list[int]]) -> None:
        self.query, self.score = np.append(self.query, query), np.append(self.score, score)
        first = np.array([m[0] for m in members], np.int64)
        self.first = np.append(self.first, first[which])
        self.members += [members[i] for i in which.tolist()]
        if len(self.query) > 4 * self.k * len(self.least):
            self.prune()

    def prune(self) -> None:
        order = np.lexsort((self.first, -self.score, self.query))
        query = self.query[order]
        place = np.arange(len(order)) - np.searchsorted(query, query)
        self.least[query[place == self.k - 1]] = self.score[order[place == self.k - 1]]
        order = order[place < self.k]
        self.query, self.score, self.first = self.query[order], self.score[order], self.first[order]
        self.members = [self.members[i] for i in order.tolist()]


def _scores(term: np.ndarray, which: np.ndarray, worth: np.ndarray, classes: int, query_of: np.ndarray,
            words: np.ndarray, queries: int) -> Iterator[tuple[int, np.ndarray]]:
    """Scores of some queries after the other: the first one's number, and a row of all classes for each.

    ``query_of`` and ``words`` list the words of the queries in order, repeats included.
    """
    here, at = np.unique(term, return_inverse=True)
    table = np.zeros((len(here), classes), np.int64)
    table[at, which] = worth
    place = np.minimum(np.searchsorted(here, words), len(here) - 1)
    met = here[place] == words
    place, query_of = place[met], query_of[met]
    bounds = np.searchsorted(query_of, np.arange(queries + 1))
    low = 0
    while low < queries:
        high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + _CELLS // classes, "right")) - 1)
        sums = np.zeros((high - low, classes), np.int64)
        filled = np.flatnonzero(np.diff(bounds[low: high + 1]))
        if len(filled):
            chosen = place[bounds[low]: bounds[high]]
            sums[filled] = np.add.reduceat(table[chosen], bounds[low + filled] - bounds[low], axis=0)
        yield low, sums
        low = high


def _rank_block(docs: DataFrame, queries: pa.Table, k: int, id_col: str, text_col: str) -> DataFrame:
    """``query`` (a row number of ``queries``), ``key_id``, ``score`` and ``rank`` of the best documents."""
    hashes = [hash_words(t, split_words(t, ALNUM), lower=True) for t in slices(queries["text"])]
    vocabulary = np.unique(np.concatenate([*hashes, np.zeros(1, U64)]))
    query_of, words, count, _ = _entries(queries["text"], vocabulary)
    query_of, words = np.repeat(query_of, count), np.repeat(words, count)
    bags = _bags(docs, vocabulary, id_col, text_col)
    n_docs, n_words = bags.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * _holders(bags, len(vocabulary)) + 1))).astype(np.int64)

    damp = F.expr(f"25 + (75 * n * {n_docs}L) div {max(1, n_words)}L")
    alike = Window.partitionBy("damp", "bag")
    # Of a class only the first k members can be among the best k; Spark sorts the others out before the exchange.
    classes = (bags.where(F.octet_length("bag") > 0).select("key_id", "bag", damp.alias("damp"))
               .withColumn("place", F.row_number().over(alike.orderBy("key_id"))).where(F.col("place") <= k)
               .groupBy("damp", "bag").agg(F.sort_array(F.collect_list("key_id")).alias("members")))
    held = docs.sparkSession.sparkContext.broadcast((weights, query_of, words))
    size = queries.num_rows

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, query_of, words = held.value
        best = _Best(size, k)
        for whole in batches:
            for at in range(0, whole.num_rows, _TOGETHER):
                batch = whole.slice(at, _TOGETHER)
                data, bounds = column_bytes(batch["bag"])
                term, count = data[bounds[0]: bounds[-1]].view("<u4").reshape(-1, 2).T.astype(np.int64)
                which = np.repeat(np.arange(batch.num_rows), np.diff(bounds) // 8)
                worth = weights[term] * (10**9 * count // (1000 * count + 8 * batch["damp"].to_numpy()[which]))
                members = batch["members"].to_pylist()
                for low, sums in _scores(term, which, worth, batch.num_rows, query_of, words, size):
                    query, some = np.nonzero(sums >= best.least[low: low + len(sums), None])
                    best.add(query + low, sums[query, some], some, members)
        best.prune()
        sizes = [len(m) for m in best.members]
        yield pa.record_batch({"query": np.repeat(best.query, sizes), "score": np.repeat(best.score, sizes),
                               "key_id": np.array([i for m in best.members for i in m], np.int64)})

    best = Window.partitionBy("query").orderBy(F.desc("score"), "key_id")
    return (classes.mapInArrow(scored, "query long, score long, key_id long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   query_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``k`` best documents for each query, by the words they share.

    Words are runs of letters, digits and non-ASCII characters; A-Z count as
    lower case. A word weighs more the fewer documents hold it; more places in
    a document add ever less, and long documents need more of them. Scores are
    whole numbers, so they do not depend on the order of additions.

    Returns ``query_col``, ``rank`` (from 1), ``id_col`` and ``score``. Equal
    scores are ranked by id, NULL first; documents that share no word with a
    query are left out. A NULL text has no words. Each row of either table counts
    for itself, also if others are equal to it. Empty tables give no rows. The
    queries are held by the tasks, at most ``BLOCK_BYTES`` of text at a time.
    """
    spark = docs.sparkSession
    items = queries.select(F.col(query_col).alias("id"), F.coalesce(F.col(query_text_col).cast("string"), F.lit("")).alias("text"))
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        if not rows.num_rows:
            continue
        names = spark.createDataFrame(rows.select(["id"]).append_column("query", pa.array(range(rows.num_rows), pa.int64())))
        best = _rank_block(docs, rows, k, id_col, text_col).join(names, "query").select(
            F.col("id").alias(query_col), F.col("rank").cast("int").alias("rank"), original_id().alias(id_col), "score")
        found = best if found is None else found.unionAll(best)
    return found if found is not None else spark.createDataFrame(
        [], f"{query_col} {queries.schema[query_col].dataType.simpleString()}, rank int, {id_col} long, score long")
