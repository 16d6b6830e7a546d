"""Log probabilities of documents under models learned from the corpus.

Two models score each document: single words with additive smoothing, and
the byte model, which also sees spelling and order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landscore.llm.byte_model import count_contexts, frequent_contexts, gram_chances
from landscore.llm.exchange import GROUP_BYTES, PACKED, Entries, bucket_count, hash_bucket, key_bucket, pack
from landscore.llm.keys import KEYS, keyed, original_id, stored
from landscore.llm.words import U64, gathered, hash_words, slices, split_words

#: A word is common if it makes up this share of all tokens or more; there are at most as many as one by it.
COMMON = 1 / 1_000_000
SMOOTHING = 0.1
#: A gram is four bytes of context and one more.
GRAM_BITS = 40
#: Stands for the end of a text among the word hashes.
_END = 0


def _word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (a hash) and ``n`` over all texts, with one end for each."""
    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in gathered(batches, GROUP_BYTES):
            hashes = [hash_words(t, split_words(t), lower=True) for t in slices(table["text"])]
            words, n = np.unique(np.concatenate(hashes), return_counts=True)
            yield pa.record_batch({"word": np.append(words, U64(_END)).view(np.int64), "n": np.append(n, table.num_rows)})

    return docs.select("text").mapInArrow(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _rows_of_words(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    rows, hashes = [], []
    for texts in slices(table["text"]):
        words = split_words(texts)
        rows.append(words.rows() + texts.first)
        hashes.append(hash_words(texts, words, lower=True))
    return np.concatenate(rows), np.concatenate(hashes)


def _is_common(common: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    place = np.minimum(np.searchsorted(common, hashes), max(0, len(common) - 1))
    return place, (common[place] == hashes) if len(common) else np.zeros(len(hashes), bool)


def _sums(buckets: int, e: Entries, logs: np.ndarray, known: np.ndarray, of_bytes: bool) -> pa.Table:
    """For each document of a bucket's entries the sums of ``logs`` and ``known``, packed by bucket of documents."""
    sums = np.bincount(e.doc, e.extra * logs, len(e.key_id))
    known = np.bincount(e.doc, e.extra * known, len(e.key_id)).astype(np.int64)
    return pa.Table.from_batches([pack(buckets, key_bucket(e.key_id, e.key_crc, buckets), e.key_id, e.key_crc,
                                       np.arange(len(sums)), known, sums.view(U64), of_bytes, width=8)])


def _rare_words(docs: DataFrame, held: object, buckets: int) -> DataFrame:
    """Sums of log10 of smoothed counts, and of tokens seen in training, of rare words.

    All places of a rare word meet in one bucket, which counts it there.
    """
    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in gathered(batches, GROUP_BYTES):
            row, hashes = _rows_of_words(table)
            rare = ~_is_common(held.value[0], hashes)[1]
            row, hashes = row[rare], hashes[rare]
            order = np.lexsort((hashes, row))
            row, hashes = row[order], hashes[order]
            first = np.flatnonzero((np.diff(row, prepend=-1) != 0) | np.append(True, hashes[1:] != hashes[:-1])[: len(row)])
            times = np.diff(first, append=len(row))
            row, hashes = row[first], hashes[first]
            keys = table["key_id"].to_numpy(), table["key_crc"].to_numpy().astype(np.uint32)
            held_out = table["held_out"].to_numpy()[row]
            for some, flag in ((~held_out, False), (held_out, True)):
                if some.any():
                    yield pack(buckets, hash_bucket(hashes[some], buckets), *keys, row[some], times[some],
                               hashes[some], flag)

    def scored(table: pa.Table) -> pa.Table:
        e = Entries(table)
        _, word = np.unique(e.hash, return_inverse=True)
        n = np.bincount(word, e.extra * ~e.settled)[word]
        return _sums(buckets, e, np.log10(n + SMOOTHING), n > 0, of_bytes=False)

    return (docs.select(*KEYS, "held_out", "text").mapInArrow(packed, PACKED).groupBy("bucket")
            .applyInArrow(scored, PACKED))


def _gram_bucket(gram: Column | np.ndarray, buckets: int) -> Column | np.ndarray:
    return gram * 7_368_787 % 1_000_000_007 % buckets


def _rare_contexts(docs: DataFrame, held: object, grams: DataFrame, buckets: int) -> DataFrame:
    """Sums of log10 probabilities of the bytes whose contexts are not in the trie.

    All places of such a gram meet its probability in one bucket.
    """
    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = held.value[2]
        for table in gathered(batches, GROUP_BYTES):
            found = []
            for texts in slices(table["text"]):
                row, gram = model.rest(texts)
                found.append(row + texts.first << GRAM_BITS | gram)
            places, times = np.unique(np.concatenate(found), return_counts=True)
            row, gram = places >> GRAM_BITS, places & ((1 << GRAM_BITS) - 1)
            if len(gram):
                keys = table["key_id"].to_numpy(), table["key_crc"].to_numpy().astype(np.uint32)
                yield pack(buckets, _gram_bucket(gram, buckets), *keys, row, times, gram.view(U64), width=GRAM_BITS // 8)

    def scored(table: pa.Table, chances: pa.Table) -> pa.Table:
        if not table.num_rows:
            return table
        e = Entries(table, width=GRAM_BITS // 8)
        chances = chances.sort_by("gram")
        logs = chances["log"].to_numpy()[np.searchsorted(chances["gram"].to_numpy(), e.hash.view(np.int64))]
        return _sums(buckets, e, logs, np.zeros(len(logs)), of_bytes=True)

    chances = gram_chances(grams).withColumn("bucket", _gram_bucket(F.col("gram"), buckets))
    return (docs.select(*KEYS, "text").mapInArrow(packed, PACKED).groupBy("bucket")
            .cogroup(chances.groupBy("bucket")).applyInArrow(scored, PACKED))


def _by_document(table: pa.Table) -> pa.Table:
    """The sums of each document of a bucket: ``rare`` and ``known`` of words, ``rest`` of bytes."""
    e = Entries(table, width=8)
    logs = e.hash.view(np.float64)
    found = pa.table({"key_id": e.key_id[e.doc], "key_crc": e.key_crc[e.doc].astype(np.int64),
                      "rare": np.where(e.settled, 0, logs), "known": e.extra.astype(np.int64),
                      "rest": np.where(e.settled, logs, 0)})
    sums = ["rare", "known", "rest"]
    found = found.group_by(KEYS).aggregate([(c, "sum") for c in sums])
    return found.select([*KEYS, *[f"{c}_sum" for c in sums]]).rename_columns([*KEYS, *sums])


def score_documents(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores all documents by models learned from those that are not ``held_out``.

    A-Z count as lower case. Tokens are runs of characters other than ASCII
    white space, and one end for each document.

    Returns ``id_col``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that occur
    in training), ``train_tokens``, ``base_score`` (log10 probability by word
    counts) and ``score`` (by the byte model, for the text and its end). A NULL
    text is empty: only its end is scored. Rows alike in id and text each
    count in training, and get the same scores.
    """
    source = keyed(docs, id_col, text_col, F.coalesce(held_out, F.lit(False)).alias("held_out"))
    learned = source.where("not held_out")
    grams = stored(count_contexts(source, F.col("held_out")), "byte-contexts")
    model = frequent_contexts(grams)
    counts = stored(_word_counts(learned), "word-counts")
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = counts.where((F.col("n") >= total * COMMON) | (F.col("word") == _END)).toArrow()
    words = common["word"].to_numpy().view(U64)
    order = np.argsort(words)
    held = source.sparkSession.sparkContext.broadcast((words[order], common["n"].to_numpy()[order], model))

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, n, model = held.value
        logs = np.log10(n + SMOOTHING)
        end = np.searchsorted(common, U64(_END))
        seen = int(len(common) > end and common[end] == _END)
        for batch in batches:
            for texts in slices(batch["text"]):
                words = split_words(texts)
                place, is_common = _is_common(common, hash_words(texts, words, lower=True))
                row = words.rows()[is_common]
                base = np.bincount(row, logs[place[is_common]], len(texts)) if len(row) else np.zeros(len(texts))
                known = np.bincount(row, minlength=len(texts)) + seen
                base = base + (logs[end] if seen else np.log10(SMOOTHING))
                some = batch.slice(texts.first, len(texts))
                yield pa.record_batch({
                    **{k: some[k] for k in (*KEYS, "held_out")}, "n_tokens": pa.array(np.diff(words.first) + 1),
                    "common": pa.array(base), "n_common": pa.array(known), "score": pa.array(model.scores(texts))})

    scores = source.mapInArrow(scored, "key_id long, key_crc long, held_out boolean, n_tokens long, common double, "
                                       "n_common long, score double")
    buckets = bucket_count(source)
    rare = _rare_words(source, held, buckets)
    if not model.whole:
        rare = rare.unionAll(_rare_contexts(source, held, grams, buckets))
    rare = rare.groupBy("bucket").applyInArrow(
        _by_document, "key_id long, key_crc long, rare double, known long, rest double")
    per_token = float(np.log10(total + SMOOTHING * (kinds + 1)))
    # A document that the table has twice was summed twice.
    twice = scores.groupBy(*KEYS).agg(F.count("*").alias("copies"), *[F.first(c).alias(c) for c in scores.columns[2:]])
    found = twice.join(rare, KEYS, "left").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return found.select(
        original_id().alias(id_col), "held_out", "n_tokens",
        (F.col("n_common") + F.coalesce(F.col("known") / F.col("copies"), F.lit(0))).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("common") + F.coalesce(F.col("rare") / F.col("copies"), F.lit(0.0)) - F.col("n_tokens") * per_token)
        .alias("base_score"), (F.col("score") + F.coalesce(F.col("rest") / F.col("copies"), F.lit(0.0))).alias("score"))
