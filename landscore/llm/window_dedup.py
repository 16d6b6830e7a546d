"""Removes passages that occurred before, by rolling hashes of all word windows.

Each window of ``size`` consecutive words gets a Rabin-Karp hash. The hashes
of the whole corpus are exchanged in buckets, in which every window that also
starts earlier is found; the windows found in a document merge into maximal
intervals, whose words are removed. Hashes have about 62 bits or more: two
different windows in ten billion pairs of a billion windows would be taken
for one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from landscore.llm.exchange import (GROUP_BYTES, NUMBERS, PACKED, Entries, bucket_count, hash_bucket,
                                    key_bucket, numbers_by_document, pack, replies)
from landscore.llm.keys import KEYS, attach, keyed, original_id, stored
from landscore.llm.words import from_planes, gathered, hash_words, slices, split_words, to_planes, window_hashes


def _windows_of(table: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and first word of every window of the table's texts."""
    rows, hashes, starts = [], [], []
    for texts in slices(table["text"]):
        words = split_words(texts)
        at = words.windows(size)
        row = words.rows()[at]
        rows.append((row + texts.first).astype(np.int32))
        hashes.append(window_hashes(hash_words(texts, words), size)[at])
        starts.append((at - words.first[row]).astype(np.int32))
    return np.concatenate(rows), np.concatenate(hashes), np.concatenate(starts)


def _in_order(table: pa.Table) -> pa.Table:
    """Rows by id, then checksum; of rows alike in both only the first."""
    table = table.sort_by([("key_id", "ascending"), ("key_crc", "ascending")])
    ids, crcs = table["key_id"].to_numpy(), table["key_crc"].to_numpy()
    new = np.ones(len(ids), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (crcs[1:] != crcs[:-1])
    return table if new.all() else table.filter(pa.array(new))


def _later_in_bucket(e: Entries) -> np.ndarray:
    """The places in a bucket's entries whose window also starts earlier."""
    order = np.argsort(e.hash, kind="stable")
    ordered = e.hash[order]
    same = ordered[1:] == ordered[:-1]
    again = np.zeros(len(order), bool)
    again[1:] = same
    again[:-1] |= same
    again &= ~e.settled[order]
    at = order[again]
    ids, crcs = e.key_id[e.doc[at]], e.key_crc[e.doc[at]]
    at_order = np.lexsort((e.extra[at], crcs, ids, e.hash[at]))
    at, ids, crcs = at[at_order], ids[at_order], crcs[at_order]
    hashes, starts = e.hash[at], e.extra[at]
    new = np.ones(len(at), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    first = np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))
    # A row that is in the table twice starts where its copy does, not after it.
    later = (ids != ids[first]) | (crcs != crcs[first]) | (starts != starts[first])
    return np.sort(np.concatenate([at[later], np.flatnonzero(e.settled)]))


def _places(table: pa.Table, size: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """The windows of a table: the first place of each by bucket of its hash, settled ones by bucket of their document."""
    table = _in_order(table)
    keys = table["key_id"].to_numpy(), table["key_crc"].to_numpy().astype(np.uint32)
    row, hashes, start = _windows_of(table, size)
    order = np.argsort(hashes, kind="stable")
    asked = np.ones(len(order), bool)
    ordered = hashes[order]
    asked[order[1:][ordered[1:] == ordered[:-1]]] = False
    if asked.any():
        yield pack(buckets, hash_bucket(hashes[asked], buckets), *keys, row[asked], start[asked], hashes[asked])
    if not asked.all():
        yield pack(buckets, key_bucket(*keys, buckets)[row[~asked]], *keys, row[~asked], start[~asked], settled=True)


def later_windows(docs: DataFrame, size: int) -> DataFrame:
    """``key_id``, ``key_crc`` and ``numbers`` (first words) of keyed documents with windows that also start earlier.

    A task asks about each distinct window of its texts only once, at its
    first place there; the other places are settled and go to the bucket of
    their document. So a passage of very many documents reaches its own bucket
    about once for each task.
    """
    buckets = bucket_count(docs)

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in gathered(batches, GROUP_BYTES):
            yield from _places(table, size, buckets)

    def later(table: pa.Table) -> pa.Table:
        entries = Entries(table)
        return pa.Table.from_batches([replies(buckets, entries, _later_in_bucket(entries))])

    return (docs.select(*KEYS, "text").mapInArrow(packed, PACKED).groupBy("bucket")
            .applyInArrow(later, PACKED).groupBy("bucket").applyInArrow(numbers_by_document, NUMBERS))


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` places lie within ``size`` places from any of the starts."""
    edges = np.zeros(n + 1, np.int32)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.minimum(starts + size, n), -1)
    return np.cumsum(edges[:-1]) > 0


def remove_repeated_windows(docs: DataFrame, size: int = 20, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """Each document without the words of windows that occurred before.

    Words are runs of characters other than ASCII white space. A window that
    also starts in a document of smaller id, or earlier in its own, loses all
    of its words; windows are judged on the input, not on what is left.

    Returns ``id_col``, ``n_words``, ``n_removed`` and ``kept`` (the words left,
    joined by one space). A NULL text has no words. A NULL id comes before
    all others. Documents that share an id are ordered by a checksum of their
    texts; rows alike in both count as one document and get the same result.
    Other columns are ignored.
    """
    source = keyed(docs, id_col, text_col)
    found = attach(source, stored(later_windows(source, size), "later-windows"), ["numbers"])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {"n_words": [], "n_removed": [], "kept": []}
            for text, starts in zip(batch["text"], batch["numbers"]):
                words = text.as_buffer().to_pybytes().split()
                n = len(words)
                if starts.is_valid:
                    gone = covered(from_planes(starts.as_py(), np.int32), size, n)
                    words = [w for w, g in zip(words, gone.tolist()) if not g]
                for name, value in zip(rows, (n, n - len(words), b" ".join(words))):
                    rows[name].append(value)
            yield pa.record_batch({"key_id": batch["key_id"], "n_words": pa.array(rows["n_words"], pa.int64()),
                                   "n_removed": pa.array(rows["n_removed"], pa.int64()),
                                   "kept": pa.array(rows["kept"], pa.binary()).cast(pa.string())})

    return (found.select("key_id", "text", "numbers")
            .mapInArrow(cut, "key_id long, n_words long, n_removed long, kept string")
            .select(original_id().alias(id_col), "n_words", "n_removed", "kept"))
