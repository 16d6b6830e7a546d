"""Exchange of many hashes between documents in packed rows.

A corpus has about as many word windows as words. One Spark row for each
would cost far more than the hash in it, so a task packs the hashes of
several megabytes of text into one row per bucket of hashes. The task that
receives a bucket then sees every text in which a hash of it occurs. What it
finds returns in the same packed form, in buckets of documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landscore.llm.words import U64, from_planes, mix, to_planes

#: Text bytes for each bucket; bounds what one bucket brings into memory.
BUCKET_BYTES = 4 << 20
#: Text bytes whose hashes are packed together.
GROUP_BYTES = 5 << 20
#: Bytes kept of each hash. The bucket stands for the highest byte.
HASH_WIDTH = 7

PACKED = ("bucket long, key_id binary, key_crc binary, sizes binary, hashes binary, "
          "extra binary, settled boolean")
_SCHEMA = pa.schema([("bucket", pa.int64()), ("key_id", pa.binary()), ("key_crc", pa.binary()),
                     ("sizes", pa.binary()), ("hashes", pa.binary()), ("extra", pa.binary()),
                     ("settled", pa.bool_())])


def bucket_count(keyed_docs: DataFrame) -> int:
    """Buckets for a corpus, in proportion to its bytes."""
    total = keyed_docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(keyed_docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(parts, total // BUCKET_BYTES + 1)


def hash_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (hashes >> U64(40)) % U64(buckets)


def key_bucket(key_id: np.ndarray, key_crc: np.ndarray, buckets: int) -> np.ndarray:
    return mix(key_id.view(U64) ^ (key_crc.astype(U64) << U64(20))) % U64(buckets)


def pack(buckets: int, bucket: np.ndarray, key_id: np.ndarray, key_crc: np.ndarray, row: np.ndarray,
         extra: np.ndarray, hashes: np.ndarray | None = None, settled: bool = False, width: int = HASH_WIDTH) -> pa.RecordBatch:
    """One row per bucket of the entries, which come in the order of ``row``.

    ``row`` indexes the keys. ``extra`` is a small number, kept as its
    difference to the entry before.
    """
    hashes = np.zeros(len(row), U64) if hashes is None else hashes
    bucket = bucket.astype(np.uint16 if buckets <= 1 << 16 else np.int64)
    order = np.argsort(bucket, kind="stable")
    bucket, row, hashes, extra = bucket[order], row[order], hashes[order], extra[order]
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1).astype(bool)) if len(bucket) else np.zeros(1, int)
    columns: list[list] = [[] for _ in _SCHEMA]
    for a, b in zip(cuts[:-1], cuts[1:]):
        starts = np.flatnonzero(np.diff(row[a:b], prepend=-1))
        which = row[a:b][starts]
        sizes = np.diff(starts, append=b - a)
        values = (int(bucket[a]), to_planes(np.diff(key_id[which], prepend=0)), to_planes(key_crc[which]),
                  to_planes(sizes.astype(np.uint32)), to_planes(hashes[a:b], width),
                  to_planes(np.diff(extra[a:b], prepend=0).astype(np.int32)), settled)
        for column, value in zip(columns, values):
            column.append(value)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _SCHEMA)], schema=_SCHEMA)


class Entries:
    """The entries of one bucket: hashes, and for each its document and extra number."""

    def __init__(self, table: pa.Table, width: int = HASH_WIDTH) -> None:
        got = [[] for _ in range(6)]
        documents = 0
        for r in table.to_pylist():
            ids = np.cumsum(from_planes(r["key_id"], np.int64))
            sizes = from_planes(r["sizes"], np.uint32)
            parts = (ids, from_planes(r["key_crc"], np.uint32),
                     np.repeat(np.arange(documents, documents + len(ids), dtype=np.int32), sizes),
                     from_planes(r["hashes"], np.uint64, width),
                     np.cumsum(from_planes(r["extra"], np.int32), dtype=np.int32),
                     np.full(int(sizes.sum()), r["settled"]))
            documents += len(ids)
            for column, part in zip(got, parts):
                column.append(part)
        self.key_id, self.key_crc, self.doc, self.hash, self.extra, self.settled = map(np.concatenate, got)


def replies(buckets: int, entries: Entries, at: np.ndarray) -> pa.RecordBatch:
    """The entries at the ascending places ``at``, packed by bucket of their documents."""
    doc = entries.doc[at]
    return pack(buckets, key_bucket(entries.key_id, entries.key_crc, buckets)[doc],
                entries.key_id, entries.key_crc, doc, entries.extra[at])


def numbers_by_document(table: pa.Table) -> pa.Table:
    """One row for each document of a bucket of replies, with all of its ``extra`` numbers."""
    e = Entries(table)
    order = np.lexsort((e.key_crc, e.key_id))
    ids, crcs = e.key_id[order], e.key_crc[order]
    new = np.ones(len(order), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (crcs[1:] != crcs[:-1])
    document = np.empty(len(order), np.int64)
    document[order] = np.cumsum(new) - 1
    document = document[e.doc]
    extra = e.extra[np.argsort(document, kind="stable")]
    cuts = np.concatenate([[0], np.cumsum(np.bincount(document, minlength=int(new.sum())))])
    return pa.table({"key_id": pa.array(ids[new], pa.int64()), "key_crc": pa.array(crcs[new].astype(np.int64)),
                     "numbers": pa.array([to_planes(extra[a:b]) for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())})


NUMBERS = "key_id long, key_crc long, numbers binary"
