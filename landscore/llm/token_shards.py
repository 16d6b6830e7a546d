"""Binary shards of token ids with compressed document boundaries.

A shard holds the ids of consecutive documents, one after the other. Where
each document ends is kept as an Elias-Fano sequence: about two bits a
document more than the low bits of the offsets, with samples that let any
one offset be looked up without reading the others. Shards are stored as
values of a Parquet table, so that they can lie in any store Spark writes to
and a lost executor leaves no half-written file.

Layout of a shard (little-endian): ``HEADER``; document ids (8 bytes each);
low bits; high bits; samples (8 bytes each); token ids.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landscore.llm.keys import keyed, original_id
from landscore.llm.tokens import word_tokenizer

#: Magic, bytes of a token id, documents, tokens, low bits of an offset.
HEADER = struct.Struct("<8sQQQQ")
MAGIC = b"TOKSHRD1"
SAMPLED = 256
#: Bytes of token ids at which a shard is closed.
SHARD_BYTES = 16 << 20


class Offsets:
    """A non-decreasing sequence of numbers in Elias-Fano form."""

    def __init__(self, n: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray) -> None:
        self.n, self.low_bits, self.low, self.high, self.samples = n, low_bits, low, high, samples

    @staticmethod
    def sizes(n: int, last: int, low_bits: int) -> tuple[int, int, int]:
        """Bytes of the low bits and the high bits, and number of samples."""
        return (n * low_bits + 7) // 8, (n + (last >> low_bits) + 8) // 8, (n + SAMPLED - 1) // SAMPLED

    @classmethod
    def of(cls, values: np.ndarray) -> Offsets:
        n, last = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (last // max(1, n)).bit_length() - 1)
        bits = (values[:, None] >> np.arange(low_bits)) & 1
        ones = (values >> low_bits) + np.arange(n)
        high = np.zeros(cls.sizes(n, last, low_bits)[1] * 8, np.uint8)
        high[ones] = 1
        return cls(n, low_bits, np.packbits(bits.astype(np.uint8).ravel(), bitorder="little"),
                   np.packbits(high, bitorder="little"), ones[::SAMPLED].astype("<u8"))

    def __getitem__(self, i: int) -> int:
        """The value at ``i``: the place of its bit among the high bits, and its low bits."""
        place, left = int(self.samples[i // SAMPLED]), i % SAMPLED
        byte, skip = place // 8, place % 8
        while True:
            ones = np.flatnonzero(np.unpackbits(self.high[byte: byte + 64], bitorder="little")[skip:])
            if left < len(ones):
                place = byte * 8 + skip + int(ones[left])
                break
            left, byte, skip = left - len(ones), byte + 64, 0
        at = i * self.low_bits
        some = int.from_bytes(self.low[at // 8: (at + self.low_bits + 7) // 8].tobytes(), "little")
        return (place - i) << self.low_bits | (some >> at % 8) & ((1 << self.low_bits) - 1)

    def all(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.n]
        bits = np.unpackbits(self.low, bitorder="little")[: self.n * self.low_bits].reshape(self.n, self.low_bits)
        low = bits.astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))
        return ((ones - np.arange(self.n)) << self.low_bits) + low


def encode_shard(doc_ids: list[int], tokens: list[bytes], width: int) -> bytes:
    ends = np.cumsum([len(t) // width for t in tokens], dtype=np.int64)
    offsets = Offsets.of(ends)
    return b"".join([HEADER.pack(MAGIC, width, len(ends), int(ends[-1]) if len(ends) else 0, offsets.low_bits),
                     np.array(doc_ids, "<i8").tobytes(), offsets.low.tobytes(), offsets.high.tobytes(),
                     offsets.samples.tobytes(), *tokens])


class Shard:
    """A shard read from its bytes."""

    def __init__(self, data: bytes) -> None:
        magic, width, n, last, low_bits = HEADER.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a token shard")
        at = HEADER.size
        parts = []
        low, high, samples = Offsets.sizes(n, last, low_bits)
        for kind, count in (("<i8", n), ("u1", low), ("u1", high), ("<u8", samples), (f"<u{width}", last)):
            parts.append(np.frombuffer(data, kind, count, at))
            at += parts[-1].nbytes
        self.doc_ids, self.ids = parts[0], parts[4]
        self.ends = Offsets(n, low_bits, *parts[1:4])

    def __len__(self) -> int:
        return len(self.doc_ids)

    def document(self, i: int) -> np.ndarray:
        """The token ids of the document at ``i``."""
        return self.ids[self.ends[i - 1] if i else 0: self.ends[i]]


def write_token_shards(docs: DataFrame, path: str, vocabulary: str, end_id: int, id_col: str = "doc_id",
                       text_col: str = "text") -> None:
    """Writes the token ids of all documents, by ascending id, to a new table of shards.

    ``end_id`` follows each document. A NULL text has only that. A NULL id
    comes first; documents that share an id follow each other.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (keyed(docs, id_col, text_col).repartitionByRange(parts, "key_id", "key_crc")
            .sortWithinPartitions("key_id", "key_crc"))

    def shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(vocabulary)
        end = np.array([end_id], tokenizer.dtype).tobytes()
        part, number, ids, held, size = TaskContext.get().partitionId(), 0, [], [], 0

        def closed() -> pa.RecordBatch:
            width = tokenizer.dtype.itemsize
            return pa.record_batch({"part": [part], "number": [number], "n_tokens": [size // width],
                                    "shard": pa.array([encode_shard(ids, held, width)], pa.binary())})

        for batch in batches:
            for key, tokens in zip(batch["key_id"].to_pylist(), tokenizer.encode_column(batch["text"])):
                ids.append(key)
                held.append(tokens + end)
                size += len(tokens) + len(end)
                if size >= SHARD_BYTES:
                    yield closed()
                    number, ids, held, size = number + 1, [], [], 0
        if ids:
            yield closed()

    (rows.select("key_id", "text").mapInArrow(shards, "part long, number long, n_tokens long, shard binary")
     .write.parquet(path))


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of each document in a table of shards.

    ``start`` counts the ids of all documents before; the checksum is that of
    the ids as unsigned 32-bit numbers.
    """
    table = spark.read.parquet(path)
    order = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    # One row for millions of tokens: few enough to go through one task and to every other.
    starts = table.select("part", "number", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)).alias("before"))

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for before, data in zip(batch["before"].to_pylist(), batch["shard"]):
                shard = Shard(data.as_buffer())
                ends = shard.ends.all()
                starts = np.concatenate([[0], ends[:-1]])
                sums = [zlib.crc32(shard.ids[a:b].astype("<u4")) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.record_batch({"key_id": pa.array(shard.doc_ids), "start": pa.array(starts + before),
                                       "n_tokens": pa.array(ends - starts), "ids_crc32": pa.array(sums, pa.int64())})

    return (table.join(F.broadcast(starts), ["part", "number"]).select("before", "shard")
            .mapInArrow(documents, "key_id long, start long, n_tokens long, ids_crc32 long")
            .select(original_id().alias("doc_id"), "start", "n_tokens", "ids_crc32"))
