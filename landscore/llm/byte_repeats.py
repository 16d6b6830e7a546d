"""Removes byte strings that occur more than once, by a depth-limited radix sort of suffixes.

Only the first ``size`` bytes of a suffix matter: suffixes that agree so far
are exactly the repeated strings. Each pass splits the buckets of the one
before by a next digit, which holds bytes not compared so far. A suffix alone
in its bucket leaves the sort. Buckets need no order among each other.

The first digit is the most telling one: of all strings of half the size in a
suffix's first ``size`` bytes, that of least hash. So neighbouring suffixes
share the digit, and travel as one row that names a run of starts. The next
digits go outwards from there, to both sides: first the bytes that up to 16
neighbouring starts have in common, then what is left for each of them. Runs
whose whole texts agree are settled at once, however many documents hold them.
Digits are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landscore.llm.keys import KEYS, attach, join_spread, keyed, stored
from landscore.llm.words import SLICE_BYTES, U64, ByteHashes, Texts, mix, slices

#: Starts that the rows of the second and third pass stand for, at most.
WIDTHS = (16, 1)
_RUNS = "key_id long, key_crc long, start int, n int, lead int, bucket long, whole long"
_PLACE = U64((1 << 21) - 1)


def _parts(texts: Texts, size: int) -> Iterator[tuple[Texts, int]]:
    """Slices of bounded length, with their offset in the text; a long text's overlap by a string less one byte."""
    if len(texts) > 1 or len(texts.data) <= 2 * SLICE_BYTES:
        yield texts, 0
        return
    for at in range(0, len(texts.data) - size + 1, SLICE_BYTES):
        data = texts.data[at: at + SLICE_BYTES + size - 1]
        yield Texts(texts.first, data, np.array([0, len(data)])), at


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    held = 1
    while held * 2 <= width:
        values = np.minimum(values[:-held], values[held:])
        held *= 2
    return values if held == width else np.minimum(values[: len(values) - (width - held)], values[width - held:])


def _runs(texts: Texts, size: int) -> dict[str, np.ndarray] | None:
    """Runs of starts that share their first digit."""
    half = size // 2
    if len(texts.data) < size:
        return None
    hashes = ByteHashes(texts.data)
    digits = hashes.of_length(half)
    marked = (digits & ~_PLACE) | np.arange(len(digits), dtype=U64)
    chosen = (_least(marked, size - half + 1) & _PLACE).astype(np.int64)
    for end in texts.bounds[1:-1].tolist():
        chosen[max(0, end - size + 1): end] = -1
    start = np.flatnonzero(np.diff(chosen, prepend=-2))
    n = np.diff(start, append=len(chosen))
    real = chosen[start] >= 0
    start, n = start[real], n[real]
    place = chosen[start]
    row = np.searchsorted(texts.bounds, start, "right") - 1
    whole = hashes.of(start, start + n + size - 1)
    return {"row": row + texts.first, "start": start - texts.bounds[row], "n": n, "lead": place - start,
            "bucket": digits[place], "whole": mix(whole + (place - start).astype(U64))}


def _cut_runs(pieces: list[np.ndarray], bucket: np.ndarray, n: np.ndarray, lead: np.ndarray, size: int,
              before: int, width: int) -> dict[str, np.ndarray]:
    """The runs of ``pieces`` cut at every ``width`` starts, as counted back from the place of their first digit.

    Their buckets are split by the bytes that the starts of a cut share, and those of ``before`` starts did not.
    """
    base = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])[:-1]
    hashes = ByteHashes(np.concatenate(pieces))
    top, low = lead // width, (lead - n + 1) // width
    count = top - low + 1
    piece = np.repeat(np.arange(len(n)), count)
    block = top[piece] - (np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count))
    bucket, lead, n, base = bucket[piece], lead[piece], n[piece], base[piece]

    def compared(back: np.ndarray, starts: int) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of what ``starts`` neighbours share that begin at most ``back`` before the first digit."""
        return lead - back, np.maximum(lead + size // 2, lead - back - starts + 1 + size)

    near, end = compared(block * width, width)
    old_near, old_end = compared(block * width // before * before, before) if before else (lead, lead + size // 2)
    for digit in (block.astype(U64), hashes.of(base + near, base + old_near), hashes.of(base + old_end, base + end)):
        bucket = mix(bucket + digit)
    first, last = np.maximum(0, near - width + 1), np.minimum(n - 1, near)
    whole = hashes.of(base + first, base + last + size)
    return {"piece": piece, "start": first, "n": last - first + 1, "lead": lead - first,
            "bucket": bucket, "whole": mix(whole + (lead - first).astype(U64))}


def _batch(keys: pa.RecordBatch, row: np.ndarray, found: dict[str, np.ndarray], start: np.ndarray) -> pa.RecordBatch:
    columns = {k: keys[k].take(pa.array(row)) for k in KEYS} | {"start": pa.array(start.astype(np.int32))}
    columns |= {k: pa.array(found[k].astype(np.int32)) for k in ("n", "lead")}
    return pa.record_batch(columns | {k: pa.array(found[k].view(np.int64)) for k in ("bucket", "whole")})


def _first_pass(source: DataFrame, size: int) -> DataFrame:
    def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                for part, offset in _parts(texts, size):
                    found = _runs(part, size)
                    if found:
                        yield _batch(batch, found["row"], found, found["start"] + offset)

    return source.select(*KEYS, "text").where(F.octet_length("text") >= size).mapInArrow(runs, _RUNS)


def _next_pass(source: DataFrame, left: DataFrame, size: int, before: int, width: int) -> DataFrame:
    """The runs that are ``left``, cut to at most ``width`` starts, in buckets split by the next digit."""
    lists = left.groupBy(*KEYS).agg(F.collect_list(F.struct("start", "n", "lead", "bucket")).alias("runs"))
    found = attach(source, stored(lists, "open-runs"), ["runs"]).where("runs is not null")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.diff(batch["runs"].offsets.to_numpy())
            rows = np.repeat(np.arange(batch.num_rows), counts)
            start, n, lead = (batch["runs"].flatten().field(i).to_numpy().astype(np.int64) for i in range(3))
            bucket = batch["runs"].flatten().field(3).to_numpy().view(U64)
            text = [np.frombuffer(t.as_buffer(), np.uint8) for t in batch["text"]]
            step = max(1, SLICE_BYTES // (2 * size))
            for at in range(0, len(rows), step):
                some = slice(at, at + step)
                pieces = [text[r][s: s + k + size - 1]
                          for r, s, k in zip(rows[some].tolist(), start[some].tolist(), n[some].tolist())]
                found = _cut_runs(pieces, bucket[some], n[some], lead[some], size, before, width)
                piece = found["piece"] + at
                yield _batch(batch, rows[piece], found, start[piece] + found["start"])

    return found.select(*KEYS, "text", "runs").mapInArrow(cut, _RUNS)


def _sorted_out(runs: DataFrame, keep_first: bool, name: str) -> tuple[DataFrame, DataFrame]:
    """Runs found to be repeated, and those that need another pass: one of each text in a bucket of several."""
    runs = stored(runs, f"{name}-runs")
    shared = stored(runs.groupBy("bucket").count().where("count > 1"), f"{name}-buckets")
    runs = stored(join_spread(runs, shared, ["bucket"]).drop("count"), f"{name}-shared")
    texts = stored(runs.groupBy("bucket", "whole").agg(
        F.count("*").alias("count"), F.min(F.struct(*KEYS, "start", "n", "lead")).alias("first")), f"{name}-texts")
    repeated = join_spread(runs, texts.where("count > 1"), ["bucket", "whole"])
    if keep_first:
        repeated = repeated.where(F.struct(*KEYS, "start") != F.struct(*[f"first.{k}" for k in (*KEYS, "start")]))
    several = stored(texts.groupBy("bucket").agg(F.count("*").alias("texts")).where("texts > 1"), f"{name}-several")
    left = join_spread(texts, several, ["bucket"], "texts").select("first.*", "bucket")
    return repeated.select(*KEYS, "start", "n"), left


def repeated_strings(source: DataFrame, size: int, keep_first: bool = False) -> DataFrame:
    """``key_id``, ``key_crc`` and ``spans`` of keyed documents with repeated strings of ``size`` bytes.

    A span names the first start and the number of starts. With
    ``keep_first``, the first place of each string is not among them.
    """
    found, runs, before = [], _first_pass(source, size), 0
    for turn, width in enumerate((*WIDTHS, 0)):
        repeated, left = _sorted_out(runs, keep_first, f"pass-{turn}")
        found.append(repeated)
        if width:
            runs = _next_pass(source, left, size, before, width)
            before = width
    return (reduce(DataFrame.unionAll, found).groupBy(*KEYS)
            .agg(F.collect_list(F.struct("start", "n")).alias("spans")))


def merged(start: np.ndarray, n: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs of bytes covered by strings of ``size`` bytes at ``n`` starts from each ``start``."""
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate((start + n - 1 + size)[order])
    new = np.ones(len(start), bool)
    new[1:] = start[1:] > end[:-1]
    return start[new], end[np.flatnonzero(np.append(new[1:], True))]


def _whole_characters(data: bytes, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs without the parts of characters at their borders."""
    inner = np.append((np.frombuffer(data, np.uint8) & 0xC0) == 0x80, False)
    start, end = start.copy(), end.copy()
    for _ in range(3):
        start += inner[start]
        end -= inner[end]
    some = start < end
    return start[some], end[some]


def remove_repeated_strings(docs: DataFrame, size: int = 400, keep_first: bool = False, characters: bool = False,
                            id_col: str = "doc_id", text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Each document without the bytes of strings of ``size`` bytes that also start elsewhere.

    Texts are compared as UTF-8; a string may repeat within its own document,
    and overlap itself. Strings are judged on the input, not on what is left.
    With ``keep_first`` the first place of each string keeps its bytes. With
    ``characters``, characters that a removed run only touches stay whole.

    Returns ``document`` (a struct of the columns ``keep``, by default only
    ``id_col``), ``n_bytes``, ``n_removed``, ``n_spans`` (maximal runs of removed
    bytes) and ``kept`` (the bytes left). A NULL text is empty, and a text
    shorter than ``size`` stays as it is. Rows alike in id and text are copies
    of each other, so both lose their text.
    """
    source = keyed(docs, id_col, text_col, F.struct(*(keep or [id_col])).alias("document"))
    repeats = stored(repeated_strings(source.select(*KEYS, "text"), size, keep_first), "repeats")
    found = attach(source, repeats, ["spans"]).select("document", "text", "spans")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for text, spans in zip(batch["text"], batch["spans"]):
                data, removed, count = text.as_buffer().to_pybytes(), 0, 0
                n = len(data)
                if spans.is_valid:
                    start, end = merged(*(spans.values.field(i).to_numpy().astype(np.int64) for i in (0, 1)), size)
                    if characters:
                        start, end = _whole_characters(data, start, end)
                    removed, count = int((end - start).sum()), len(start)
                    edges = [0, *np.column_stack([start, end]).ravel().tolist(), n]
                    data = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((n, removed, count, data))
            n, removed, count, kept = zip(*rows) if rows else ((),) * 4
            yield pa.record_batch({"document": batch["document"], "n_bytes": pa.array(n, pa.int64()),
                                   "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(count, pa.int64()),
                                   "kept": pa.array(kept, pa.binary())})

    counts = StructType.fromDDL("n_bytes long, n_removed long, n_spans long, kept binary")
    return found.mapInArrow(cut, StructType([found.schema["document"], *counts]))
