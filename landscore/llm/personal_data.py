"""Finds personal data by fixed forms, and by the words that usually stand before it.

Addresses and numbers of well-known forms are the seeds. The two words before
a seed are a context. A context that is followed by known values nearly every
time names what comes next, so it also gives away identifiers of other
forms, and these lead to further contexts. Contexts and values form a graph
that Spark scores in a few rounds; values appear in it only as hashes.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landscore.llm.exchange import GROUP_BYTES
from landscore.llm.keys import stored
from landscore.llm.rowwise import measured
from landscore.llm.words import ALNUM, U64, Texts, gathered, hash_words, mix, slices, split_words, window_hashes

#: In the order in which spans are listed.
KINDS = ["email", "ip", "card", "phone"]
#: Digits of an identifier that has no well-known form.
DIGITS = range(4, 21)
#: Bits of the fixed-size filter of contexts.
_FILTER = 1 << 24

_LOCAL_PART = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
# None of these returns to a character it has passed, so long runs take linear time.
_DOMAIN = re.compile(rb"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(rb"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(rb"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")
_BETWEEN = bytes(np.flatnonzero(~ALNUM).tolist())
_DOUBLED = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]

Span = tuple[str, int, int]


def _emails(text: bytes) -> Iterator[Span]:
    at, free = text.find(b"@"), 0
    while at >= 0:
        before = text[free:at]
        local = len(before) - len(before.rstrip(_LOCAL_PART))
        domain = _DOMAIN.match(text, at + 1) if local else None
        if domain:
            yield "email", at - local, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find(b"@", free)


def _is_card(number: bytes) -> bool:
    digits = [c - 48 for c in number if c > 47]
    return 16 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(_DOUBLED[d] for d in digits[-2::-2])) % 10 == 0


def find_forms(text: bytes) -> list[Span]:
    """The seeds of a text as (kind, first byte, end), by kind and place."""
    found = list(_emails(text))
    found += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(p) < 4 and int(p) < 256 for p in (p.lstrip(b"0") or b"0" for p in m[0].split(b".")))]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if m.end() - m.start() >= 16 and _is_card(m[0])]
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(47 < c < 58 for c in m[0]) <= 15]
    return found


def _value(spelled: bytes) -> int:
    """A hash of the letters and digits alone: marks and spaces between them vary."""
    return int.from_bytes(blake2b(spelled.translate(None, _BETWEEN).lower(), digest_size=8).digest(), "little", signed=True)


def _contexts(hashes: np.ndarray) -> np.ndarray:
    """The hash of the two words before each word; callers skip the first two words of a row."""
    return np.concatenate([np.zeros(min(2, len(hashes)), U64), window_hashes(hashes, 2)])[: len(hashes)]


def _numbers(texts: Texts, start: np.ndarray, end: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """Runs of words with digits, as (row, first word, first byte, end), without marks at either side."""
    sums = np.zeros(len(texts.data) + 1, np.int64)
    np.cumsum((texts.data >= 48) & (texts.data <= 57), out=sums[1:])
    word = np.flatnonzero(sums[end] > sums[start])
    new = np.flatnonzero((np.diff(word, prepend=-2) > 1) | (np.diff(rows[word], prepend=-1) != 0))
    first, last = word[new], word[np.append(new[1:], len(word))[: len(new)] - 1]
    count = sums[end[last]] - sums[start[first]]
    some = (count >= DIGITS.start) & (count < DIGITS.stop)
    for w, a, b in zip(first[some].tolist(), start[first[some]].tolist(), end[last[some]].tolist()):
        inside = np.flatnonzero(ALNUM[texts.data[a:b]])
        yield int(rows[w]), w, a + int(inside[0]), a + int(inside[-1]) + 1


def _mentions(column: pa.Array) -> dict[str, pa.Array]:
    spans: list[list[dict]] = []
    mentions: list[list[dict]] = []
    for texts in slices(column):
        words = split_words(texts)
        rows, contexts = words.rows(), _contexts(hash_words(texts, words, lower=True))
        points = np.zeros(len(texts.data) + 1, np.int64)
        np.cumsum((texts.data & 0xC0) != 0x80, out=points[1:])
        seeds = [find_forms(texts.bytes_of(i)) for i in range(len(texts))]
        bounds = texts.bounds.tolist()
        named: list[list[dict]] = [[] for _ in seeds]

        def name(row: int, word: int, a: int, b: int, kind: str | None) -> None:
            if word >= words.first[row] + 2:
                origin = points[bounds[row]]
                named[row].append({"context": int(contexts[word].view(np.int64)), "kind": kind,
                                   "value": _value(texts.data[a:b].tobytes()),
                                   "start": int(points[a] - origin), "end": int(points[b] - origin)})

        taken = []
        for row, found in enumerate(seeds):
            for kind, a, b in found:
                a, b = a + bounds[row], b + bounds[row]
                taken.append((a, b))
                word = int(np.searchsorted(words.start, a, "right")) - 1
                if not ALNUM[texts.data[words.start[word]: a]].any():
                    name(row, word, a, b, kind)
        taken.sort()
        starts, ends = (np.array(t, np.int64) for t in (zip(*taken) if taken else ((), ())))
        ends = np.maximum.accumulate(ends)
        for row, word, a, b in _numbers(texts, words.start, words.end, rows):
            before = int(np.searchsorted(starts, b))
            if not before or ends[before - 1] <= a:
                name(row, word, a, b, None)
        mentions += named
        for row, found in enumerate(seeds):
            at = bounds[row]
            spans.append([{"kind": kind, "start": int(points[a + at] - points[at]), "end": int(points[b + at] - points[at])}
                          for kind, a, b in found])
    return {"spans": pa.array(spans, pa.list_(_SPAN)), "mentions": pa.array(mentions, pa.list_(_MENTION))}


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
_MENTION = pa.struct([("context", pa.int64()), ("value", pa.int64()), ("kind", pa.string()), ("start", pa.int64()),
                      ("end", pa.int64())])
_COLUMNS = ("spans array<struct<kind: string, start: long, end: long>>, "
            "mentions array<struct<context: long, value: long, kind: string, start: long, end: long>>")


def _slots(contexts: np.ndarray) -> np.ndarray:
    return (mix(contexts) % U64(_FILTER)).astype(np.int64)


def _count_contexts(texts: DataFrame, contexts: DataFrame) -> DataFrame:
    """``context`` and ``total``, how often any word follows it; for all of ``contexts``, and some more.

    The contexts set bits in a filter of fixed size (2 MB), which the tasks
    hold. What it lets through by chance takes part in the exchange, no more.
    """
    def marked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(_FILTER, bool)
        for batch in batches:
            bits[_slots(batch["context"].to_numpy().view(U64))] = True
        for at in range(0, _FILTER, 1 << 19):
            part = np.packbits(bits[at: at + (1 << 19)])
            if part.any():
                yield pa.record_batch({"at": pa.array([at >> 3], pa.int64()), "bits": pa.array([part.tobytes()])})

    filled = np.zeros(_FILTER >> 3, np.uint8)
    # Each of a few tasks returns at most the 2 MB of the filter.
    for row in contexts.select("context").coalesce(8).mapInArrow(marked, "at long, bits binary").toLocalIterator():
        part = np.frombuffer(row["bits"], np.uint8)
        filled[row["at"]: row["at"] + len(part)] |= part
    held = texts.sparkSession.sparkContext.broadcast(filled)

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(held.value).astype(bool)
        for table in gathered(batches, GROUP_BYTES):
            found = []
            for part in slices(table["text"]):
                words = split_words(part)
                contexts = window_hashes(hash_words(part, words, lower=True), 2)[words.windows(3)]
                found.append(contexts[wanted[_slots(contexts)]])
            contexts, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.record_batch({"context": contexts.view(np.int64), "n": n})

    return (texts.select("text").mapInArrow(counted, "context long, n long").groupBy("context")
            .agg(F.sum("n").alias("total")))


def _trusted_contexts(texts: DataFrame, mentions: DataFrame, support: int, share: float, rounds: int) -> DataFrame:
    """``context`` and the ``kind`` of what follows it."""
    pairs = stored(mentions.groupBy("context", "value").agg(F.count("*").alias("n"), F.min("kind").alias("kind")), "pairs")
    often = pairs.groupBy("context").agg(F.count("*").alias("values")).where(F.col("values") >= support)
    often = stored(often, "contexts")
    graph = stored(pairs.join(_count_contexts(texts, often).join(often, "context"), "context")
                   .select("context", "value", "n", "total"), "context-values")
    seeds = pairs.where("kind is not null").groupBy("value").agg(F.min("kind").alias("kind"))
    known = seeds
    for _ in range(rounds):
        votes = graph.join(known, "value").groupBy("context", "total", "kind").agg(
            F.sum("n").alias("n"), F.count("*").alias("values"))
        best = votes.groupBy("context", "total").agg(F.max(F.struct("n", "values", "kind")).alias("best"))
        trusted = stored(best.where((F.col("best.values") >= support) & (F.col("best.n") >= share * F.col("total")))
                         .select("context", "best.kind"), "trusted-contexts")
        # What a seed is does not change.
        found = graph.join(trusted, "context").select("value", F.lit(1).alias("later"), "kind")
        known = (seeds.select("value", F.lit(0).alias("later"), "kind").unionAll(found).groupBy("value")
                 .agg(F.min(F.struct("later", "kind")).alias("first")).select("value", "first.kind"))
    return trusted


def find_personal_data(docs: DataFrame, keep: list[str] | None = None, text_col: str = "text", support: int = 3,
                       share: float = 0.5, rounds: int = 3) -> DataFrame:
    """The places of personal data in each document.

    Of well-known form are e-mail addresses, IPv4 addresses, payment card
    numbers (16 to 19 digits with a right check digit) and phone numbers with a
    country code. Other words with 4 to 20 digits count where the two words
    before them are a trusted context: one followed by at least ``support``
    different known values, in at least ``share`` of its places. Values found
    that way are known in the next of ``rounds``.

    Returns ``document`` (a struct of the columns ``keep``, all by default),
    ``spans`` (known forms: kind, start and end in characters; by kind, then
    place) and ``learned`` (those found by context, likewise; never overlapping
    ``spans``). A NULL text is empty and has none. Equal rows get equal results;
    copies of a passage do not make its context more trusted. An empty table
    gives no rows.
    """
    found = measured(docs, text_col, _mentions, _COLUMNS, keep).withColumn("row", F.expr("uuid()"))
    found = stored(found, "personal-data")
    texts = docs.select(F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    mentions = found.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    trusted = _trusted_contexts(texts, mentions, support, share, rounds)
    more = mentions.where("kind is null").drop("kind").join(trusted, "context").groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("kind", "start", "end"))).alias("more"))
    none = F.array().cast(found.schema["spans"].dataType)
    return found.join(stored(more, "learned-data"), "row", "left").select(
        "document", "spans", F.coalesce("more", none).alias("learned"))
