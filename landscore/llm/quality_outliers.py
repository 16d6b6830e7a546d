"""Finds documents of unusual make-up by robust multivariate statistics.

Each document is described by a few transformed statistics. For each
language and source, the minimum-covariance-determinant estimate gives the
centre and spread of its ordinary documents, however odd the others are.
Documents far from the centre by Mahalanobis distance are rejected.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landscore.llm.keys import stored
from landscore.llm.rowwise import measured
from landscore.llm.words import PLAIN, U64, ByteHashes, Texts, hash_words, mix, slices, split_words, window_hashes

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_DIGITS = np.zeros(256, bool)
_DIGITS[48:58] = True
_CAPITALS = np.zeros(256, bool)
_CAPITALS[65:91] = True
_POINTS = np.ones(256, bool)
_POINTS[128:192] = False
_MARKS = np.zeros(256, bool)
_MARKS[list(b".,;:!?'\"()-")] = True

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct",
          "n_digits", "n_capitals", "n_marks", "n_bytes"]


def _again(row: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occurred before in their row, and which occur twice or more."""
    key = mix(hashes + mix(row.astype(U64) + U64(1)))
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    later, twice = np.zeros(len(key), bool), np.zeros(len(key), bool)
    later[order[1:][same]] = True
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    return later, twice


def _count(texts: Texts) -> dict[str, np.ndarray]:
    data, bounds, n = texts.data, texts.bounds, len(texts)
    words = split_words(texts, PLAIN)
    rows, counts = words.rows(), np.diff(words.first)

    def total(marks: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(marks) + 1, np.int64)
        np.cumsum(marks, out=sums[1:])
        return sums[bounds[1:]] - sums[bounds[:-1]]

    hashes = hash_words(texts, words)
    at = words.windows(3)
    _, twice = _again(rows[at], window_hashes(hashes, 3)[at])
    repeated = np.zeros(len(hashes) + 2, bool)
    for shift in range(3):
        repeated[at[twice] + shift] = True

    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([bounds[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([bounds[1:], breaks]))
    line_row = np.repeat(np.arange(n), np.bincount(np.searchsorted(bounds[1:], breaks, "right"), minlength=n) + 1)
    used = np.searchsorted(words.start, starts) < np.searchsorted(words.start, ends)
    starts, ends, line_row = starts[used], ends[used], line_row[used]
    later, _ = _again(line_row, ByteHashes(data).of(starts, ends))
    again, _ = _again(rows, hashes)
    return {"n_words": counts, "word_chars": total(_POINTS[data] & PLAIN[data]), "n_symbols": total(_SYMBOLS[data]),
            "n_dup_lines": np.bincount(line_row[later], minlength=n),
            "n_repeat_words": np.bincount(rows[repeated[:len(rows)]], minlength=n),
            "n_lines": np.bincount(line_row, minlength=n), "n_distinct": counts - np.bincount(rows[again], minlength=n),
            "n_digits": total(_DIGITS[data]), "n_capitals": total(_CAPITALS[data]), "n_marks": total(_MARKS[data]),
            "n_bytes": np.diff(bounds)}


def count_text(column: pa.Array) -> dict[str, pa.Array]:
    """The counts in ``COUNTS`` of each text."""
    parts = [_count(texts) for texts in slices(column)]
    return {name: pa.array(np.concatenate([p[name] for p in parts]), pa.int64()) for name in COUNTS}


#: Words that are added to each text with the usual make-up, so that ratios of short texts stay moderate.
_PRIOR = 30


def _statistics() -> list[Column]:
    """Transformed statistics, each in units of a difference that is never odd in itself."""
    n = F.col("n_words") + _PRIOR

    def share(count: str, usual: float = 0.0, unit: float = 0.05) -> Column:
        return F.sqrt((F.col(count) + usual * _PRIOR) / n) / unit

    return [F.log((F.col("word_chars") + 5 * _PRIOR) / n) / 0.05, share("n_symbols"), share("n_dup_lines"),
            share("n_repeat_words", unit=0.08), share("n_capitals", 0.09), share("n_marks", 0.15),
            F.log((F.col("n_distinct") + _PRIOR) / F.pow(n, F.lit(0.9))) / 0.08]


SIZE = 7
_X = [f"x{i}" for i in range(SIZE)]
_PAIRS = [(i, j) for i in range(SIZE) for j in range(i, SIZE)]


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x0``... from ``centre`` by the inverse covariance ``inverse``."""
    off = [F.col(x) - F.col("centre")[i] for i, x in enumerate(_X)]
    return sum(((1 if i == j else 2) * F.col("inverse")[i * SIZE + j] * off[i] * off[j] for i, j in _PAIRS), F.lit(0.0))


def _estimate(moments: pd.Series) -> pd.DataFrame:
    """Centre and inverse covariance from count, sums and sums of products."""
    rows = []
    for m in moments:
        mean = np.array(m[1: SIZE + 1]) / m[0]
        products = np.zeros((SIZE, SIZE))
        for (i, j), total in zip(_PAIRS, m[SIZE + 1:]):
            products[i, j] = products[j, i] = total / m[0]
        # One unit of spread is always granted: many statistics are constant among ordinary documents.
        spread = products - np.outer(mean, mean) + np.eye(SIZE)
        rows.append((mean.tolist(), np.linalg.inv(spread).ravel().tolist()))
    return pd.DataFrame(rows, columns=["centre", "inverse"])


def _covariance_determinant(rows: DataFrame, share: float, steps: int) -> DataFrame:
    """``centre`` and ``inverse`` for each ``part`` of the rows, estimated from its most central ``share``.

    Starts from the medians. Each step keeps the share of rows that is closest
    to the last estimate and takes their mean and covariance, which never
    raises the determinant. All sums are taken where the rows are, so a part
    may hold any number of them.
    """
    estimate = F.pandas_udf(_estimate, "centre array<double>, inverse array<double>")
    identity = F.array(*[F.lit(float(i == j)) for i in range(SIZE) for j in range(SIZE)])
    found = rows.groupBy("part").agg(F.array(*[F.percentile_approx(x, 0.5) for x in _X]).alias("centre"),
                                     identity.alias("inverse"))
    # These tables have a row for each part. Once stored, Spark knows that and need not move the documents to join them.
    found = stored(found, "medians")
    for _ in range(steps):
        near = rows.join(found, "part").select("part", *_X, _distance().alias("distance"))
        limit = near.groupBy("part").agg(F.percentile_approx("distance", share).alias("limit"))
        moments = near.join(stored(limit, "limits"), "part").where("distance <= limit").groupBy("part").agg(F.array(
            F.count("*").cast("double"), *[F.sum(x) for x in _X],
            *[F.sum(F.col(_X[i]) * F.col(_X[j])) for i, j in _PAIRS]).alias("moments"))
        found = stored(moments.select("part", estimate("moments").alias("e")).select("part", "e.*"), "spread")
    return found


def judge_quality(docs: DataFrame, keep: list[str] | None = None, lang_col: str = "lang", source_col: str = "source",
                  text_col: str = "text", limit: float = 8.0, share: float = 0.5, steps: int = 6,
                  least: int = 100) -> DataFrame:
    """Judges each document by fixed rules and by its distance from the ordinary ones.

    The rules fail a text of fewer than 50 words, or with more than half of
    its words in three-word windows that it repeats. Of the others, those
    farther than ``limit`` from the centre of their language and source are
    rejected; a source with fewer than ``least`` such documents in a language is
    judged with the other such sources. The centre and spread come from the
    most central ``share`` of the documents that pass the rules: odd ones of one
    kind are found as long as they are less than the rest.

    Returns ``document`` (a struct of the columns ``keep``, all by default),
    the counts in ``COUNTS``, ``base_failed``, ``distance`` and ``kept``. A NULL
    text counts as empty; NULL is a language and a source of its own. Equal
    rows get the same verdict; an empty table gives none. ``distance`` is NULL
    where no document passes the rules.
    """
    parts = {"lang": F.col(lang_col).cast("string"), "source": F.col(source_col).cast("string")}
    whole = docs.select(F.struct(*(keep or ["*"])).alias("document"), F.struct(*[c.alias(n) for n, c in parts.items()])
                        .alias("part"), F.col(text_col).alias("text"))
    counted = measured(whole, "text", count_text, ", ".join(f"{c} long" for c in COUNTS), ["document", "part"])
    counted = stored(counted.select("document.document", "document.part", *COUNTS), "text-counts")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))

    sizes = counted.groupBy("part").agg(F.count_if(~failed).alias("count")).select(
        F.col("part").alias("own_part"), F.when(F.col("count") >= least, F.to_json("part", {"ignoreNullFields": "false"}))
        .otherwise(F.to_json(F.struct("part.lang"))).alias("part"))
    rows = counted.withColumnsRenamed({"part": "own"})
    rows = rows.join(stored(sizes, "parts"), rows["own"].eqNullSafe(F.col("own_part"))).drop("own", "own_part")
    rows = rows.withColumns(dict(zip(_X, _statistics())))
    found = _covariance_determinant(rows.where(~failed).select("part", *_X), share, steps)
    return (rows.join(found, "part", "left").withColumn("distance", F.sqrt(_distance())).withColumn("base_failed", failed)
            .select("document", *COUNTS, "base_failed", "distance",
                    (~F.col("base_failed") & (F.col("distance") <= limit)).alias("kept")))
