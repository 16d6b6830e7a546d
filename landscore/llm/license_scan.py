"""Finds licences and rights statements in documents.

An automaton over all keywords reads each text once; only the rules whose
keyword occurs run their expression. Where detections overlap, one that lies
within the words of an earlier rule's detection is dropped.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from functools import cached_property
from itertools import accumulate

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from landscore.llm.license_rules import RULES
from landscore.llm.rowwise import measured
from landscore.llm.words import ALNUM

#: Phrases whose every place is reported, and their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if ALNUM[b] else 32 for b in range(256))
_DETECTION = pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("certainty", pa.float64())])
RESULT = ("n_words long, phrases array<struct<label: string, first: long, last: long, certainty: double>>, "
          "detections array<struct<label: string, first: long, last: long, certainty: double>>, score double")


def _letters(text: str) -> str:
    """The UTF-8 bytes of a text as one character each, as the folded texts have them."""
    return text.encode().decode("latin-1")


class _Places:
    """Numbers of the words that begin at given characters, counted on from the last one asked for."""

    def __init__(self, folded: str) -> None:
        self.folded, self.at, self.count = folded, 0, 0

    def word(self, start: int) -> int:
        if start < self.at:
            self.at = self.count = 0
        self.count += self.folded.count(" ", self.at, start)
        self.at = start
        return self.count - 1


class Scanner:
    """Ordered rules (label, certainty, keyword, expression) and phrases, applied to texts."""

    def __init__(self, rules: str = RULES, phrases: dict[str, str] = PHRASES) -> None:
        self.rules = [tuple(part.strip() for part in line.split("|", 3)) for line in rules.strip().splitlines()]
        self.phrases = phrases

    @cached_property
    def expressions(self) -> list[re.Pattern]:
        return [re.compile(f"(?<= )(?:{_letters(r[3])})(?= )") for r in self.rules]

    @cached_property
    def keywords(self) -> ahocorasick.Automaton:
        """Finds a keyword and names what it stands for: rule numbers, or a phrase."""
        wanted: dict[str, list] = {}
        for number, (_, _, keyword, _) in enumerate(self.rules):
            wanted.setdefault(" " + _letters(keyword), []).append(number)
        for phrase in self.phrases:
            wanted.setdefault(f" {phrase} ", []).append(phrase)
        automaton = ahocorasick.Automaton()
        for keyword, users in wanted.items():
            automaton.add_word(keyword, users)
        automaton.make_automaton()
        return automaton

    def __getstate__(self) -> dict:
        return {"rules": self.rules, "phrases": self.phrases}

    def scan(self, text: bytes) -> tuple[int, list[tuple], list[tuple], float]:
        """Number of words, phrases found, detections kept, and certainty that there is a licence."""
        words = text.translate(_FOLD).split()
        folded = (b" " + b" ".join(words) + b" ").decode("latin-1")
        due, phrases, place = set(), [], _Places(folded)
        for end, users in self.keywords.iter(folded):
            for user in users:
                if isinstance(user, int):
                    due.add(user)
                else:
                    first = place.word(end - len(user))
                    phrases.append((self.phrases[user], first, first + user.count(" "), 1.0))
        kept: list[tuple] = []
        for number in sorted(due):
            label, certainty, _, _ = self.rules[number]
            kept.sort(key=lambda k: k[1])
            firsts, lasts = [k[1] for k in kept], list(accumulate((k[2] for k in kept), max))
            for match in self.expressions[number].finditer(folded):
                first = place.word(match.start())
                last = first + match[0].count(" ")
                before = bisect_right(firsts, first) - 1
                if before < 0 or lasts[before] < last:
                    kept.append((label, first, last, float(certainty)))
        doubt = 1.0
        for _, _, _, certainty in kept or phrases:
            doubt *= 1 - certainty
        return len(words), sorted(phrases, key=lambda p: p[1]), sorted(kept, key=lambda k: k[1]), 1 - doubt


def find_licenses(docs: DataFrame, keep: list[str] | None = None, text_col: str = "text",
                  scanner: Scanner | None = None) -> DataFrame:
    """Licence phrases and rule detections of each document.

    Words are runs of letters, digits and non-ASCII characters, without regard
    to the case of A-Z. ``first`` and ``last`` count them from 0.

    Returns ``document`` (a struct of the columns ``keep``, all by default),
    ``n_words``, ``phrases`` (every place of a fixed phrase), ``detections``
    (rule matches left after overlaps are resolved; of two equally placed ones
    the earlier rule's) and ``score`` (0 to 1, the certainty that the document
    states a licence). A NULL or empty text has no words and a score of 0.
    """
    scanner = scanner or Scanner()

    def measure(column: pa.Array) -> dict[str, pa.Array]:
        found = [scanner.scan(t.as_buffer().to_pybytes()) for t in column]
        n, phrases, detections, score = zip(*found)
        names = [f.name for f in _DETECTION]
        lists = [pa.array([[dict(zip(names, d)) for d in row] for row in rows], pa.list_(_DETECTION))
                 for rows in (phrases, detections)]
        return {"n_words": pa.array(n, pa.int64()), "phrases": lists[0], "detections": lists[1],
                "score": pa.array(score, pa.float64())}

    return measured(docs, text_col, measure, RESULT, keep)
