"""Ranked search against a plain version that scores every document for every query."""

import math
import random
import re
from collections import Counter

from landscore.llm import ranked_search
from landscore.llm.ranked_search import rank_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, k):
    bags = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_words = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    holders = Counter(w for _, b in bags for w in b)
    found = []
    for item, text in items:
        scores = []
        for doc_id, bag in bags:
            damp = 25 + 75 * bag.total() * n_docs // max(1, n_words)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[w] + 1)))
                        * (10**9 * bag[w] // (1000 * bag[w] + 8 * damp)) for w in terms(text))
            if score > 0:
                scores.append((-score, doc_id is not None, doc_id or 0, doc_id))
        found += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:k], 1)]
    return found


def test_ranks_match_plain_version(spark, monkeypatch):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(30)] + ["Éa", "éa", "THE"]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([1, 3, 40])))) for i in range(300)]
    # Many copies, the same bag in another order, repeated rows, and texts without words.
    docs += [(1000 - i, "w1 w2, W1!") for i in range(50)] + [(2000, "w2 w1 w1"), (2000, "w2 w1 w1"), (None, "w1 w2 w1"),
                                                           (3000, None), (3001, ""), (3002, " .,; "), (3003, "w5 " * 300_000)]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([1, 5, 20])))) for i in range(20)]
    items += [(50, "w1 w2"), (51, None), (52, "unknown"), (53, "w5 w5 the")]
    left = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, n int").repartition(5)
    right = spark.createDataFrame(items, "item_id long, text string")
    want = Counter(plain(docs, items, 10))
    assert Counter(map(tuple, rank_documents(left, right).collect())) == want
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 400)
    monkeypatch.setattr(ranked_search, "_CELLS", 1000)
    assert Counter(map(tuple, rank_documents(left, right).collect())) == want


def test_empty_tables(spark):
    docs, none = (spark.createDataFrame(r, "doc_id long, text string") for r in ([(1, "a b")], []))
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert rank_documents(none, items).collect() == [] and rank_documents(docs, items.where("false")).collect() == []
    assert rank_documents(docs.where("false").unionAll(spark.createDataFrame([(1, None)], docs.schema)), items).collect() == []
