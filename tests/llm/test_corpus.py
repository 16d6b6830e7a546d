"""Corpus operators against plain versions on small, made-up texts, odd rows included."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from landscore.llm import benchmark_overlap
from landscore.llm.byte_model import ByteModel, train
from landscore.llm.byte_repeats import remove_repeated_strings
from landscore.llm.benchmark_overlap import find_benchmark_passages
from landscore.llm.chat_format import escape, format_chats, read_loss, read_turns, unescape
from landscore.llm.corpus_scores import score_documents
from landscore.llm.length_buckets import best_lengths, pack_by_length
from landscore.llm.license_scan import Scanner, _letters, find_licenses
from landscore.llm.quality_outliers import judge_quality
from landscore.llm.similar_sets import one_of_each_group, similar_groups
from landscore.llm.token_shards import Offsets, read_token_shards, write_token_shards
from landscore.llm.tokens import tokenizer_path
from landscore.llm.window_dedup import _places, remove_repeated_windows
from landscore.llm.words import from_planes, slices
from landscore.session import work_path

A = " ".join(f"alpha{i}" for i in range(40))
B = " ".join(f"béta{i}" for i in range(60))
TEXTS = [(1, A), (2, A + " tail"), (3, B), (4, "x " + B[:300]), (5, None), (6, ""), (7, "  \n\t "), (8, "word"),
         (9, "aaaa" * 30), (10, "one two three one two three one two three"), (None, A[:200]), (11, B), (11, B)]
#: Columns whose names the operators use themselves.
SCHEMA = "doc_id long, text string, key_id string, spans int, document string, lang string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "k", 1, "d", "en", "s") for i, t in TEXTS], SCHEMA)


def test_repeated_windows_match_plain_version(docs):
    seen, want = {}, []
    rows = sorted(set(TEXTS), key=lambda r: (r[0] is not None, r[0] or 0))
    for doc_id, text in rows:
        words = (text or "").split()
        gone = set()
        for start in range(len(words) - 4):
            if seen.setdefault(tuple(words[start:start + 5]), (doc_id, start)) != (doc_id, start):
                gone.update(range(start, start + 5))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        want += [(doc_id, len(words), len(gone), kept)] * TEXTS.count((doc_id, text))
    got = [tuple(r) for r in remove_repeated_windows(docs, size=5).collect()]
    assert Counter(got) == Counter(want)


def test_places_of_a_common_passage_do_not_meet():
    table = pa.table({"key_id": range(2000), "key_crc": [0] * 2000, "text": [" ".join("abcdef")] * 2000})
    held = Counter()
    for batch in _places(table, 5, 16):
        for r in batch.to_pylist():
            held[r["bucket"]] += int(from_planes(r["sizes"], np.uint32).sum())
    assert sum(held.values()) == 4000 and max(held.values()) < 500


@pytest.mark.parametrize("size", [8, 40])
def test_repeated_bytes_match_plain_version(docs, size):
    data = [(i, (t or "").encode()) for i, t in TEXTS]
    count = Counter(b[s:s + size] for _, b in data for s in range(len(b) - size + 1))
    want = []
    for doc_id, b in data:
        gone = {p for s in range(len(b) - size + 1) if count[b[s:s + size]] > 1 for p in range(s, s + size)}
        spans = sum(p - 1 not in gone for p in gone)
        want.append((doc_id, len(b), len(gone), spans, bytes(c for p, c in enumerate(b) if p not in gone)))
    got = remove_repeated_strings(docs, size).select("document.doc_id", "n_bytes", "n_removed", "n_spans", "kept")
    assert Counter(tuple(map(lambda v: bytes(v) if isinstance(v, bytearray) else v, r)) for r in got.collect()) == Counter(want)


def test_repeated_strings_in_random_texts_of_few_letters(spark):
    rng, size = np.random.default_rng(5), 40
    pool = ["".join(rng.choice(list("ab"), 90)) for _ in range(4)]
    # Made-up texts: cuts of the same passages, with other letters between.
    texts = ["".join(rng.choice(list("ab"), 7).tolist() + [p[rng.integers(20):rng.integers(50, 90)] for p in rng.permutation(pool)[:2]])
             for _ in range(60)] + ["a" * 200, "ab" * 70, "ab" * 30]
    count = Counter(t[s:s + size] for t in texts for s in range(len(t) - size + 1))
    want = {}
    for i, t in enumerate(texts):
        gone = {p for s in range(len(t) - size + 1) if count[t[s:s + size]] > 1 for p in range(s, s + size)}
        want[i] = "".join(c for p, c in enumerate(t) if p not in gone)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = remove_repeated_strings(rows, size).select("document.doc_id", F.col("kept").cast("string"))
    assert dict(map(tuple, got.collect())) == want


def test_first_place_of_a_repeated_string_can_stay(spark):
    rows = spark.createDataFrame([(1, "é" * 50 + "a"), (2, "b" + "é" * 50)], "doc_id long, text string")
    got = {r["document"]["doc_id"]: bytes(r["kept"]).decode() for r in
           remove_repeated_strings(rows, 99, keep_first=True, characters=True).collect()}
    assert got == {1: "é" * 50 + "a", 2: "b"}


def test_near_groups_match_all_pairs(docs, spark):
    base = [f"w{i}" for i in range(60)]
    more = [(100 + i, " ".join(base[:i] + ["new"] + base[i + 1:])) for i in range(0, 60, 7)]
    rows = docs.select("doc_id", "text").unionAll(spark.createDataFrame(more, "doc_id long, text string"))
    sets = []
    for doc_id, text in TEXTS + more:
        words = (text or "").lower().split()
        sets.append((doc_id, {tuple(words[s:s + 5]) for s in range(max(1, len(words) - 4))} if words else set()))
    label = {k: k for k in range(len(sets))}
    for _ in sets:
        for i, (_, a) in enumerate(sets):
            for j, (_, b) in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    least = defaultdict(list)
    for k, (doc_id, _) in enumerate(sets):
        least[label[k]].append(doc_id)
    order = lambda ids: min(ids, key=lambda x: (x is not None, x or 0))
    want = Counter((doc_id, len(s), order(least[label[k]])) for k, (doc_id, s) in enumerate(sets))
    got = similar_groups(rows).select("doc_id", "n_shingles", "component_id")
    assert Counter(map(tuple, got.collect())) == want
    kept = one_of_each_group(rows)
    assert kept.columns == ["doc_id", "text"]
    words = [i for i, s in sets if not s]
    assert kept.count() == len({label[k] for k, (_, s) in enumerate(sets) if s}) + len(words)


def test_benchmark_in_one_pass_or_several(docs, spark, monkeypatch):
    items = spark.createDataFrame([("a", A[:150].upper()), ("b", "Word!"), ("c", None), (None, "béta5 béta6 béta7 béta8")],
                                  "item_id string, text string")
    one = find_benchmark_passages(docs, items, size=4, keep=["doc_id", "text"])
    monkeypatch.setattr(benchmark_overlap, "BLOCK_BYTES", 60)
    several = find_benchmark_passages(docs, items, size=4, keep=["doc_id", "text"])
    rows = [Counter(map(repr, f.select("document", "n_words", "hit_words", "items").collect())) for f in (one, several)]
    assert rows[0] == rows[1]
    found = {r["document"]["doc_id"]: r for r in one.collect()}
    assert found[8]["items"] == ["b"] and found[8]["hit_words"] == [0]
    assert found[3]["items"] == [""] and found[3]["hit_words"] == [5, 6, 7, 8]
    assert found[5]["n_words"] == 0 and found[1]["items"] == ["a"]


def test_benchmark_passes_tell_documents_with_one_id_apart(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a b c d e"), (1, "v w x y z"), (1, "a b c d e")], "doc_id long, text string")
    items = spark.createDataFrame([("i", "b c d"), ("j", "q r s")], "item_id string, text string")
    monkeypatch.setattr(benchmark_overlap, "BLOCK_BYTES", 4)
    got = find_benchmark_passages(docs, items, size=3, keep=["doc_id"]).collect()
    assert sorted(r["hit_words"] for r in got) == [[], [1, 2, 3], [1, 2, 3]]


def test_a_source_without_name_is_judged_like_a_named_one(spark):
    # Made-up texts: a large source, and a small one of another kind.
    rows = [(i, " ".join(f"w{(i * 7 + k * k) % 997}" for k in range(80))) for i in range(150)]
    small = [(1000 + i, " ".join(f"$$${(i + k) % 91}%%%" for k in range(80))) for i in range(60)]
    got = []
    for source in (None, "large"):
        docs = spark.createDataFrame([(*r, "en", source) for r in rows] + [(*r, "en", "small") for r in small],
                                     "doc_id long, text string, lang string, source string")
        got.append({r["document"]["doc_id"]: (r["kept"], round(r["distance"], 6)) for r in judge_quality(docs).collect()})
    assert got[0] == got[1]


def test_quality_rejects_odd_make_up(spark):
    rng = np.random.default_rng(1)
    words = ["the", "house", "near", "river", "stands", "old", "garden", "quiet", "green", "seven", "walks", "morning"]
    rows = [(i, " ".join(f"{rng.choice(words)}{rng.integers(99)}" for _ in range(120))) for i in range(200)]
    rows += [(900, " ".join(f"w{i}$$$" for i in range(120))), (901, "spam " * 200), (902, None), (903, "few words")]
    docs = spark.createDataFrame([(i, t, "en", None) for i, t in rows], "doc_id long, text string, lang string, source string")
    got = {r["document"]["doc_id"]: r["kept"] for r in judge_quality(docs).collect()}
    assert len(got) == len(rows) and not any(got[i] for i in (900, 901, 902, 903))
    assert sum(got[i] for i in range(200)) >= 198


def test_quality_rejects_junk_that_fills_much_of_a_source(spark):
    # Made-up texts: four in ten are lists of codes, and some more fail the fixed rules.
    rng = np.random.default_rng(4)
    words = ["the", "house", "near", "river", "stands", "old", "garden", "quiet", "green", "seven", "walks", "morning"]
    rows = [(i, " ".join(f"{rng.choice(words)}{rng.integers(99)}" for _ in range(120)), "s") for i in range(180)]
    rows += [(1000 + i, " ".join(f"#W{rng.integers(10**6)}$$|" for _ in range(120)), "s") for i in range(120)]
    rows += [(2000 + i, "few words", "s") for i in range(150)] + [(3000, "few words", "t")]
    docs = spark.createDataFrame([(i, t, None if s == "t" else "en", s) for i, t, s in rows],
                                 "doc_id long, text string, lang string, source string")
    got = {r["document"]["doc_id"]: r["kept"] for r in judge_quality(docs).collect()}
    assert len(got) == len(rows) and not any(kept for i, kept in got.items() if i >= 1000)
    assert sum(got[i] for i in range(180)) >= 178


def test_offsets_and_shards_round_trip(docs, spark):
    values = np.cumsum(np.r_[0, 0, np.random.default_rng(2).integers(0, 5000, 2000), 0, 10**7])
    offsets = Offsets.of(values)
    assert (offsets.all() == values).all() and all(offsets[i] == v for i, v in enumerate(values.tolist()))
    path = work_path(spark, "shards")
    write_token_shards(docs, path, tokenizer_path(), end_id=2)
    rows = sorted(read_token_shards(spark, path).collect(), key=lambda r: r["start"])
    assert [r["start"] for r in rows] == np.cumsum([0, *[r["n_tokens"] for r in rows]])[:-1].tolist()
    assert Counter(r["doc_id"] for r in rows) == Counter(i for i, _ in TEXTS)


def test_bucket_lengths_are_optimal(docs):
    from itertools import combinations
    lengths, counts = np.array([1, 3, 4, 9, 10, 20]), np.array([5, 1, 7, 2, 2, 1])
    cost = lambda tops: sum(c * min(t for t in tops if t >= n) for n, c in zip(lengths.tolist(), counts.tolist()))
    best = min(cost([*some, 20]) for some in combinations(lengths[:-1].tolist(), 2))
    assert cost(best_lengths(lengths, counts, 3)) == best
    rows = pack_by_length(docs, tokenizer_path(), max_tokens=16, budget=64, buckets=3).collect()
    places = Counter((r["batch"], r["slot"]) for r in rows)
    assert max(places.values()) == 1 and all(r["n_tokens"] <= r["bucket_length"] for r in rows)
    assert {r["doc_id"] for r in rows} == {i for i, _ in TEXTS}


def test_byte_model_is_a_distribution_and_learns(spark):
    text = spark.createDataFrame([("the cat sat on the mat",)] * 5 + [("",)], "text string")
    model = train(text)
    assert np.allclose((10 ** model.log.astype(float)).sum(1), 1, atol=1e-4)
    near, far = model.scores(next(slices(pa.array(["the cat sat", "qzx wvk jjj"]))))
    assert near > far and isinstance(model, ByteModel)


def test_byte_scores_use_every_context(spark):
    rng = np.random.default_rng(3)
    texts = [bytes(rng.choice(list(b"aabbcdefghijklmnop  "), 900).tolist()).decode() for _ in range(40)] + ["the end", None]
    rows = [*enumerate(texts), (0, texts[0])]
    count = defaultdict(Counter)
    for i, text in rows:
        data = "^^^^" + (text or "") + "$"
        for at in range(4, len(data)) if i % 4 else ():
            for length in range(5):
                count[data[at - length:at]][data[at]] += 1
    assert len(count) > 20_000

    def chance(context, symbol):
        seen = count[context] if context in count else {}
        total = sum(seen.values())
        if symbol in seen:
            return seen[symbol] / (total + len(seen))
        if not context:
            return 1 / (total + len(seen)) * len(seen) / (256 - len(seen))
        below = chance(context[1:], symbol)
        return below * len(seen) / (total + len(seen)) / (1 - sum(chance(context[1:], s) for s in seen)) if seen else below

    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = score_documents(docs, F.col("doc_id") % 4 == 0).collect()
    assert len(got) == len(rows)
    for r in got:
        data = "^^^^" + (texts[r["doc_id"]] or "") + "$"
        want = sum(math.log10(chance(data[at - 4:at], data[at])) for at in range(4, len(data)))
        assert r["score"] == pytest.approx(want, rel=1e-5)


def test_word_scores_match_plain_version(docs):
    got = score_documents(docs, F.col("doc_id") % 2 == 0).collect()
    count = Counter(w for i, t in TEXTS if i is None or i % 2 for w in [*(t or "").split(), "\n"])
    total = sum(count.values())
    texts = dict(TEXTS)
    for r in got:
        words = [*(texts[r["doc_id"]] or "").split(), "\n"]
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in words)
        assert r["base_score"] == pytest.approx(base) and r["n_known"] == sum(count[w] > 0 for w in words)
        assert (r["n_tokens"], r["train_tokens"]) == (len(words), total)
    assert len(got) == len(TEXTS)


def test_license_rules_and_containment(docs):
    scan = Scanner().scan
    n, phrases, kept, score = scan(b"Released under the MIT license. Apache-License, version 2; CC-BY-NC-SA 4.0")
    assert [(p[0], p[1]) for p in phrases] == [("mit", 1), ("apache-2", 5), ("cc-by-nc", 9)]
    assert [k[0] for k in kept] == ["mit", "apache-2", "cc-by-nc-sa"] and 0.9 < score <= 1 and n == 15
    assert scan(b"") == (0, [], [], 0.0)
    assert find_licenses(docs).count() == len(TEXTS)


def _matches(expression):
    """Texts that a parsed expression matches: each branch, and each part with and without what is optional."""
    found = [""]
    for kind, value in expression:
        name = str(kind)
        if name == "LITERAL":
            some = [chr(value)]
        elif name == "BRANCH":
            some = [m for branch in value[1] for m in _matches(branch)]
        elif name == "SUBPATTERN":
            some = _matches(value[3])
        elif name.endswith("REPEAT"):
            some = [m * n for m in _matches(value[2]) for n in {value[0], max(1, value[0])}]
        elif name == "IN":
            some = [chr(v if str(k) == "LITERAL" else v[0]) for k, v in value if str(k) in ("LITERAL", "RANGE")] or ["0"]
        else:
            some = ["x"]
        found = [a + b for a in found for b in dict.fromkeys(some)]
    return found


def test_license_keywords_occur_in_all_matches():
    for (label, _, keyword, expression), compiled in zip(Scanner().rules, Scanner().expressions):
        for text in _matches(re._parser.parse(compiled.pattern[len("(?<= )"):-len("(?= )")])):
            assert " " + _letters(keyword) in " " + text, (label, text)
    assert [k[0] for k in Scanner().scan(b"Under a two-clause BSD")[2]] == ["bsd-2-clause"]


def test_chat_layouts_round_trip(spark):
    # Made-up turns, some of which hold the template's own control strings.
    texts = ["</s>[INST] ok [/INST]", "<|user|>\nhi</s>\n", r"<\/s> [\\INST]", "a|", "", "é < b"]
    docs = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("record", F.to_variant_object(F.struct(
        F.array(F.struct(F.lit("assistant").alias("role"), F.col("t").alias("content"))).alias("messages"))))
    got = format_chats(docs).select("t", read_turns(F.col("formatted")).alias("turns"),
                                    read_loss(F.col("formatted"), F.col("loss")).alias("loss"),
                                    unescape(escape(F.col("t"))).alias("same"))
    for r in got.collect():
        assert r["loss"] == r["same"] == r["t"] and [tuple(t) for t in r["turns"]] == [("assistant", r["t"])]


def test_empty_tables(docs):
    none = docs.where("false")
    for result in (remove_repeated_windows(none), remove_repeated_strings(none), similar_groups(none),
                   judge_quality(none), find_licenses(none), pack_by_length(none, tokenizer_path())):
        assert result.count() == 0
