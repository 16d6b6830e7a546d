"""Licence phrases and formatted chats against plain Python over whole tables."""

import hashlib
import json
import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from landscore.llm.chat_format import LAYOUTS, canonical_turns
from landscore.llm.license_scan import PHRASES, find_licenses
from landscore.llm.queries import formatted_chats

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def plain_phrases(text):
    words = WORDS.findall((text or "").translate(UPPER))
    found = [(i, label) for phrase, label in PHRASES.items() for parts in [phrase.split()]
             for i in range(len(words)) if words[i:i + len(parts)] == parts]
    return len(words), sorted(found)


def test_license_phrases_match_plain_version(spark, data_dir):
    stored = spark.read.parquet(os.path.join(data_dir, "odd", "documents.parquet")).select("text")
    # Made-up texts: phrases at borders, repeated, across line breaks, within longer words, and after non-ASCII ones.
    made = ["CC BY NC", "cc-by\nnc cc by nc", "xcc by nc", "cc by ncé", "ÉCLAIR under The MIT-license.", "İ cc by nc",
            "apache license, version 2.0", "under the mit under the mit license", "cc by " * 3 + "nc", "\x00cc\x7fby~nc", "", None,
            "word " * 300000 + "cc by nc"]
    docs = stored.unionAll(spark.createDataFrame([(t,) for t in made], "text string"))
    n = 0
    for r in find_licenses(docs).select("document.text", "n_words", "phrases").collect():
        want = plain_phrases(r["text"])
        assert (r["n_words"], sorted((p["first"], p["label"]) for p in r["phrases"])) == want
        n += len(want[1])
    assert n > 10


@pytest.mark.parametrize("size", ["odd", "sf0.001"])
def test_formatted_chats_match_plain_version(spark, data_dir, size):
    rows = spark.read.parquet(os.path.join(data_dir, size, "conversations.parquet")).select("conv_id", "turn", "role", "text")
    chats = defaultdict(list)
    for r in rows.collect():
        chats[r.conv_id].append((r.turn, r.role, r.text))
    got = {r.conv_id: r for r in formatted_chats(rows).collect()}
    assert got.keys() == chats.keys()
    for chat, turns in chats.items():
        turns.sort(key=lambda t: [(v is not None, v) if v is not None else (False,) for v in t])
        said = [(role or "", text or "") for _, role, text in turns]
        learned = "".join(text for role, text in said if role == "assistant")
        r = got[chat]
        assert r.n_turns == len(said) and r.loss_chars == len(learned)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in said).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


#: Made-up records, one for each layout.
RECORDS = {
    "turns": {"turns": [{"turn": 0, "role": "user", "text": "q"}, {"turn": 1, "role": "assistant", "text": "a"}]},
    "messages": {"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]},
    "from-value": {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]},
    "prompt-completion": {"prompt": "q", "completion": "a"},
    "prompt-response": {"response": "a", "prompt": "q"},
    "question-answer": {"question": "q", "answer": "a"},
    "instruction": {"instruction": "q", "output": "a"},
    "instruction-input": {"instruction": "q", "input": "", "output": "a"},
    None: {"question": "q", "reply": "a"},
}


def test_every_layout_gives_the_same_turns(spark):
    assert RECORDS.keys() - {None} == {x.name for x in LAYOUTS}
    records = spark.createDataFrame([(n, json.dumps(r)) for n, r in RECORDS.items()], "name string, raw string")
    got = canonical_turns(records.withColumn("record", F.parse_json("raw"))).select("name", "layout", "turns").collect()
    assert len(got) == len(RECORDS)
    for r in got:
        assert r["layout"] == r["name"]
        assert r["turns"] is None if r["name"] is None else [tuple(t) for t in r["turns"]] == [("user", "q"), ("assistant", "a")]
