"""Personal data against plain expressions, and identifiers that only their context gives away."""

import re

import pytest

from landscore.llm.personal_data import find_forms, find_personal_data

FORMS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def is_valid(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        doubled = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def plain(text):
    return [(k, *m.span()) for k, form in FORMS.items() for m in re.finditer(form, text) if is_valid(k, m[0])]


# All addresses and numbers here are made up for the test.
ODD = ["a@b.c@d.e a@b.c_d@e.f @x.y a@b a@b.c..d", "1.2.3.4.5.6.7.8 999.1.2.3 0001.2.3.4 1.2.3", "4111 1111 1111 1111 2",
       "4111-1111-1111-1111, 4111 1111 1111 1112", "+1 (323) 555-9830. +12 +123 456 78 ( +", "+1+2 3456789 0", "", "@", "+", "9" * 50]


@pytest.mark.parametrize("text", ODD)
def test_known_forms_match_plain_expressions(text):
    assert find_forms(text.encode()) == plain(text)


def test_long_runs_take_linear_time():
    for part in ("a", "1", "@", "+1 ", "1.", "a@", "1 "):
        find_forms(part.encode() * (2_000_000 // len(part)))


def test_contexts_lead_to_unseen_identifiers(spark):
    # Made-up texts. "reach me" stands before phone numbers, then also before numbers of another form.
    texts = [f"Hello ünd reach me +1 (323) 555-98{i} soon" for i in range(10, 16)]
    texts += ["You can reach me (323 5550192) today", "Then reach me 323-5550193 or", "My desk line 323-5550193 rings",
              "My desk line 323-5550192 rings", "My desk line +1 (323) 555-9810 rings", "So desk line 77-12345 too"]
    texts += ["the year 2019 was", "the year 2020 was", "the year 1.2.3.4 was", None, "", "12345"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, row string")
    rows = find_personal_data(docs, support=3).collect()
    assert len(rows) == len(texts) and rows[0]["document"]["row"] == "x"
    found = {}
    for r in rows:
        text = r["document"]["text"] or ""
        assert [tuple(s) for s in r["spans"]] == plain(text)
        found[r["document"]["doc_id"]] = [(s["kind"], text[s["start"]:s["end"]]) for s in r["learned"]]
    assert found[6] == [("phone", "323 5550192")] and found[7] == [("phone", "323-5550193")]
    # "desk line" is trusted only once those two are known.
    assert found[11] == [("phone", "77-12345")]
    assert not any(found[i] for i in range(12, 18))
    assert not any(r["learned"] for r in find_personal_data(docs, support=3, rounds=1).where("document.doc_id = 11").collect())


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert find_personal_data(docs).collect() == []
