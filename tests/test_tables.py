"""Table operators: NULL-safe joins and first/last row per key."""

from hypothesis import given, settings
from hypothesis import strategies as st

from landscore.operators.tables import (first_by_order, last_by_order, null_safe_full_join,
                                        null_safe_join)

KEYS = st.one_of(st.none(), st.integers(0, 3))


def rows(values):
    return sorted(map(tuple, values), key=repr)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(KEYS, st.integers(0, 9)), max_size=12),
       st.lists(st.tuples(KEYS, st.integers(0, 9)), max_size=12))
def test_full_join_forms_agree(spark, left, right):
    a = spark.createDataFrame(left, "k int, v int")
    b = spark.createDataFrame(right, "k int, v int")
    want = rows(null_safe_join(a, b, ["k"], "full").collect())
    assert rows(null_safe_full_join(a, b, ["k"]).collect()) == want
    # Brute force: NULL keys match NULL keys; duplicates multiply.
    pairs = [(x[0], x[1], y[1]) for x in left for y in right if x[0] == y[0]]
    lonly = [(x[0], x[1], None) for x in left if all(x[0] != y[0] for y in right)]
    ronly = [(y[0], None, y[1]) for y in right if all(x[0] != y[0] for x in left)]
    assert want == rows(pairs + lonly + ronly)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.text("ab", max_size=2), st.integers(1, 50),
                          st.integers(0, 9)), min_size=1, max_size=30, unique_by=lambda t: (t[1], t[2])),
       st.integers(1, 6))
def test_first_row_ignores_partitioning(spark, data, parts):
    df = spark.createDataFrame(data, "k int, file string, line long, v int")
    want = {}
    for k, f, line, v in data:
        if k not in want or (f, line) < want[k][:2]:
            want[k] = (f, line, v)
    got = first_by_order(df.repartition(parts), ["k"], ["file", "line"]).collect()
    assert {r.k: (r.file, r.line, r.v) for r in got} == want
    last = last_by_order(df.repartition(parts), ["k"], ["file", "line"]).collect()
    want_last = {}
    for k, f, line, v in data:
        if k not in want_last or (f, line) > want_last[k][:2]:
            want_last[k] = (f, line, v)
    assert {r.k: (r.file, r.line, r.v) for r in last} == want_last
