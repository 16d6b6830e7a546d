"""Value index, suppressed cells, near names and simplified borders against plain versions."""

import math
import os
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from landscore.operators.near_text import near_pairs
from landscore.plans.districts import district_borders_simplified, read_shapes
from landscore.plans.value_index import fit_levels, month_links, parcel_value_index


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_texts_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    texts = {"", "a", "ab", "ba", "abc", "é😀x", "e😀x", "xyz", "a" * 20, "a" * 22, "a" * 23}
    texts |= {"".join(rng.choice(list("abé"), rng.integers(1, 9))) for _ in range(150)}
    rows = [(g, t) for g in (1, 2) for t in texts if g == 1 or len(t) < 5]
    got = near_pairs(spark.createDataFrame(rows, "g long, t string"), "g", "t").collect()
    want = {(g, *sorted((a, b), key=str.encode), edit_distance(a, b)) for (g, a), (h, b) in combinations(rows, 2)
            if g == h and edit_distance(a, b) <= 2}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_index_levels_are_least_squares():
    rng = np.random.default_rng(4)
    a, b = rng.integers(0, 6, 80), rng.integers(0, 6, 80)
    a, b = np.minimum(a, b)[a != b], np.maximum(a, b)[a != b]
    ratio = rng.normal(0, 1, len(a))
    design = np.zeros((len(a), 6))
    design[np.arange(len(a)), b], design[np.arange(len(a)), a] = 1, -1
    want = np.append(0, np.linalg.lstsq(design[:, 1:], ratio, rcond=None)[0])
    months = [f"m{i}" for i in range(8)]
    got = fit_levels(months, np.append(a, 6), np.append(b, 7), np.ones(len(a) + 1), np.append(ratio, 1.0))
    assert np.allclose(got[:6], want) and np.isnan(got[6:]).all()


def test_links_skip_listings_without_value(spark):
    rows = [(1, "2020-01-05", 100.0), (1, "2020-01-20", 200.0), (1, "2020-03-01", None), (1, "2020-04-01", 400.0), (2, "2020-01-01", 5.0)]
    rows = spark.createDataFrame(rows, "clip long, day string, total_value_calculated double").withColumn("extracted_at", F.to_timestamp("day"))
    (got,) = month_links(rows).collect()
    assert (got.month_a, got.month_b) == ("2020-01", "2020-04") and math.isclose(got.log_ratio, math.log(2))


def test_index_starts_at_100(spark, data_dir):
    rows = parcel_value_index(spark, os.path.join(data_dir, "sf0.001")).collect()
    first = {}
    for r in sorted(rows, key=lambda r: r.month):
        first.setdefault(r.fips_code, r.value_index)
    assert rows and all(math.isclose(v, 100) for v in first.values())


def square(x, y, side, step):
    corners = [(x, y), (x, y + side), (x + side, y + side), (x + side, y), (x, y)]
    ring = []
    for (ax, ay), (bx, by) in zip(corners, corners[1:]):
        ring += [(ax + (bx - ax) * i / step, ay + (by - ay) * i / step) for i in range(step)]
    # A border that wavers, by a rule that both neighbours share.
    return [{"x": a + 30 * math.sin(b), "y": b + 30 * math.sin(a)} for a, b in ring + ring[:1]]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_simplified_district_borders_have_no_gaps(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    before = {r.objectid: r.geometry for r in read_shapes(spark, root).collect()}
    after = {r.objectid: r.geometry for r in district_borders_simplified(spark, root).collect()}
    assert before.keys() == after.keys()
    assert sum(len(r) for g in after.values() for p in g or () for r in p) < sum(len(r) for g in before.values() for p in g or () for r in p)
    for key, geometry in after.items():
        assert (geometry is None) == (before[key] is None)
        assert {tuple(p) for g in geometry or () for r in g for p in r} <= {tuple(p) for g in before[key] or () for r in g for p in r}
