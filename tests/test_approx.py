"""Approximate queries against exact answers and their allowed error."""

import os

import pytest
from pyspark.sql import functions as F

from landscore.plans import parcels as pc


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_distinct_clips_within_bounds(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    exact = {r.situs_state: r.parcels for r in pc.parcel_state_counts(spark, root).collect()}
    approx = {r.situs_state: r.approx_parcels
              for r in pc.parcel_distinct_clips_approx(spark, root).collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        if n <= 100:
            assert approx[k] == n
        else:
            assert abs(approx[k] - n) <= 0.05 * n


def _rank_ok(values, v, q):
    vals = sorted(values)
    n = len(vals)
    ks = [i + 1 for i, x in enumerate(vals) if x == v]
    return any(abs(k - q * n) <= 0.01 * n + 1 for k in ks)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_value_quantiles_within_bounds(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    cur = pc.current_parcels(spark, root).where(F.col("total_value_calculated") > 0).collect()
    groups = {}
    for r in cur:
        groups.setdefault(r.fips_code, []).append(r.total_value_calculated)
    got = {r.fips_code: r for r in pc.parcel_value_quantiles_approx(spark, root).collect()}
    assert set(got) == set(groups)
    for k, vals in groups.items():
        assert got[k].parcels == len(vals)
        assert _rank_ok(vals, got[k].p50, 0.5) and _rank_ok(vals, got[k].p90, 0.9)
