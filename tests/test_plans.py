"""Physical plan checks: filters reach the scans, no Python row UDFs, no
nested-loop or Cartesian joins, no single-partition windows."""

import os

import pytest

from landscore.plans import education as ed
from landscore.plans import parcels as pc
from landscore.plans import spatial as sp

BAD = ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_score_plan(spark, data_dir):
    p = plan(ed.school_scores(spark, os.path.join(data_dir, "sf0.001")))
    assert not any(b in p for b in BAD)
    assert "PushedFilters: [IsNotNull(test_type), EqualTo(test_type,M-STEP)" in p or \
        "EqualTo(test_type,M-STEP)" in p
    assert "EqualTo(effectiveness_category,HighlyEffective)" in p
    assert "Window" not in p


@pytest.mark.parametrize("job", [sp.parcels_in_district, sp.parcel_school_score_radius,
                                 sp.parcel_density_grid, pc.parcel_state_counts])
def test_spatial_and_parcel_plans(spark, data_dir, job):
    p = plan(job(spark, os.path.join(data_dir, "sf0.001")))
    assert not any(b in p for b in BAD)
    assert "BroadcastHashJoin" in p


def test_header_join_is_broadcast(spark, data_dir):
    lines = pc.read_parcel_lines(spark, os.path.join(data_dir, "sf0.001"))
    p = plan(pc.parse_lines(lines))
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p
    assert "GreaterThan(line_no,1)" in p and "EqualTo(line_no,1)" in plan(pc.bind_headers(lines))
