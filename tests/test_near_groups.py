"""Border parcels: the cell search finds what comparing all pairs finds."""

import os

import numpy as np
import pytest
from landscore.plans.districts import district_adjacency
from landscore.plans.spatial import mi_parcel_points, parcel_with_district_score, within_radius


def test_radius_search_across_the_date_line(spark):
    left = spark.createDataFrame([(1, 10.0, 179.999), (2, 10.0, 180.0), (3, 10.0, 0.0)], "lid long, lat double, lon double")
    right = spark.createDataFrame([(7, 10.0, -179.999), (8, 90.0, 0.0)], "rid long, lat double, lon double")
    assert {(r.lid, r.rid) for r in within_radius(left, right, 500.0).collect()} == {(1, 7), (2, 7)}
