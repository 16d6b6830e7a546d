"""Searches between two sets of points against distances between all of them."""

import numpy as np
import pytest
from landscore.plans.spatial import nearest_point, within_radius


@pytest.fixture(scope="module", params=[(44.0, -84.0), (0.0, 180.0), (89.99, 0.0)])
def places(request):
    """A dense town with countryside around it, and schools of the same kind, some at one place."""
    lat, lon = request.param
    rng = np.random.default_rng(4)

    def spots(town, country):
        at = np.concatenate([rng.normal(0, 0.01, (town, 2)), rng.uniform(-0.4, 0.4, (country, 2))])
        return np.minimum(lat + at[:, 0], 90.0), (lon + at[:, 1] + 180) % 360 - 180

    schools = [np.append(c, c[:30]) for c in spots(600, 60)]
    return spots(1500, 300), schools


def test_no_others(spark):
    left = spark.createDataFrame([(1, 44.0, -84.0)], "lid long, lat double, lon double")
    none = spark.createDataFrame([], "rid long, lat double, lon double, score double")
    assert nearest_point(left, none).collect() == []
    assert [tuple(r) for r in within_radius(left, none, 500.0, mean_of="score").collect()] == [(1, 0, None)]
