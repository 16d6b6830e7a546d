"""A box of a map holds the right rows and touches few row groups."""

import os

import numpy as np
import pyarrow.parquet as pq

from landscore.plans.parcel_map import parcel_map_view
from landscore.plans.parcels import current_parcels
from landscore.sources.map_layout import read_box, write_for_maps


def test_box_reads_few_row_groups(spark, tmp_path):
    rng = np.random.default_rng(2)
    at = np.concatenate([rng.uniform((41, -90), (47, -82), (30000, 2)), np.full((3000, 2), (42.5, -83.5))])
    rows = [(i, float(y), float(x), "p") for i, (y, x) in enumerate(at)] + [(-1, None, -83.0, None), (-2, None, None, "at")]
    points = spark.createDataFrame(rows, "id long, lat double, lon double, at string")
    path = str(tmp_path / "points")
    write_for_maps(points, path, "lat", "lon", group_bytes=20000)
    box = (42.0, 42.6, -84.0, -83.4)
    got = {r.id for r in read_box(spark, path, "lat", "lon", box).collect()}
    assert got == {i for i, y, x, _ in rows if y and x and box[0] <= y <= box[1] and box[2] <= x <= box[3]} and len(got) > 3000
    assert sorted(map(tuple, spark.read.parquet(path).collect()), key=repr) == sorted(rows, key=repr)

    met = total = 0
    for name in os.listdir(path):
        if name.endswith(".parquet"):
            meta = pq.ParquetFile(os.path.join(path, name)).metadata
            for group in map(meta.row_group, range(meta.num_row_groups)):
                lat, lon = group.column(1).statistics, group.column(2).statistics
                total += 1
                met += (lat.has_min_max and lat.min <= box[1] and lat.max >= box[0] and lon.min <= box[3] and lon.max >= box[2])
    assert total > 20 and met < total / 3


def test_map_view_of_parcels(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    box = (42.0, 43.0, -85.0, -83.0)
    got = parcel_map_view(spark, root, box)
    want = current_parcels(spark, root).where(
        "block_level_latitude between 42 and 43 and block_level_longitude between -85 and -83").select(*got.columns)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    scan = got._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert "GreaterThanOrEqual(block_level_latitude,42.0)" in scan.metadata().apply("PushedFilters")
