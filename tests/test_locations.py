import os

import pytest

from landscore.plans import locations as lc
from landscore.plans import locations_sql as sql

from .compare import assert_same, duck

CASES = [
    (lc.school_locations_from_responses, sql.SCHOOL_LOCATIONS_FROM_RESPONSES_SQL),
    (lc.school_location_dedup, sql.SCHOOL_LOCATION_DEDUP_SQL),
    (lc.tile_feature_counts, sql.TILE_FEATURE_COUNTS_SQL),
    (lc.response_attribute_keys, sql.RESPONSE_ATTRIBUTE_KEYS_SQL),
    (lc.tiles_to_refetch, sql.TILES_TO_REFETCH_SQL),
    (lc.tile_response_errors, sql.TILE_RESPONSE_ERRORS_SQL),
    (lc.tile_grid, sql.TILE_GRID_SQL),
    (lc.school_locations_from_directory, sql.SCHOOL_LOCATIONS_FROM_DIRECTORY_SQL),
    (lc.school_directory_latest, sql.SCHOOL_DIRECTORY_LATEST_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, scale, job, query):
    root = os.path.join(data_dir, scale)
    assert_same(job(spark, root), duck(root), query)


def test_directory_snapshots_merge(spark, data_dir):
    from pyspark.sql import functions as F
    root = os.path.join(data_dir, "odd")
    d = lc.read_table(spark, root, "school_directory")
    once = lc.merge_directory(None, d).collect()
    first = lc.merge_directory(None, d.where(F.col("objectid") % 2 == 0))
    both = lc.merge_directory(first, d.where(F.col("objectid") % 2 == 1)).collect()
    key = lambda r: r.entitycd
    assert sorted(map(tuple, once), key=repr) == sorted(map(tuple, both), key=repr)


def test_scores_csv_output(spark, data_dir, tmp_path):
    from landscore.plans import education as ed
    root = os.path.join(data_dir, "sf0.001")
    back = ed.school_scores(spark, root, csv_path=str(tmp_path / "scores"))
    want = ed.school_scores(spark, root)
    assert back.count() == want.count() > 0
    assert sorted(r.school_code for r in back.collect()) == sorted(r.school_code for r in want.collect())


def test_response_rules_on_built_rows(spark):
    import datetime as dt
    # Made-up responses of one 2 x 2 load.
    t = lambda m: dt.datetime(2024, 5, 1, 10, m)
    feature = '{"attributes":{"ENTITYCD":"00007","OFFICIALNM":"A","LATITUDE":42.1,"LONGITUDE":-85.2}}'
    ok = '{"features":[' + feature + ']}'
    two = ('{"features":[{"attributes":{"ENTITYCD":"00008","OFFICIALNM":"B","LATITUDE":null}},'
           '{"attributes":{"ENTITYCD":"x9","OFFICIALNM":"C"}}]}')
    rows = [
        (1, 2, 1, t(0), 502, "<html>bad gateway</html>"),
        (1, 2, 1, t(5), 200, ok),
        (1, 2, 2, t(1), 200, '{"error":{"code":400}}'),
        (1, 2, 3, t(2), 200, '{"features":[],"exceededTransferLimit":true}'),
        (1, 2, 3, t(2), 200, '{"features":[],"exceededTransferLimit":true}'),
        (1, 2, 4, t(3), 200, two),
        (1, 2, 4, t(1), 200, ok),
        (1, 2, 4, t(9), 200, '{"features":[' + feature + '],"exceededTransferLimit":true}'),
    ]
    df = spark.createDataFrame(rows, "run_id long, grid_n int, tile_id int, fetched_at timestamp, "
                                     "http_status int, body string")
    pts = sorted(((r.tile_id, r.school_code, r.school_name, r.latitude)
                  for r in lc.locations_from_responses(df).collect()), key=repr)
    # Tile 1: the late retry wins; tile 4: the latest complete response beats a later truncated one.
    assert pts == sorted([(1, 7, "A", 42.1), (4, 8, "B", None), (4, None, "C", None)], key=repr)
    refetch = {r.tile_id: (r.reason, r.attempts) for r in lc.refetch_list(df).collect()}
    assert refetch == {2: ("error", 1), 3: ("truncated", 1)}
    cats = sorted(r.category for r in lc.classify_responses(df).collect())
    assert cats == ["complete", "complete", "complete", "error", "http", "truncated",
                    "truncated", "truncated"]
