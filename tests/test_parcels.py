import os

import pytest
from pyspark.sql import functions as F

from landscore.plans import parcels as pc
from landscore.plans import parcels_sql as sql

from .compare import assert_same, duck

CASES = [
    (pc.parcel_header_bind, sql.PARCEL_HEADER_BIND_SQL),
    (pc.parcel_header_variants, sql.PARCEL_HEADER_VARIANTS_SQL),
    (pc.parcel_split_fields, sql.PARCEL_SPLIT_FIELDS_SQL),
    (pc.parcel_state_extract, sql.PARCEL_STATE_EXTRACT_SQL),
    (pc.parcel_state_split, sql.PARCEL_STATE_SPLIT_SQL),
    (pc.parcel_extract_audit, sql.PARCEL_EXTRACT_AUDIT_SQL),
    (pc.parcel_state_counts, sql.PARCEL_STATE_COUNTS_SQL),
    (pc.parcel_county_counts, sql.PARCEL_COUNTY_COUNTS_SQL),
    (pc.parcel_master_upsert, sql.PARCEL_MASTER_UPSERT_SQL),
    (pc.parcel_duplicate_clips, sql.PARCEL_DUPLICATE_CLIPS_SQL),
    (pc.parcel_value_by_county, sql.PARCEL_VALUE_BY_COUNTY_SQL),
    (pc.parcel_use_description_top, sql.PARCEL_USE_DESCRIPTION_TOP_SQL),
    (pc.parcel_partition_write, sql.PARCEL_PARTITION_WRITE_SQL),
    (pc.parcel_partition_points, sql.PARCEL_PARTITION_POINTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, scale, job, query):
    root = os.path.join(data_dir, scale)
    assert_same(job(spark, root), duck(root), query)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_bad_rows_quarantine(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    got = pc.parcel_bad_rows_quarantine(spark, root)
    assert_same(got.where(F.col("reason") != "invalid_utf8"), duck(root),
                sql.PARCEL_BAD_ROWS_QUARANTINE_SQL)
    # Undecodable lines: the text has each bad sequence replaced by U+FFFD.
    con = duck(root)
    want = {}
    for archive, line_no, line in con.sql(
            "SELECT archive, line_no, line FROM parcel_lines WHERE line_no > 1").fetchall():
        try:
            bytes(line).decode("utf-8")
        except UnicodeDecodeError:
            want[(archive, line_no)] = bytes(line).decode("utf-8", errors="replace")
    rows = got.where(F.col("reason") == "invalid_utf8").collect()
    assert {(r.archive, r.line_no): r.line_text for r in rows} == want
