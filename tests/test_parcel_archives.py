"""Parcel archives built by the test: ZIP scan, extract, text output and the
property-code dataset. All rows are made up for the test."""

import glob
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from landscore.plans import parcels as pc
from landscore.sources.zip_lines import read_zip_lines

HEADER_A = ("CLIP|SITUS STATE|PROPERTY INDICATOR CODE|BLOCK LEVEL LATITUDE|BLOCK LEVEL LONGITUDE|"
            "TOTAL VALUE CALCULATED|STATE USE DESCRIPTION|ACRES|UNIVERSAL BUILDING SQUARE FEET|"
            "LIVING SQUARE FEET - ALL BUILDINGS")
ROWS_A = [
    "0001|MI|10|42.75|-84.5|250000|RESIDENTIAL|0.25|1800|1500",
    "0002|OH|10|40.0|-83.0|180000|RESIDENTIAL|0.2|1400|1200",
    '0003|MI|20|42.25|-83.0|900000|SHOP, 12" WALL|1.5|9000|',
    "0004|mi|10|43.0|-85.0|120000|RESIDENTIAL|0.1|900|800",
    "0005|MI|10|||75000|VACANT|2||",
    "0006|MI||47.125|-88.5|50000|UNKNOWN|5||",
    "0007",
]
# Same fields in another order; CRLF line ends, odd rows.
HEADER_B = ("SITUS STATE|CLIP|STATE USE DESCRIPTION|PROPERTY INDICATOR CODE|TOTAL VALUE CALCULATED|"
            "BLOCK LEVEL LATITUDE|BLOCK LEVEL LONGITUDE")
ROWS_B = [
    b"MI|0000000011|\"QUOTED\", TEXT|010|100|42.5|-84.0",
    b"MI|0000000012|SLASH|a/b|200|42.6|-84.1   ",
    b" MI|0000000013|PADDED|10|300|42.7|-84.2",
    b"",
    b"   ",
    b"MI|0000000014|CAF\xc3\x89|10|400|42.8|-84.3",
    b"MI|0000000015|BAD \xff BYTE|10|500|42.9|-84.4",
]


def _zip(path, member, header: bytes, rows, eol: bytes):
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr(member, header + eol + b"".join(r + eol for r in rows))


@pytest.fixture(scope="module")
def archives():
    d = tempfile.mkdtemp(prefix="landscore-archives-")
    a, b, c = (os.path.join(d, n) for n in ("a.zip", "b.zip", "c.zip"))
    _zip(a, "a.txt", HEADER_A.encode(), [r.encode() for r in ROWS_A], b"\n")
    _zip(b, "b.txt", HEADER_B.encode(), ROWS_B, b"\r\n")
    _zip(c, "c.txt", HEADER_A.encode(), [], b"\n")
    return d, [a, b, c]


def test_scan_reads_every_line(spark, archives):
    _, paths = archives
    rows = read_zip_lines(spark, paths).orderBy("archive", "line_no").collect()
    by = {}
    for r in rows:
        by.setdefault(r.archive, []).append(r)
    assert [r.line_no for r in by["a.zip"]] == list(range(1, len(ROWS_A) + 2))
    assert len(by["b.zip"]) == len(ROWS_B) + 1 and len(by["c.zip"]) == 1
    assert bytes(by["b.zip"][1].line).endswith(b"\r")
    assert {r.member for r in rows} == {"a.txt", "b.txt", "c.txt"}
    one = read_zip_lines(spark, paths, batch_rows=1).collect()
    assert sorted((r.archive, r.line_no, bytes(r.line)) for r in one) == \
        sorted((r.archive, r.line_no, bytes(r.line)) for r in rows)


def test_missing_member_raises(spark, archives):
    _, paths = archives
    with pytest.raises(Exception):
        read_zip_lines(spark, paths[:1], member="nope.txt").count()


def test_extract_and_text_output(spark, archives):
    d, paths = archives
    lines = read_zip_lines(spark, paths)
    out = tempfile.mkdtemp(prefix="landscore-extract-")
    rows = pc.run_state_extract(spark, lines, out).collect()
    kept = {(r.archive, r.clip) for r in rows}
    assert {c for a, c in kept if a == "a.zip"} == {"0001", "0003", "0005", "0006"}
    # Stripping works on the whole line: with the state first, " MI" becomes "MI".
    assert {c for a, c in kept if a == "b.zip"} == {"0000000011", "0000000012", "0000000013",
                                                     "0000000014"}
    line12 = [r.line for r in rows if r.clip == "0000000012"][0]
    assert line12.endswith("-84.1")
    quarantine = {(r.archive, r.line_no): r.reason
                  for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert quarantine == {("a.zip", 8): "too_short", ("b.zip", 5): "too_short",
                          ("b.zip", 6): "too_short", ("b.zip", 8): "invalid_utf8"}
    for archive, header in (("a.zip", HEADER_A), ("b.zip", HEADER_B)):
        files = [f for f in glob.glob(f"{out}/text/*/archive={archive}/part-*")]
        assert files
        text = []
        for f in files:
            with open(f, encoding="utf-8") as fh:
                content = fh.read().split("\n")
            assert content[0] == header
            text += [x for x in content[1:] if x]
        assert sorted(text) == sorted(r.line for r in rows if r.archive == archive)
    assert '0000000011|"QUOTED", TEXT|010|100|42.5|-84.0' in \
        [r.line[3:] for r in rows if r.archive == "b.zip"]


def test_partition_write_and_points(spark, archives):
    _, paths = archives
    lines = read_zip_lines(spark, paths)
    out = tempfile.mkdtemp(prefix="landscore-partitions-")
    path = pc.write_partitioned(pc.parcel_records(pc.classify_lines(lines)), out)
    folders = sorted(os.path.basename(p) for p in glob.glob(f"{path}/property_indicator_code=*"))
    assert len(folders) == 5
    # A second write is a new version; readers see only the latest one.
    again = pc.write_partitioned(pc.parcel_records(pc.classify_lines(lines.where("archive = 'a.zip'"))), out)
    assert again.endswith("v=2") and os.path.exists(f"{path}/_SUCCESS")
    assert pc.read_partition(spark, out, "010").count() == 0
    path = pc.write_partitioned(pc.parcel_records(pc.classify_lines(lines)), out)
    ten = {r.clip: r for r in pc.clean_parcels(pc.read_partition(spark, out, "10")).collect()}
    assert set(ten) == {1, 5, 13, 14}
    assert (ten[1].geometry.x, ten[1].geometry.y) == (-84.5, 42.75)
    assert ten[5].geometry is None
    assert ten[14].status_use_description == "CAFÉ"
    assert [r.CLIP for r in pc.read_partition(spark, out, "010").collect()] == ["0000000011"]
    assert [r.CLIP for r in pc.read_partition(spark, out, "a/b").collect()] == ["0000000012"]
    assert [r.CLIP for r in pc.read_partition(spark, out, None).collect()] == ["0006"]
    plan = pc.read_partition(spark, out, "20")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "property_indicator_code" in plan


def test_non_number_fails_points(spark):
    rec = spark.createDataFrame(
        [("0000000001", "1x", "-84.0", "5", "D", None, None, None)],
        "CLIP string, `BLOCK LEVEL LATITUDE` string, `BLOCK LEVEL LONGITUDE` string, "
        "`TOTAL VALUE CALCULATED` string, `STATE USE DESCRIPTION` string, ACRES string, "
        "`UNIVERSAL BUILDING SQUARE FEET` string, `LIVING SQUARE FEET - ALL BUILDINGS` string")
    with pytest.raises(Exception):
        pc.clean_parcels(rec).collect()


def test_master_upsert_batches_equal_one_run(spark, data_dir):
    lines = pc.read_parcel_lines(spark, os.path.join(data_dir, "sf0.01"))
    parsed = pc.parse_lines(lines)
    listings = pc.listings(parsed)
    once = pc.upsert_parcels(None, listings).collect()
    cur = None
    for part in range(3):
        batch = listings.where(F.pmod(F.col("line_no"), F.lit(3)) == part)
        cur = pc.upsert_parcels(cur, batch).checkpoint()
    assert sorted(map(tuple, once)) == sorted(map(tuple, cur.collect()))


def test_extract_text_reads_back_as_records(spark, archives):
    from landscore.sources.delimited import read_delimited
    _, paths = archives
    lines = read_zip_lines(spark, paths[:1])
    out = tempfile.mkdtemp(prefix="landscore-extract-text-")
    rows = pc.run_state_extract(spark, lines, out).collect()
    back = read_delimited(spark, glob.glob(f"{out}/text/*/archive=a.zip/part-*"))
    assert back.columns == HEADER_A.split("|")
    got = sorted("|".join("" if v is None else v for v in r) for r in back.collect())
    assert got == sorted(r.line for r in rows)
    desc = [r["STATE USE DESCRIPTION"] for r in back.collect() if r.CLIP == "0003"]
    assert desc == ['SHOP, 12" WALL']


def test_each_member_has_its_own_header(spark):
    # Two made-up members of one archive: a second layout, then the first one again.
    folder = tempfile.mkdtemp(prefix="landscore-members-")
    path = os.path.join(folder, "two.zip")
    members = {"a.txt": ("CLIP|SITUS STATE", "0001|MI"), "b.txt": ("SITUS STATE|CLIP", "MI|0002"),
               "c.txt": ("CLIP|SITUS STATE", "0003|MI")}
    with zipfile.ZipFile(path, "w") as z:
        for name, lines in members.items():
            z.writestr(name, "\n".join(lines) + "\n")
    lines = read_zip_lines(spark, [path])
    out = f"{folder}/extract"
    rows = pc.run_state_extract(spark, lines, out)
    assert rows.columns == ["archive", "line_no", "clip", "line"]
    assert sorted((r.clip, r.line) for r in rows.collect()) == [("0001", "0001|MI"), ("0002", "MI|0002"), ("0003", "0003|MI")]
    text = {}
    for name in glob.glob(f"{out}/text/*/archive=two.zip/part-*"):
        with open(name, encoding="utf-8") as f:
            header, *found = f.read().splitlines()
        text.setdefault(header, []).extend(found)
    assert {h: sorted(v) for h, v in text.items()} == {"CLIP|SITUS STATE": ["0001|MI", "0003|MI"], "SITUS STATE|CLIP": ["MI|0002"]}
