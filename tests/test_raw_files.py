"""Jobs that start from delivered files. Archives, lines and files are made up by the tests."""

import csv
import glob
import io
import math
import os
import random
import zipfile
from itertools import groupby

import pytest

from landscore.plans import districts, education, parcels, raw_files, spatial, value_history
from landscore.session import work_path
from landscore.sources.reports import REPORT_SCHEMAS, read_report
from landscore.sources.stored_files import coordinate_unit, report_records

from .compare import spark_rows


def _zip(members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for name, content in members.items():
            z.writestr(name, content)
    return out.getvalue()


def _csv_files(spark, root, seed):
    """The report tables as CSV files, columns in random order and named in another style."""
    rng, files = random.Random(seed), []
    for table in REPORT_SCHEMAS:
        rows = sorted(read_report(spark, root, table).collect(), key=lambda r: (r.source_file, r.line_no))
        for name, records in groupby(rows, key=lambda r: r.source_file):
            columns = [f for f in REPORT_SCHEMAS[table].names[2:]] + ["locale"]
            rng.shuffle(columns)
            text = io.StringIO()
            writer = csv.writer(text, lineterminator=rng.choice(["\n", "\r\n"]))
            writer.writerow([c.replace("_", " ").title() for c in columns])
            writer.writerows([["a,\n\"b\"" if c == "locale" else r[c] for c in columns] for r in records])
            files.append((table.removesuffix("_report"), name, ("\ufeff" + text.getvalue()).encode()))
    return spark.createDataFrame(files, "report string, source_file string, content binary")


def test_scores_from_csv_equal_scores_from_tables(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    files = _csv_files(spark, root, 1)
    school = raw_files.reports_from_files(files, raw_files.SCHOOL_REPORT_COLUMNS)
    district = raw_files.reports_from_files(files, raw_files.DISTRICT_REPORT_COLUMNS)
    assert spark_rows(education.school_scores_from_reports(school)) == spark_rows(education.school_scores(spark, root))
    assert spark_rows(education.district_scores_from_reports(district)) == spark_rows(education.district_scores(spark, root))


def test_csv_cells_and_missing_columns(spark):
    content = 'B,School Year,Extra\r\n" x ","",1\r\n*,NA,2\r\n"two\nlines",a\r\n'.encode()
    files = spark.createDataFrame([("f.csv", content)], "source_file string, content binary")
    got = [tuple(r) for r in report_records(files, ["school_year", "b"]).collect()]
    assert got == [("f.csv", 2, None, " x "), ("f.csv", 3, None, "*"), ("f.csv", 4, "a", "two\nlines")]
    with pytest.raises(Exception, match="no column c"):
        report_records(files, ["c"]).collect()


def test_extract_from_archives_to_dataset(spark):
    good = b'CLIP|SITUS STATE|PROPERTY INDICATOR CODE\n1|MI|010\n2|OH|10\n"3|MI|a\rb\n1|MI|010\n\n'
    other = b"PROPERTY INDICATOR CODE|SITUS STATE|CLIP\r\n10|MI|4|beyond\r\n|MI|5\r\n10|MI"
    damaged = bytearray(_zip({"x.txt": b"CLIP|SITUS STATE\n" + os.urandom(500)}))
    damaged[200] ^= 255
    archives = spark.createDataFrame(
        [("a.zip", _zip({"one.txt": good, "two.txt": other, "notes.md": b"CLIP|SITUS STATE\n9|MI", "none.txt": b""})),
         ("b.zip", b"cut off"), ("c.zip", bytes(damaged)), ("d.zip", None),
         ("e.zip", _zip({"stateless.txt": b"CLIP|STATE\n8|MI\n", "bytes.txt": b"\xff|SITUS STATE\n7|MI\n"}))],
        "archive string, content binary")
    out = work_path(spark, "made-up-archives")
    rows = raw_files.extract_archives(spark, archives, out).collect()
    assert sorted((r.member, r.line_no, r.clip) for r in rows) == [
        ("one.txt", 2, "1"), ("one.txt", 4, '"3'), ("one.txt", 5, "1"),
        ("two.txt", 2, "4"), ("two.txt", 3, "5"), ("two.txt", 4, None)]
    unread = {(r.archive, r.member) for r in spark.read.parquet(f"{out}/unread").collect()}
    assert unread == {("a.zip", "none.txt"), ("b.zip", None), ("c.zip", "x.txt"), ("d.zip", None),
                      ("e.zip", "stateless.txt"), ("e.zip", "bytes.txt")}
    texts = []
    for name in glob.glob(f"{out}/text/*/*/part-*"):
        with open(name, "rb") as f:
            texts.append(f.read())
    assert sorted(texts) == sorted([
        b'CLIP|SITUS STATE|PROPERTY INDICATOR CODE\n1|MI|010\n"3|MI|a\rb\n1|MI|010\n',
        b"PROPERTY INDICATOR CODE|SITUS STATE|CLIP\n10|MI|4|beyond\n|MI|5\n10|MI\n"])
    data = raw_files.partition_text(spark, f"{out}/text", work_path(spark, "made-up-dataset"))
    assert data.columns == list(raw_files.TEXT_COLUMNS)
    got = sorted((str(r.clip), str(r.property_indicator_code)) for r in data.collect())
    assert got == [('"3', "a\rb"), ("1", "010"), ("1", "010"), ("4", "10"), ("5", "None"), ("None", "10")]


def test_each_text_file_starts_with_its_header(spark, monkeypatch):
    monkeypatch.setattr(parcels, "LINES_PER_FILE", 100)
    lines = b"CLIP|SITUS STATE\n" + b"".join(b"%d|MI\n" % i for i in range(1000))
    archives = spark.createDataFrame([("a.zip", _zip({"a.txt": lines}))], "archive string, content binary")
    out = work_path(spark, "made-up-slices")
    raw_files.extract_archives(spark, archives, out)
    found = []
    for name in glob.glob(f"{out}/text/*/*/part-*"):
        with open(name) as f:
            header, *rest = f.read().splitlines()
        assert header == "CLIP|SITUS STATE" and [int(r[:-3]) for r in rest] == sorted(int(r[:-3]) for r in rest)
        found += rest
    assert sorted(found) == sorted(f"{i}|MI" for i in range(1000))


def test_round_trip_counts(spark):
    schema = "archive string, member string, line_no long, line binary"
    zipped = spark.createDataFrame([("a", "m", 1, b"x"), ("a", "m", 2, b"y\r"), ("a", "m", 3, b"z")], schema)
    stored = spark.createDataFrame([("a", "m", 1, b"x"), ("a", "m", 2, b"y"), ("b", "m", 1, b"q")], schema)
    got = raw_files.compare_lines(spark, zipped, stored, work_path(spark, "made-up-lines")).collect()
    assert sorted(map(tuple, got)) == [("a", "m", 3, 2, 1, 1, 1, 0), ("b", "m", 0, 1, 0, 0, 0, 1)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_shapefile_boundaries_match_the_table(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    table = {}
    for r in districts.district_boundaries(spark, root).collect():
        table.setdefault(r.district_code, []).append(r.geometry)
    rows = raw_files.district_boundaries_from_shapefile(spark, root).collect()
    assert rows

    def near(a, b):
        if a is None or b is None:
            return a is b
        pairs = [(p, q) for x, y in zip(a, b) for r, s in zip(x, y) for p, q in zip(r, s)]
        return [[len(r) for r in x] for x in a] == [[len(r) for r in x] for x in b] and all(
            math.dist(p, q) < 1e-7 for p, q in pairs)

    for r in rows:
        assert any(near(r.geometry, g) for g in table[r.district_code]), r.district_code


def test_unknown_projection_is_an_error():
    assert coordinate_unit('GEOGCS["x"]') == "degrees"
    for text in ("", 'PROJCS["x",PROJECTION["Mercator"],UNIT["Meter",1.0]]'):
        with pytest.raises(ValueError):
            coordinate_unit(text)


def test_value_history_in_any_order(spark, data_dir):
    lines = parcels.read_parcel_lines(spark, os.path.join(data_dir, "sf0.001"))
    counted = {}
    for r in parcels.listings(parcels.parse_lines(lines)).collect():
        key = (r.clip, r.extracted_at)
        counted[key] = max(counted.get(key, ("", 0, None)), (r.archive, r.line_no, r.total_value_calculated), key=lambda x: x[:2])
    want = []
    for clip, items in groupby(sorted(counted), key=lambda k: k[0]):
        runs = [(value, [k[1] for k in run]) for value, run in groupby(items, key=lambda k: counted[k][2])]
        ends = [dates[0] for _, dates in runs[1:]] + [None]
        want += [(clip, dates[0], end, value, len(dates)) for (value, dates), end in zip(runs, ends)]
    table = work_path(spark, "made-up-history")
    for archive in sorted({r.archive for r in lines.select("archive").distinct().collect()}, reverse=True):
        history = value_history.merge_history(spark, lines.where(lines.archive == archive), table)
    assert sorted(map(str, map(tuple, history.collect()))) == sorted(map(str, want))


def test_home_values_and_scores(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = {r.school_year: r for r in spatial.home_value_score_link(spark, root).collect()}
    year = max(rows)
    xy = [(r.district_log_score, math.log(r.total_value_calculated / r.size_living))
          for r in spatial.parcel_with_district_score(spark, root, year).collect()
          if r.district_log_score is not None and (r.total_value_calculated or 0) > 0 and (r.size_living or 0) > 0]
    mx, my = (sum(v) / len(xy) for v in zip(*xy))
    sxy, sxx = sum((x - mx) * (y - my) for x, y in xy), sum((x - mx) ** 2 for x, _ in xy)
    assert rows[year].pairs == len(xy)
    assert rows[year].slope == pytest.approx(sxy / sxx, rel=1e-6)
    assert rows[year].correlation == pytest.approx(sxy / math.sqrt(sxx * sum((y - my) ** 2 for _, y in xy)), rel=1e-6)
