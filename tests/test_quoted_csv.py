"""Records of CSV files do not depend on where the files are cut."""

import csv
import random

import pytest

from landscore.sources.quoted_csv import csv_cells, csv_records
from landscore.sources.reports import read_report_csv


@pytest.fixture
def part_bytes(spark):
    name = "spark.sql.files.maxPartitionBytes"
    old = spark.conf.get(name)
    yield lambda size: spark.conf.set(name, str(size))
    spark.conf.set(name, old)


@pytest.mark.parametrize("size", [50, 333, 1 << 20])
def test_any_cut_gives_the_records_of_a_plain_reader(spark, tmp_path, part_bytes, size):
    rng = random.Random(4)
    # Made-up cells with everything that needs quotes.
    pieces = ["a", "7", ",", '"', "\n", "\n\n", "é", " b", "x,y\n", '"\n"']
    want = {}
    for name, end in (("a.csv", "\n"), ("b.csv", "\r\n")):
        rows = [["".join(rng.choices(pieces, k=rng.randint(0, 4))) or "0" for _ in range(3)] for _ in range(120)]
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as f:
            csv.writer(f, lineterminator=end).writerows(rows)
            f.write(end)                                     # a blank line at the end
        with open(tmp_path / name, newline="", encoding="utf-8") as f:
            want |= {(name, i): r for i, r in enumerate(filter(None, csv.reader(f)), 1)}
    part_bytes(size)
    records = csv_records(spark, str(tmp_path))
    got = records.select("path", "record_no", csv_cells(records.record, 3).alias("cells")).collect()
    assert len(got) == len(want)
    assert {(r.path.rsplit("/", 1)[1], r.record_no): r.cells for r in got} == want


def test_report_cells_with_line_breaks(spark, tmp_path, part_bytes):
    (tmp_path / "r.csv").write_text('\ufeffcollege_not_ready,"district_name",other\n<5%,"Oak\nHill, ""North""",1\n,Elm,\n12\n', "utf-8")
    part_bytes(20)
    got = read_report_csv(spark, str(tmp_path), "atrisk_report").select("line_no", "college_not_ready", "district_name", "school_year")
    assert sorted(map(tuple, got.collect())) == [(2, "<5%", 'Oak\nHill, "North"', None), (3, None, "Elm", None), (4, "12", None, None)]


def test_open_quote_is_an_error(spark, tmp_path):
    (tmp_path / "r.csv").write_text('a,b\n1,"2\n3,4\n')
    with pytest.raises(ValueError, match="inside a quoted cell"):
        csv_records(spark, str(tmp_path))
