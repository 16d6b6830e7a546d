"""Files of one read may order their columns differently."""

from landscore.sources.delimited import read_delimited
from landscore.sources.reports import read_report_csv


def test_delimited_columns_are_matched_by_name(spark, tmp_path):
    (tmp_path / "a b+c.txt").write_text("X|Y\n1|2\n3|4\n")
    (tmp_path / "d.txt").write_text("Y|X|Z\n20|10|\"q\n")
    (tmp_path / "e.txt").write_text("X|Y\n5|6\n")
    (tmp_path / "empty.txt").write_text("")
    got = read_delimited(spark, str(tmp_path)).select("X", "Y", "Z").collect()
    assert sorted(map(tuple, got)) == [("1", "2", None), ("10", "20", '"q'), ("3", "4", None), ("5", "6", None)]


def test_report_columns_are_matched_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("school_year,district_code,college_not_ready\n2020-21,00010,<5%\n2020-21,00020,7\n")
    (tmp_path / "b.csv").write_text('college_not_ready,"district_code",school_year\r\n12,00030,2021-22\r\n')
    got = read_report_csv(spark, str(tmp_path), "atrisk_report")
    rows = got.select("source_file", "line_no", "school_year", "district_code", "college_not_ready", "district_name").collect()
    assert sorted(map(tuple, rows)) == [("a.csv", 2, "2020-21", "00010", "<5%", None), ("a.csv", 3, "2020-21", "00020", "7", None),
                                        ("b.csv", 2, "2021-22", "00030", "12", None)]
