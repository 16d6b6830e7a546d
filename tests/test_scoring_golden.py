"""Hand-computed scoring cases on small report files written by the test.
All rows are made up for the test."""

import math
import os
import tempfile

import pytest

from landscore.plans import education as ed
from landscore.sources.reports import read_report_csv
from landscore.sources.sinks import write_csv

ENROLLMENT = """DistrictCode,DistrictOfficialName,BuildingCode,BuildingOfficialName,IHE Type,Subgroup,Gender,Total % Enrolled in an IHE within 0-6 months
00000,All Districts,00000,All Buildings,All,All Students,All Students,55
00010,North,00000,All Buildings,All,All Students,All Students,50
00020,South,00000,All Buildings,All,All Students,All Students,0.05
00030,East,00000,All Buildings,All,All Students,All Students,>95%
00040,West,00000,All Buildings,All,All Students,All Students,70
00010,North,00101,Alder,All,All Students,Female,99
00010,North,00101,Alder,All,All Students,All Students,50
00010,North,00101,Alder,All,All Students,All Students,60
00010,North,00102,Birch,All,All Students,All Students,>95%
00020,South,00201,Cedar,All,All Students,All Students,0.05
00020,South,00202,Dogwood,All,All Students,All Students,*
00020,South,00203,Elm High,All,All Students,All Students,40
00030,East,00301,Fir,All,All Students,All Students,80
00030,East,00302,Gum,All,All Students,All Students,30
00030,East,00303,,All,All Students,All Students,20
"""
ASSESSMENT = """DistrictCode,BuildingCode,BuildingName,TestType,ReportCategory,Subject,PercentMet
00000,00000,All Buildings,M-STEP,All Students,Science,38
00010,00000,All Buildings,M-STEP,All Students,Science,40
00010,00000,All Buildings,M-STEP,All Students,Science,50
00010,00000,All Buildings,M-STEP,All Students,Social Studies,25
00010,00000,All Buildings,M-STEP,All Students,Social Studies,<=20%
00020,00000,All Buildings,M-STEP,All Students,Science,<=10%
00040,00000,All Buildings,M-STEP,All Students,Science,90
00010,00101,Alder,OTHER,All Students,Science,99
00010,00101,Alder,M-STEP,All Students,Science,40
00010,00101,Alder,M-STEP,All Students,Science,70
00010,00101,Alder,M-STEP,All Students,Social Studies,25
00010,00102,Birch,M-STEP,All Students,Science,>=80%
00020,00201,Cedar,M-STEP,All Students,Science,<=20%
00020,00201,Cedar,M-STEP,All Students,Social Studies,<=10%
00020,00202,Dogwood,M-STEP,All Students,Social Studies,>=50%
00020,00203,Elm HS,M-STEP,All Students,Science,60
00030,00301,Fir,M-STEP,All Students,Science,30
00030,00301,Fir,M-STEP,All Students,Social Studies,35
00030,00303,,M-STEP,All Students,Science,< 10
00030,00303,,M-STEP,All Students,Social Studies,<5%
"""
EFFECTIVENESS = """District Code,Building Code,Building Name,EFFECTIVENESS_CATEGORY,PERCENTAGE
00010,00000,All Buildings,HighlyEffective,33
00010,00101,Alder,Effective,80
00010,00101,Alder,HighlyEffective,20
00010,00101,Alder,HighlyEffective,90
00010,00102,Birch,HighlyEffective,50
00020,00201,Cedar,HighlyEffective,10
00020,00202,Dogwood,HighlyEffective,40
00020,00203,Elm High,HighlyEffective,25
00030,00301,Fir,HighlyEffective,0
00030,00303,,HighlyEffective,10
"""
ATRISK = """DistrictCode,CollegeNotReady
00000,70
00010,60
00020,> 95
00030,*
00050,45
"""

COLUMNS = {
    "enrollment_report": {"DistrictCode": "district_code", "DistrictOfficialName": "district_official_name",
                          "BuildingCode": "building_code", "BuildingOfficialName": "building_official_name",
                          "IHE Type": "ihe_type", "Subgroup": "subgroup", "Gender": "gender",
                          "Total % Enrolled in an IHE within 0-6 months": "pct_enrolled_ihe_6m"},
    "assessment_report": {"DistrictCode": "district_code", "BuildingCode": "building_code",
                          "BuildingName": "building_name", "TestType": "test_type",
                          "ReportCategory": "report_category", "Subject": "subject",
                          "PercentMet": "percent_met"},
    "effectiveness_report": {"District Code": "district_code", "Building Code": "building_code",
                             "Building Name": "building_name",
                             "EFFECTIVENESS_CATEGORY": "effectiveness_category",
                             "PERCENTAGE": "percentage"},
    "atrisk_report": {"DistrictCode": "district_code", "CollegeNotReady": "college_not_ready"},
}


@pytest.fixture(scope="module")
def reports(spark):
    d = tempfile.mkdtemp(prefix="landscore-reports-")
    frames = {}
    for name, text in [("enrollment_report", ENROLLMENT), ("assessment_report", ASSESSMENT),
                       ("effectiveness_report", EFFECTIVENESS), ("atrisk_report", ATRISK)]:
        path = os.path.join(d, f"{name}.csv")
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)
        frames[name] = read_report_csv(spark, path, name, COLUMNS[name])
    return ed.Reports(frames["enrollment_report"], frames["assessment_report"],
                      frames["effectiveness_report"], frames["atrisk_report"])


def close(a, b):
    if b is None or a is None:
        return a is b
    if math.isinf(b):
        return a == b
    return math.isclose(a, b, rel_tol=1e-9)


def test_csv_line_numbers(reports):
    rows = reports.enrollment.orderBy("line_no").collect()
    assert [r.line_no for r in rows] == list(range(2, 17))
    assert rows[0].district_official_name == "All Districts"
    assert rows[-1].building_official_name is None


def test_school_scores_golden(reports):
    got = {r.school_code: r for r in ed.school_scores_from_reports(reports).collect()}
    want = {
        101: ("Alder", 40, 25, 50, 10, 20, 1e-6),
        102: ("Birch", 80, None, 95, 10, 50, 2.1052631579e-7),
        201: ("Cedar", 20, 10, 45.007142857, 20, 10, 1.1109347723e-5),
        203: ("Elm High", None, None, 40, 20, 25, 1e-6),
        301: ("Fir", 30, 35, 80, 30, 0, float("inf")),
        303: (None, 10, 5, 20, 30, 10, 1e-4),
    }
    assert set(got) == set(want)
    for code, (name, sci, soc, enr, dist, eff, score) in want.items():
        r = got[code]
        assert r.school_name == name and r.district_code == dist
        assert close(r.percent_met_sci, sci) and close(r.percent_met_soc, soc)
        assert math.isclose(r.total_enrolled, enr, rel_tol=1e-8)
        assert close(r.percentage_highly_effective, eff)
        assert math.isclose(r.amalgam_education_score, score, rel_tol=1e-8) if math.isfinite(score) \
            else r.amalgam_education_score == score
        assert close(r.log_correct_education_score, math.log(score))


def test_district_scores_golden(reports):
    got = sorted((r.district_code, r.college_not_ready, r.percent_met_sci, r.percent_met_soc,
                  r.total_enrolled, r.amalgam_education_score)
                 for r in ed.district_scores_from_reports(reports).collect())
    want = [
        (10, 60, 40, 20, 50, 2.5e-5), (10, 60, 40, 25, 50, 2e-5),
        (10, 60, 50, 20, 50, 2e-5), (10, 60, 50, 25, 50, 1.6e-5),
        (20, 95, 10, None, 49.175, 2.3784253041e-5),
        (30, None, None, None, 95, 1.2311480456e-5),
    ]
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[0] == w[0] and all(close(a, b) for a, b in zip(g[1:5], w[1:5]))
        assert math.isclose(g[5], w[5], rel_tol=1e-8)


def test_undecodable_kept_value_fails(spark, reports):
    bad = reports.enrollment.replace(">95%", ">=90%", subset=["pct_enrolled_ihe_6m"])
    r = ed.Reports(bad, reports.assessment, reports.effectiveness, reports.atrisk)
    with pytest.raises(Exception):
        ed.school_scores_from_reports(r).collect()


def test_undecodable_filtered_value_passes(spark, reports):
    # The Female breakdown row of Alder is filtered out, so its text never decodes.
    bad = reports.enrollment.replace("99", ">=90%", subset=["pct_enrolled_ihe_6m"])
    r = ed.Reports(bad, reports.assessment, reports.effectiveness, reports.atrisk)
    assert ed.school_scores_from_reports(r).count() == 6


def test_csv_round_trip(spark, reports):
    out = tempfile.mkdtemp(prefix="landscore-scores-csv-")
    scores = ed.school_scores_from_reports(reports)
    write_csv(scores, out + "/scores")
    back = spark.read.option("header", True).schema(scores.schema).csv(out + "/scores")
    assert sorted(map(tuple, back.collect()), key=repr) == \
        sorted(map(tuple, scores.collect()), key=repr)


def test_csv_line_numbers_across_splits(spark, tmp_path):
    # Made-up rows: a file big enough to be cut into several splits.
    path = tmp_path / "atrisk.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("DistrictCode,CollegeNotReady\n")
        for i in range(20000):
            f.write(f"{i:05d},{i % 97}\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "40000")
    try:
        df = read_report_csv(spark, str(path), "atrisk_report", COLUMNS["atrisk_report"])
        assert df.rdd.getNumPartitions() > 1
        rows = df.select("line_no", "district_code").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted((r.line_no, int(r.district_code)) for r in rows) == \
        [(i + 2, i) for i in range(20000)]
