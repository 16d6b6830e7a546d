"""School and district education scores from the state's report tables.

School scores (one row per school and year):

1. Slice each report to the rows the score uses (all-student, all-gender,
   building-level rows; M-STEP Science and Social Studies; highly effective
   staff) and keep the first row per building in (source_file, line_no)
   order.
2. Full-join Science with Social Studies on (code, name, district), then the
   enrollment report on (code, name); the district is the assessment's, else
   the enrollment's. Left-join effectiveness on (code, district, name).
   NULL keys match each other, and names are keys, so two spellings of one
   building stay two rows.
3. Decode the measures, take per-year means over all joined rows and score
   (see :mod:`landscore.operators.scoring`).

District scores follow the same steps on district roll-up rows, without
deduplication: every at-risk row of a year is left-joined to the Science, Social
Studies and enrollment rows in turn, so districts with several rows
per input fan out into their product.

All steps are grouped aggregations and equi-joins, each year separately. The
per-year means are a tiny aggregate joined back on ``school_year``; adaptive
execution turns that join into a broadcast when the measured size is small.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.measures import code_bigint, strict_measure_value
from ..operators.scoring import (impute_sentinel, log_score,
                                 score_with_fallback)
from ..operators.tables import first_by_order, null_safe_join
from ..sources.reports import read_report
from ..sources.sinks import write_csv

ALL_STUDENTS = "All Students"
ALL_BUILDINGS = "All Buildings"
ALL_DISTRICTS = "All Districts"
TEST_TYPE = "M-STEP"
SCIENCE = "Science"
SOCIAL_STUDIES = "Social Studies"
HIGHLY_EFFECTIVE = "HighlyEffective"

FILE_ORDER = ("source_file", "line_no")

SCHOOL_SCORE_COLUMNS = [
    "school_year", "school_code", "school_name", "percent_met_sci",
    "percent_met_soc", "total_enrolled", "district_code",
    "percentage_highly_effective", "amalgam_education_score",
    "log_correct_education_score",
]
DISTRICT_SCORE_COLUMNS = [
    "school_year", "district_code", "college_not_ready", "percent_met_sci",
    "percent_met_soc", "total_enrolled", "amalgam_education_score",
    "log_correct_education_score",
]


@dataclass
class Reports:
    """The report tables; district scores need no effectiveness report, school
    scores no at-risk report."""
    enrollment: DataFrame
    assessment: DataFrame
    effectiveness: DataFrame | None = None
    atrisk: DataFrame | None = None

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Reports":
        return cls(
            read_report(spark, root, "enrollment_report"),
            read_report(spark, root, "assessment_report"),
            read_report(spark, root, "effectiveness_report"),
            read_report(spark, root, "atrisk_report"),
        )


def _not(col: Column, value) -> Column:
    """'Not equal' in which a NULL cell passes, as in the source reports' tools."""
    return ~col.eqNullSafe(value)


# ---------------------------------------------------------------- row filters

def school_enrollment_filter() -> Column:
    return (_not(F.col("district_official_name"), ALL_DISTRICTS)
            & _not(code_bigint(F.col("building_code")), 0)
            & _not(code_bigint(F.col("district_code")), 0)
            & (F.col("ihe_type") == "All")
            & (F.col("subgroup") == ALL_STUDENTS)
            & (F.col("gender") == ALL_STUDENTS))


def school_assessment_filter(subject: str) -> Column:
    return ((F.col("test_type") == TEST_TYPE)
            & _not(code_bigint(F.col("building_code")), 0)
            & (F.col("report_category") == ALL_STUDENTS)
            & (F.col("subject") == subject))


def school_effectiveness_filter() -> Column:
    return (_not(code_bigint(F.col("building_code")), 0)
            & (F.col("effectiveness_category") == HIGHLY_EFFECTIVE))


def district_enrollment_filter() -> Column:
    return ((F.col("building_official_name") == ALL_BUILDINGS)
            & (F.col("ihe_type") == "All")
            & (F.col("subgroup") == ALL_STUDENTS)
            & (F.col("gender") == ALL_STUDENTS)
            & _not(code_bigint(F.col("district_code")), 0))


def district_assessment_filter(subject: str) -> Column:
    return ((F.col("test_type") == TEST_TYPE)
            & (F.col("building_name") == ALL_BUILDINGS)
            & (F.col("report_category") == ALL_STUDENTS)
            & (F.col("subject") == subject)
            & _not(code_bigint(F.col("district_code")), 0))


# ------------------------------------------------------------- school slices

def school_measure_sets(r: Reports) -> dict[str, DataFrame]:
    """Filtered rows of the four measure sets, in one common layout:
    school_year, building_code, building_name, district_code (bigint codes),
    raw (the measure cell), source_file, line_no."""
    def shape(df: DataFrame, name_col: str, measure_col: str) -> DataFrame:
        return df.select(
            "school_year",
            code_bigint(F.col("building_code")).alias("building_code"),
            F.col(name_col).alias("building_name"),
            code_bigint(F.col("district_code")).alias("district_code"),
            F.col(measure_col).alias("raw"),
            "source_file", "line_no",
        )

    return {
        "enrollment": shape(r.enrollment.where(school_enrollment_filter()),
                            "building_official_name", "pct_enrolled_ihe_6m"),
        "science": shape(r.assessment.where(school_assessment_filter(SCIENCE)),
                         "building_name", "percent_met"),
        "social_studies": shape(r.assessment.where(school_assessment_filter(SOCIAL_STUDIES)),
                                "building_name", "percent_met"),
        "effectiveness": shape(r.effectiveness.where(school_effectiveness_filter()),
                               "building_name", "percentage"),
    }


def school_first_rows(r: Reports) -> dict[str, DataFrame]:
    """The first row per (school_year, building_code) of every measure set."""
    return {name: first_by_order(df, ["school_year", "building_code"], FILE_ORDER)
            for name, df in school_measure_sets(r).items()}


def school_measure_rows(r: Reports) -> DataFrame:
    """Joined, decoded per-school measures before imputation and scoring.

    Columns: school_year, school_code, school_name, district_code, enrolled,
    percent_met_sci, percent_met_soc, percentage_highly_effective.
    """
    first = school_first_rows(r)

    def measure(name: str, out: str) -> DataFrame:
        return first[name].select("school_year", "building_code", "building_name",
                                  "district_code", F.col("raw").alias(out))

    subjects = null_safe_join(
        measure("science", "sci_raw"), measure("social_studies", "soc_raw"),
        ["school_year", "building_code", "building_name", "district_code"], "full")
    with_enrollment = null_safe_join(
        subjects, measure("enrollment", "enr_raw"),
        ["school_year", "building_code", "building_name"], "full",
        suffixes=("_assess", "_enr"))
    with_enrollment = with_enrollment.select(
        "school_year", "building_code", "building_name",
        F.coalesce("district_code_assess", "district_code_enr").alias("district_code"),
        "sci_raw", "soc_raw", "enr_raw")
    joined = null_safe_join(
        with_enrollment, measure("effectiveness", "eff_raw"),
        ["school_year", "building_code", "district_code", "building_name"], "left")
    return joined.select(
        "school_year",
        F.col("building_code").alias("school_code"),
        F.col("building_name").alias("school_name"),
        "district_code",
        strict_measure_value(F.col("enr_raw"), "enrollment").alias("enrolled"),
        strict_measure_value(F.col("sci_raw"), "science").alias("percent_met_sci"),
        strict_measure_value(F.col("soc_raw"), "social studies").alias("percent_met_soc"),
        strict_measure_value(F.col("eff_raw"), "effectiveness").alias("percentage_highly_effective"),
    )


def measure_means(rows: DataFrame, enrolled: str = "enrolled") -> DataFrame:
    """Per-year means over joined rows, 0.05 sentinels included, and row counts."""
    return rows.groupBy("school_year").agg(
        F.count(F.lit(1)).alias("joined_rows"),
        F.avg(enrolled).alias("mean_enrolled"),
        F.avg("percent_met_sci").alias("mean_sci"),
        F.avg("percent_met_soc").alias("mean_soc"),
    )


def _score(rows: DataFrame, required_extra: list[str]) -> DataFrame:
    """Attach means, impute the sentinel and compute score and log.

    The means have one row a school year, so they go to the rows.
    """
    means = measure_means(rows)
    scored = null_safe_join(rows, F.broadcast(means), ["school_year"], "inner")
    e2 = impute_sentinel(F.col("enrolled"), F.col("mean_enrolled"))
    scored = scored.withColumn("total_enrolled", e2)
    score = score_with_fallback(
        [F.col("total_enrolled"), *[F.col(c) for c in required_extra]],
        [F.col("percent_met_sci"), F.col("percent_met_soc")],
        [F.col("mean_sci"), F.col("mean_soc")])
    return (scored.withColumn("amalgam_education_score", score)
            .where(F.col("amalgam_education_score").isNotNull())
            .withColumn("log_correct_education_score",
                        log_score(F.col("amalgam_education_score"))))


def school_scores_from_reports(r: Reports) -> DataFrame:
    """Composite education score per school and year; lower is better."""
    rows = school_measure_rows(r)
    return _score(rows, ["percentage_highly_effective"]).select(*SCHOOL_SCORE_COLUMNS)


# ------------------------------------------------------------ district slices

def district_measure_sets(r: Reports) -> dict[str, DataFrame]:
    """District rows of each input: school_year, district_code (bigint), raw."""
    def shape(df: DataFrame, measure_col: str) -> DataFrame:
        return df.select("school_year",
                         code_bigint(F.col("district_code")).alias("district_code"),
                         F.col(measure_col).alias("raw"))

    return {
        "atrisk": shape(r.atrisk, "college_not_ready"),
        "enrollment": shape(r.enrollment.where(district_enrollment_filter()),
                            "pct_enrolled_ihe_6m"),
        "science": shape(r.assessment.where(district_assessment_filter(SCIENCE)),
                         "percent_met"),
        "social_studies": shape(r.assessment.where(district_assessment_filter(SOCIAL_STUDIES)),
                                "percent_met"),
    }


def district_measure_rows(r: Reports) -> DataFrame:
    """Joined, decoded district rows (fan-out kept) before scoring.

    Columns: school_year, district_code, college_not_ready, enrolled,
    percent_met_sci, percent_met_soc.
    """
    sets = district_measure_sets(r)
    keys = ["school_year", "district_code"]
    sci = sets["science"].withColumnRenamed("raw", "sci_raw")
    soc = sets["social_studies"].withColumnRenamed("raw", "soc_raw")
    enr = sets["enrollment"].withColumnRenamed("raw", "enr_raw")
    atrisk = sets["atrisk"].withColumnRenamed("raw", "cnr_raw")
    # At-risk rows decide which districts appear, so the inputs join them in turn.
    # Districts are not de-duplicated: several rows of an input multiply them.
    joined = atrisk
    for measure in (sci, soc, enr):
        joined = null_safe_join(joined, measure, keys, "left")
    return joined.select(
        "school_year", "district_code",
        strict_measure_value(F.col("cnr_raw"), "college not ready").alias("college_not_ready"),
        strict_measure_value(F.col("enr_raw"), "enrollment").alias("enrolled"),
        strict_measure_value(F.col("sci_raw"), "science").alias("percent_met_sci"),
        strict_measure_value(F.col("soc_raw"), "social studies").alias("percent_met_soc"),
    )


def district_scores_from_reports(r: Reports) -> DataFrame:
    """Composite education score per joined district row and year."""
    rows = district_measure_rows(r)
    return _score(rows, []).select(*DISTRICT_SCORE_COLUMNS)


# ------------------------------------------------------------------- jobs

def _maybe_csv(spark: SparkSession, df: DataFrame, csv_path: str | None) -> DataFrame:
    if not csv_path:
        return df
    write_csv(df, csv_path)
    return spark.read.option("header", True).schema(df.schema).csv(csv_path)


def school_scores(spark: SparkSession, root: str, csv_path: str | None = None) -> DataFrame:
    """Composite education score per school and school year; with
    ``csv_path`` also written as CSV part files with a header."""
    return _maybe_csv(spark, school_scores_from_reports(Reports.load(spark, root)), csv_path)


def district_scores(spark: SparkSession, root: str, csv_path: str | None = None) -> DataFrame:
    """Composite education score per joined district row and school year;
    with ``csv_path`` also written as CSV part files with a header."""
    return _maybe_csv(spark, district_scores_from_reports(Reports.load(spark, root)), csv_path)


def report_first_rows(spark: SparkSession, root: str) -> DataFrame:
    """The first qualifying row per measure set, year and building."""
    first = school_first_rows(Reports.load(spark, root))
    parts = [df.select(F.lit(name).alias("measure_set"), "school_year", "building_code",
                       "source_file", "line_no", "building_name", "district_code", "raw")
             for name, df in first.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def report_column_means(spark: SparkSession, root: str) -> DataFrame:
    """Per-year imputation means of the school and district score jobs."""
    r = Reports.load(spark, root)
    school = measure_means(school_measure_rows(r)).select(F.lit("school").alias("level"), "*")
    district = measure_means(district_measure_rows(r)).select(F.lit("district").alias("level"), "*")
    return school.unionByName(district).select(
        "level", "school_year", "joined_rows", "mean_enrolled", "mean_sci", "mean_soc")


def school_measure_join(spark: SparkSession, root: str) -> DataFrame:
    """The joined per-school measure table before imputation and scoring."""
    return school_measure_rows(Reports.load(spark, root)).select(
        "school_year", "school_code", "school_name", "district_code", "enrolled",
        "percent_met_sci", "percent_met_soc", "percentage_highly_effective")


def district_measure_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Rows per district input and the joined rows they multiply into."""
    sets = district_measure_sets(Reports.load(spark, root))
    names = {"atrisk": "atrisk_rows", "science": "sci_rows",
             "social_studies": "soc_rows", "enrollment": "enrollment_rows"}
    tagged = None
    for name, df in sets.items():
        t = df.select("school_year", "district_code", F.lit(name).alias("input"))
        tagged = t if tagged is None else tagged.unionByName(t)
    counts = tagged.groupBy("school_year", "district_code").agg(
        *[F.count(F.when(F.col("input") == n, 1)).alias(c) for n, c in names.items()])

    def at_least_one(c: str) -> Column:
        return F.greatest(F.col(c), F.lit(1))

    return counts.where(F.col("atrisk_rows") > 0).select(
        "school_year", "district_code", "atrisk_rows", "sci_rows", "soc_rows",
        "enrollment_rows",
        (F.col("atrisk_rows") * at_least_one("sci_rows") * at_least_one("soc_rows")
         * at_least_one("enrollment_rows")).alias("joined_rows"))
