"""School and district report tables.

Reports are read with declared text columns: codes keep their leading zeros
and measures keep their suppression tokens until they are decoded. Each row
carries ``source_file`` and ``line_no`` so that "first row in file order"
does not depend on how the files are split into tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..operators.joins import stored_side
from .quoted_csv import csv_cells, csv_records
from .tables import read_table


def _text_schema(*names: str) -> StructType:
    fields = [StructField("source_file", StringType()), StructField("line_no", LongType())]
    fields += [StructField(n, StringType()) for n in names]
    return StructType(fields)


ENROLLMENT_SCHEMA = _text_schema(
    "school_year", "isd_code", "district_code", "district_official_name",
    "building_code", "building_official_name", "entity_type", "ihe_type",
    "subgroup", "gender", "total_graduates", "pct_enrolled_ihe_6m",
    "pct_enrolled_ihe_12m",
)
ASSESSMENT_SCHEMA = _text_schema(
    "school_year", "test_type", "district_code", "district_name",
    "building_code", "building_name", "grade_content_tested",
    "report_category", "subject", "number_assessed", "percent_met",
)
EFFECTIVENESS_SCHEMA = _text_schema(
    "school_year", "district_code", "district_name", "building_code",
    "building_name", "assignment_type", "effectiveness_category",
    "staff_count", "total_count", "percentage",
)
ATRISK_SCHEMA = _text_schema(
    "school_year", "district_code", "district_name", "college_ready_cnt",
    "college_not_ready_cnt", "college_not_ready",
)

REPORT_SCHEMAS = {
    "enrollment_report": ENROLLMENT_SCHEMA,
    "assessment_report": ASSESSMENT_SCHEMA,
    "effectiveness_report": EFFECTIVENESS_SCHEMA,
    "atrisk_report": ATRISK_SCHEMA,
}

# The measure column of each report.
REPORT_MEASURES = {
    "enrollment_report": "pct_enrolled_ihe_6m",
    "assessment_report": "percent_met",
    "effectiveness_report": "percentage",
    "atrisk_report": "college_not_ready",
}


def read_report(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One report table from a data folder, all columns as declared text."""
    return read_table(spark, root, name, REPORT_SCHEMAS[name])


def read_report_csv(spark: SparkSession, paths, name: str,
                    columns: dict[str, str] | None = None) -> DataFrame:
    """Report CSV files with a header, every cell read as text.

    Columns are found by name in each file, in whatever order. ``columns``
    maps header names to the declared names; by default the header must
    already use them. ``source_file`` is the file name and ``line_no`` the
    record number (the header is 1), which equals the CSV line number when no
    quoted cell spans lines. Quoted cells may hold line breaks; still, no
    file is gathered into one task.
    """
    named = {declared: header for header, declared in (columns or {}).items()}
    wanted = [f.name for f in REPORT_SCHEMAS[name].fields if f.name not in ("source_file", "line_no")]
    records = csv_records(spark, paths)
    header = F.regexp_replace("record", "^\ufeff", "")
    headers = stored_side(records.where("record_no = 1").select("path", header.alias("header")))
    # No header has more cells than commas and one.
    width = (headers.agg(F.max(F.length("header") - F.length(F.replace("header", F.lit(","), F.lit(""))))).first()[0] or 0) + 1
    names = csv_cells(F.col("header"), width)
    places = headers.select("path", *[F.array_position(names, named.get(c, c)).cast("int").alias(f"at_{c}") for c in wanted])
    cells = records.where("record_no > 1").withColumn("cells", csv_cells(F.col("record"), width))
    return cells.join(stored_side(places), "path").select(
        F.element_at(F.split("path", "/"), -1).alias("source_file"), F.col("record_no").alias("line_no"),
        *[F.get("cells", F.col(f"at_{c}") - 1).alias(c) for c in wanted])
