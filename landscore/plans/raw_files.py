"""Jobs that start from the files as they were delivered: CSV reports, ZIP
archives of parcel lines, text extracts and shapefiles.

Files that lie whole in a table are unpacked once into a stored table (see
:mod:`landscore.sources.stored_files`); everything after that is the same
work as for tables, so both ways give the same results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..functions.geo import ObliqueMercator, reproject_geometry
from ..functions.measures import code_bigint
from ..functions.text import empty_to_null, field_at, split_fields
from ..operators.joins import stored_side
from ..session import work_path
from ..sources.parcels import read_parcel_lines
from ..sources.sinks import write_csv, write_table
from ..sources.stored_files import DEGREES, archive_lines, report_records, shape_records
from ..sources.tables import read_table
from . import education as ed
from . import parcels as pc
from .districts import GEOMETRY_SRID_KEY, LONLAT_SRID

# ------------------------------------------------------------------ reports

# The columns that the scores use of each report.
SCHOOL_REPORT_COLUMNS = {
    "enrollment": ["school_year", "district_code", "district_official_name", "building_code",
                   "building_official_name", "ihe_type", "subgroup", "gender", "pct_enrolled_ihe_6m"],
    "assessment": ["school_year", "test_type", "district_code", "building_code", "building_name",
                   "report_category", "subject", "percent_met"],
    "effectiveness": ["school_year", "district_code", "building_code", "building_name",
                      "effectiveness_category", "percentage"],
}
DISTRICT_REPORT_COLUMNS = {
    "atrisk": ["school_year", "district_code", "college_not_ready"],
    "enrollment": ["school_year", "district_code", "building_official_name", "ihe_type", "subgroup",
                   "gender", "pct_enrolled_ihe_6m"],
    "assessment": ["school_year", "test_type", "district_code", "building_name", "report_category",
                   "subject", "percent_met"],
}


def reports_from_files(files: DataFrame, columns: dict[str, list[str]]) -> ed.Reports:
    """The reports in ``files`` (report, source_file, content), each read once and stored."""
    return ed.Reports(**{
        report: stored_side(report_records(files.where(F.col("report") == report), used))
        for report, used in columns.items()})


def _scores(scores: DataFrame, csv_path: str | None) -> DataFrame:
    if csv_path:
        write_csv(scores, csv_path)
    return scores


def school_scores_from_csv(spark: SparkSession, root: str, csv_path: str | None = None) -> DataFrame:
    """Composite education score per school and year from raw CSV report files;
    with ``csv_path`` also written as CSV part files with a header."""
    reports = reports_from_files(read_table(spark, root, "report_files"), SCHOOL_REPORT_COLUMNS)
    return _scores(ed.school_scores_from_reports(reports), csv_path)


def district_scores_from_csv(spark: SparkSession, root: str, csv_path: str | None = None) -> DataFrame:
    """Composite education score per joined district row and year from raw CSV
    report files; with ``csv_path`` also written as CSV part files with a header."""
    reports = reports_from_files(read_table(spark, root, "report_files"), DISTRICT_REPORT_COLUMNS)
    return _scores(ed.district_scores_from_reports(reports), csv_path)


# ------------------------------------------------------------- ZIP archives

def extract_archives(spark: SparkSession, archives: DataFrame, out: str,
                     state: str = pc.DEFAULT_STATE) -> DataFrame:
    """Extract one state's lines from ``archives`` (archive, content) into ``out``.

    Writes ``out/lines`` (all lines as read), ``out/unread`` (archives and members
    that cannot be used, with the reason) and what
    :func:`landscore.plans.parcels.write_state_extract` writes. Returns archive,
    member, line_no, clip and line of every kept line.
    """
    write_table(archive_lines(archives), f"{out}/lines")
    found = spark.read.parquet(f"{out}/lines")
    lines = found.where(F.col("problem").isNull()).withColumn("extracted_at", F.lit(None).cast("timestamp"))
    headers = pc.bind_headers(lines)
    no_header = headers.where(F.col("field_count").isNull() | F.col("pos_situs_state").isNull()).select(
        *pc.FILE_KEY, F.when(F.col("field_count").isNull(), F.lit("header: not valid UTF-8"))
        .otherwise(F.lit(f"header: no {pc.STATE_FIELD}")).alias("problem"))
    write_table(found.where(F.col("problem").isNotNull()).select(*pc.FILE_KEY, "problem")
                .unionByName(no_header), f"{out}/unread")
    usable = lines.join(stored_side(no_header.select(*pc.FILE_KEY)), pc.FILE_KEY, "left_anti")
    return pc.write_state_extract(spark, usable, out, state).select(
        *pc.FILE_KEY, "line_no", "clip", "line")


def parcel_zip_extract(spark: SparkSession, root: str, state: str = pc.DEFAULT_STATE,
                       out: str | None = None) -> DataFrame:
    """One state's parcel lines straight from the ZIP archives, also written as delimited text."""
    return extract_archives(spark, read_table(spark, root, "parcel_archives"),
                            out or work_path(spark, "zip_extract"), state)


def compare_lines(spark: SparkSession, zipped: DataFrame, stored: DataFrame, out: str) -> DataFrame:
    """Compare two sets of lines (archive, member, line_no, line) by their place.

    Writes one row a place to ``out``, in a folder per outcome: ``equal``,
    ``changed``, ``zip_only`` or ``stored_only``, with both versions unless they
    are equal. Returns the counts per archive member.
    """
    place = ["archive", "member", "line_no"]
    a = zipped.select(*place, F.col("line").alias("zip_line"))
    b = stored.select(*place, F.col("line").alias("stored_line"))
    outcome = (F.when(F.col("stored_line").isNull(), "zip_only").when(F.col("zip_line").isNull(), "stored_only")
               .when(F.col("zip_line") == F.col("stored_line"), "equal").otherwise("changed"))
    pairs = a.join(b, place, "full").withColumn("outcome", outcome)
    differs = F.col("outcome") != "equal"
    write_table(pairs.select(*place, "outcome", *[F.when(differs, F.col(c)).alias(c) for c in ("zip_line", "stored_line")]),
                out, partition_by=["outcome"])

    def lines(name: str, *outcomes: str):
        return F.count(F.when(F.col("outcome").isin(*outcomes), 1)).alias(name)

    return spark.read.parquet(out).groupBy("archive", "member").agg(
        lines("zip_lines", "equal", "changed", "zip_only"),
        lines("stored_lines", "equal", "changed", "stored_only"),
        lines("equal_lines", "equal"), lines("changed_lines", "changed"),
        lines("zip_only_lines", "zip_only"), lines("stored_only_lines", "stored_only"))


def parcel_zip_round_trip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Compare the ZIP archives with the stored parcel lines, to find stale or incomplete loads.

    Writes ``out/unread`` (archives and members that cannot be read, with the reason)
    and ``out/lines`` (see :func:`compare_lines`).
    """
    out = out or work_path(spark, "zip_round_trip")
    found = stored_side(archive_lines(read_table(spark, root, "parcel_archives")))
    write_table(found.where(F.col("problem").isNotNull()).select(*pc.FILE_KEY, "problem"), f"{out}/unread")
    return compare_lines(spark, found.where(F.col("problem").isNull()), read_parcel_lines(spark, root), f"{out}/lines")


# ------------------------------------------------------------ text extracts

# Columns of the dataset and the fields of the text files that fill them.
LIVING_FIELD = "LIVING SQUARE FEET - ALL BUILDINGS"
TEXT_COLUMNS = {"living_square_feet" if f == LIVING_FIELD else f.lower().replace(" ", "_"): f
                for f in pc.PARCEL_FIELDS}


def text_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of pipe-delimited text files below ``path``, all text.

    Each file's first line names its fields. Empty and missing fields are NULL,
    fields beyond the header are dropped.
    """
    lines = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(path)
             .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"),
                     F.monotonically_increasing_id().alias("id"), "value"))
    # The first line of a file is the first one of its first block.
    first = F.min(F.struct("start", "id", "value"))
    header = split_fields(F.col("first.value"))
    headers = lines.groupBy("path").agg(first.alias("first")).select(
        "path", F.col("first.id").alias("header_id"),
        *[F.array_position(header, f).alias(f"at_{c}") for c, f in TEXT_COLUMNS.items()])
    fields = split_fields(F.col("value"))
    return (lines.join(stored_side(headers), "path").where(F.col("id") != F.col("header_id"))
            .withColumn("fields", fields)
            .select(*[empty_to_null(field_at(F.col("fields"), F.col(f"at_{c}").cast("int"))).alias(c)
                      for c in TEXT_COLUMNS]))


def partition_text(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Store the records of the text files below ``path`` with one folder per
    property code, as a new version of the dataset at ``out``, and read it back."""
    version = pc.write_partitioned(text_records(spark, path), out)
    schema = StructType([StructField(c, StringType()) for c in TEXT_COLUMNS])
    return spark.read.schema(schema).parquet(version).select(*TEXT_COLUMNS)


def parcel_text_partition(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The text files of the archive extract as a dataset by property code."""
    extract = work_path(spark, "zip_extract")
    parcel_zip_extract(spark, root, out=extract)
    return partition_text(spark, f"{extract}/text", out or work_path(spark, "text_partitions"))


# --------------------------------------------------------------- shapefiles

def district_boundaries_from_shapefile(spark: SparkSession, root: str, save_to: str | None = None) -> DataFrame:
    """District polygons in longitude and latitude, read from shapefiles.

    ``save_to`` optionally saves the table; the geometry column carries its
    coordinate system (EPSG:4326) in the column metadata.
    """
    records = stored_side(shape_records(read_table(spark, root, "district_shapefiles")))
    geometry = F.when(F.col("unit") == DEGREES, F.col("geometry")).otherwise(
        reproject_geometry(F.col("geometry"), ObliqueMercator().inverse))
    fields = F.col("fields")
    boundaries = records.select(
        "shapefile", "record_no", code_bigint(fields["DCode"]).alias("district_code"),
        fields["Name"].alias("district_name"), fields["Shape__Are"].try_cast("double").alias("district_area"),
        geometry.alias("geometry", metadata={GEOMETRY_SRID_KEY: LONLAT_SRID}))
    if save_to:
        write_table(boundaries, save_to)
        return spark.read.parquet(save_to)
    return boundaries
