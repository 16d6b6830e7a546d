"""Parcel feed jobs: header binding, state extract, quarantine, counts,
the current-parcel table and the property-code dataset.

Every archive's line 1 names its fields, and layouts differ between
files, so each data line is read with the header of its own archive member.
The header table has one row per member; it is stored before the join, so that
Spark sees how small it is and sends it to the lines instead of shuffling them by
archive (one archive may hold a large share of all lines). Everything else is column expressions and grouped
aggregations with map-side combining.

Line states, in order: not valid UTF-8; too short to reach the archive's
``SITUS STATE`` field (empty lines included); otherwise the line carries a
state value, kept when it equals the requested state exactly.
"""

from __future__ import annotations

import re

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.measures import code_bigint, is_number
from ..functions.text import (decode_replacing, decode_strict, empty_to_null,
                              field_at, split_fields, strip_whitespace)
from ..operators.joins import stored_side
from ..operators.tables import last_by_order
from ..session import work_path
from ..sources.parcels import read_parcel_lines
from ..sources.markers import latest_version, next_version
from ..sources.sinks import write_table, write_text_files

# Field names of the parcel files, in their usual order.
PARCEL_FIELDS = [
    "CLIP", "FIPS CODE", "SITUS STATE", "SITUS CITY", "SITUS ZIP CODE",
    "PROPERTY INDICATOR CODE", "BLOCK LEVEL LATITUDE", "BLOCK LEVEL LONGITUDE",
    "TOTAL VALUE CALCULATED", "STATE USE DESCRIPTION", "ACRES",
    "UNIVERSAL BUILDING SQUARE FEET", "LIVING SQUARE FEET - ALL BUILDINGS",
    "YEAR BUILT",
]
# Fields that must hold a decimal number when not empty.
NUMERIC_FIELDS = [
    "BLOCK LEVEL LATITUDE", "BLOCK LEVEL LONGITUDE", "TOTAL VALUE CALCULATED",
    "ACRES", "UNIVERSAL BUILDING SQUARE FEET",
    "LIVING SQUARE FEET - ALL BUILDINGS", "YEAR BUILT",
]
STATE_FIELD = "SITUS STATE"
CLIP_FIELD = "CLIP"
CODE_FIELD = "PROPERTY INDICATOR CODE"
CLIP_PATTERN = r"^[0-9]{10}\z"

DEFAULT_STATE = "MI"

STATUS_INVALID = "invalid_utf8"
STATUS_SHORT = "too_short"
STATUS_KEPT = "kept"
STATUS_OTHER = "other_state"


def _pos_name(field: str) -> str:
    return "pos_" + re.sub(r"[^a-z0-9]+", "_", field.lower())


# ------------------------------------------------------------------ headers

# One file of the feed: each member of an archive has a header of its own.
FILE_KEY = ["archive", "member"]


def with_file_key(lines: DataFrame) -> DataFrame:
    """``lines`` with an unnamed member as empty text, so that it joins."""
    return lines.withColumn("member", F.coalesce("member", F.lit("")))


def bind_headers(lines: DataFrame) -> DataFrame:
    """One row per archive member: header text, field count and the 1-based
    position of every known field (NULL when absent or undecodable)."""
    header = strip_whitespace(decode_strict(F.col("line")))
    fields = split_fields(F.col("header"))
    h = with_file_key(lines.where(F.col("line_no") == 1)).select(*FILE_KEY, header.alias("header"))

    def position(name: str) -> Column:
        p = F.array_position(fields, name)
        return F.when(F.col("header").isNotNull() & (p > 0), p).cast("int")

    return h.select(
        *FILE_KEY, "header",
        F.when(F.col("header").isNotNull(), F.size(fields)).cast("int").alias("field_count"),
        *[position(f).alias(_pos_name(f)) for f in PARCEL_FIELDS],
    )


def parse_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Data lines (line_no > 1) decoded, stripped, split and bound to their
    own file's header, with a ``status`` per line for the given state rules."""
    headers = bind_headers(lines) if headers is None else headers
    data = with_file_key(lines.where(F.col("line_no") > 1))
    text = decode_strict(F.col("line"))
    parsed = data.select(
        "archive", "member", "line_no", "extracted_at", "line",
        text.isNotNull().alias("valid"),
        strip_whitespace(text).alias("stripped"),
    ).withColumn("fields", split_fields(F.col("stripped")))
    parsed = parsed.withColumn("n_fields", F.size("fields").cast("int"))
    return parsed.join(stored_side(headers.drop("header")), FILE_KEY, "left")


def field(name: str) -> Column:
    """The text of a named field of a parsed line under its archive's header."""
    return field_at(F.col("fields"), F.col(_pos_name(name)))


def reaches_state() -> Column:
    pos = F.col(_pos_name(STATE_FIELD))
    return (F.col("valid") & (F.col("stripped") != "") & pos.isNotNull()
            & (F.col("n_fields") >= pos))


def line_status(state: str) -> Column:
    return (F.when(~F.col("valid"), F.lit(STATUS_INVALID))
            .when(~F.coalesce(reaches_state(), F.lit(False)), F.lit(STATUS_SHORT))
            .when(field(STATE_FIELD) == state, F.lit(STATUS_KEPT))
            .otherwise(F.lit(STATUS_OTHER)))


def parcel_header_bind(spark: SparkSession, root: str) -> DataFrame:
    """Header, field count and positions of the extract's fields per archive."""
    h = bind_headers(read_parcel_lines(spark, root))
    return h.select("archive", "header", "field_count",
                    F.col(_pos_name(STATE_FIELD)).alias("state_position"),
                    F.col(_pos_name(CLIP_FIELD)).alias("clip_position"),
                    F.col(_pos_name(CODE_FIELD)).alias("code_position"))


def parcel_header_variants(spark: SparkSession, root: str) -> DataFrame:
    """Distinct header layouts with their archive and data-line counts."""
    lines = read_parcel_lines(spark, root)
    h = bind_headers(lines).select(*FILE_KEY, "header")
    per_file = (with_file_key(lines.where(F.col("line_no") > 1)).groupBy(*FILE_KEY)
                .agg(F.count(F.lit(1)).alias("data_lines")))
    joined = h.join(per_file, FILE_KEY, "left")
    return joined.groupBy("header").agg(
        F.countDistinct("archive").alias("archives"),
        F.coalesce(F.sum("data_lines"), F.lit(0)).cast("bigint").alias("data_lines"),
        F.min("archive").alias("first_archive"))


def parcel_split_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every decodable data line as its list of fields."""
    p = parse_lines(read_parcel_lines(spark, root))
    return p.where(F.col("valid")).select(
        "archive", "line_no", "fields", F.col("n_fields").alias("field_count"),
        F.coalesce(F.col("n_fields") == F.col("field_count"), F.lit(False)).alias("fits"))


# ------------------------------------------------------------ state extract

def classify_lines(lines: DataFrame, state: str = DEFAULT_STATE) -> DataFrame:
    """Parsed lines with their extract status for ``state``."""
    return parse_lines(lines).withColumn("status", line_status(state))


def extract_rows(classified: DataFrame) -> DataFrame:
    """Kept lines: archive, line_no, clip (the CLIP text) and the stripped line."""
    return classified.where(F.col("status") == STATUS_KEPT).select(
        "archive", "line_no", field(CLIP_FIELD).alias("clip"),
        F.col("stripped").alias("line"))


def extract_quarantine(classified: DataFrame) -> DataFrame:
    """Lines the extract cannot read, with their reason."""
    return classified.where(F.col("status").isin(STATUS_INVALID, STATUS_SHORT)).select(
        "archive", "line_no", F.col("status").alias("reason"),
        decode_replacing(F.col("line")).alias("line_text"))


# Lines of one archive member that share a text file.
LINES_PER_FILE = 1_000_000


def write_extract_text(rows: DataFrame, headers: DataFrame, out: str,
                       split_by: str | None = None) -> None:
    """Pipe-delimited text below ``out``, each file starting with the header of
    its archive member and holding the lines exactly as extracted.

    ``rows``: archive, member, line_no, line and the optional column
    ``split_by``, which gets a folder per value. A file holds up to
    ``LINES_PER_FILE`` lines, so a huge member is written by many tasks.
    """
    folders = ["file", "archive", *([split_by] if split_by else [])]
    slice_no = F.floor(F.col("line_no") / LINES_PER_FILE).cast("string")
    lines = rows.withColumn("file", F.concat_ws(".", "member", slice_no))
    tops = (lines.select("member", *folders).distinct()
            .join(stored_side(headers.select(*FILE_KEY, "header")), FILE_KEY)
            .select(*folders, F.lit(0).cast("bigint").alias("line_no"), F.col("header").alias("line")))
    write_text_files(lines.select(*folders, "line_no", "line").unionByName(tops),
                     "line", folders, ["line_no"], out)


def _compact(classified: DataFrame) -> DataFrame:
    """The columns both extract outputs need, parsed once."""
    bad = F.col("status").isin(STATUS_INVALID, STATUS_SHORT)
    return classified.select(
        *FILE_KEY, "line_no", "status", field(CLIP_FIELD).alias("clip"),
        field(STATE_FIELD).alias("situs_state"), F.col("stripped").alias("line"),
        F.when(bad, decode_replacing(F.col("line"))).alias("line_text"))


def _write_outputs(compact: DataFrame, rows: DataFrame, out: str) -> None:
    compact = compact.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_table(rows, f"{out}/rows")
        write_table(compact.where(F.col("status").isin(STATUS_INVALID, STATUS_SHORT)).select(
            "archive", "line_no", F.col("status").alias("reason"), "line_text"),
            f"{out}/quarantine")
    finally:
        compact.unpersist()


def write_state_extract(spark: SparkSession, lines: DataFrame, out: str,
                        state: str = DEFAULT_STATE) -> DataFrame:
    """Extract ``state``'s lines into ``out``.

    Writes ``out/rows`` (Parquet: archive, member, line_no, clip, line),
    ``out/quarantine`` (Parquet: archive, line_no, reason, line_text) and
    ``out/text`` (pipe-delimited files, header first). Lines are parsed once
    for both tables. Returns the rows table.
    """
    compact = _compact(classify_lines(lines, state)).where(F.col("status") != STATUS_OTHER)
    kept = compact.where(F.col("status") == STATUS_KEPT).select(*FILE_KEY, "line_no", "clip", "line")
    _write_outputs(compact, kept, out)
    rows = spark.read.parquet(f"{out}/rows")
    write_extract_text(rows, bind_headers(lines), f"{out}/text")
    return rows


def run_state_extract(spark: SparkSession, lines: DataFrame, out: str,
                      state: str = DEFAULT_STATE) -> DataFrame:
    """:func:`write_state_extract`, returning the rows without ``member``."""
    return write_state_extract(spark, lines, out, state).drop("member")


def parcel_state_extract(spark: SparkSession, root: str, state: str = DEFAULT_STATE,
                         out: str | None = None) -> DataFrame:
    """One state's parcel lines from all archives, written as delimited text."""
    out = out or work_path(spark, "state_extract")
    return run_state_extract(spark, read_parcel_lines(spark, root), out, state)


def parcel_extract_audit(spark: SparkSession, root: str,
                         state: str = DEFAULT_STATE) -> DataFrame:
    """Per archive: data lines, kept, other-state and quarantined counts."""
    lines = read_parcel_lines(spark, root)
    c = classify_lines(lines, state)
    archives = lines.select("archive").distinct()
    counts = c.groupBy("archive").agg(
        F.count(F.lit(1)).alias("data_lines"),
        *[F.count(F.when(F.col("status") == s, 1)).alias(n) for s, n in [
            (STATUS_KEPT, "kept"), (STATUS_OTHER, "other_state"),
            (STATUS_INVALID, "invalid_utf8"), (STATUS_SHORT, "too_short")]])
    out = archives.join(counts, "archive", "left")
    return out.select("archive", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n)
                                   for n in ["data_lines", "kept", "other_state",
                                             "invalid_utf8", "too_short"]])


def parcel_state_split(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """All lines that carry a state value, split by that value in one pass.

    Writes ``out/rows`` (Parquet, partitioned by situs_state),
    ``out/quarantine`` and ``out/text`` (one folder per state value and
    archive, header first). Returns the rows table.
    """
    out = out or work_path(spark, "state_split")
    lines = read_parcel_lines(spark, root)
    compact = _compact(classify_lines(lines, DEFAULT_STATE))
    carried = compact.where(F.col("status").isin(STATUS_KEPT, STATUS_OTHER)).select(
        *FILE_KEY, "line_no", "situs_state", "line")
    _write_outputs(compact, carried, out)
    written = spark.read.parquet(f"{out}/rows")
    write_extract_text(written, bind_headers(lines), f"{out}/text", split_by="situs_state")
    return written.drop("member")


# ------------------------------------------------------------- quarantine

def _is_number(text: Column) -> Column:
    return is_number(text)


def bad_row_reason() -> Column:
    """The first failed check of a data line, NULL when it passes all."""
    bad_number = None
    for name in NUMERIC_FIELDS:
        v = field(name)
        c = F.coalesce(v.isNotNull() & (v != "") & ~_is_number(v), F.lit(False))
        bad_number = c if bad_number is None else bad_number | c
    n, h = F.col("n_fields"), F.col("field_count")
    return (F.when(~F.col("valid"), F.lit("invalid_utf8"))
            .when(F.col("stripped") == "", F.lit("empty"))
            .when(n < h, F.lit("short"))
            .when(n > h, F.lit("long"))
            .when(~F.coalesce(field(CLIP_FIELD).rlike(CLIP_PATTERN), F.lit(False)),
                  F.lit("bad_clip"))
            .when(bad_number, F.lit("bad_number")))


def bad_rows(lines: DataFrame) -> DataFrame:
    p = parse_lines(lines).withColumn("reason", bad_row_reason())
    return p.where(F.col("reason").isNotNull()).select(
        "archive", "line_no", "reason", decode_replacing(F.col("line")).alias("line_text"))


def parcel_bad_rows_quarantine(spark: SparkSession, root: str,
                               out: str | None = None) -> DataFrame:
    """Write unreadable data lines with their first failed check; return them."""
    out = out or work_path(spark, "parcel_quarantine")
    write_table(bad_rows(read_parcel_lines(spark, root)), out)
    return spark.read.parquet(out)


# ------------------------------------------------------------------ counts

def parcel_state_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines and distinct CLIP texts per state value exactly as written."""
    p = parse_lines(read_parcel_lines(spark, root))
    return (p.where(reaches_state())
            .select(field(STATE_FIELD).alias("situs_state"), field(CLIP_FIELD).alias("clip"))
            .groupBy("situs_state")
            .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("clip").alias("parcels")))


def parcel_distinct_clips_approx(spark: SparkSession, root: str,
                                 lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct CLIPs per state value from mergeable HLL sketches.

    With ``lg_config_k`` = 16 the relative standard error is about 0.4%; small
    groups stay in the sketch's exact list mode.
    """
    p = parse_lines(read_parcel_lines(spark, root))
    return (p.where(reaches_state())
            .select(field(STATE_FIELD).alias("situs_state"), field(CLIP_FIELD).alias("clip"))
            .groupBy("situs_state")
            .agg(F.round(F.hll_sketch_estimate(F.hll_sketch_agg("clip", lg_config_k)))
                 .cast("bigint").alias("approx_parcels")))


def county_counts(parsed: DataFrame) -> DataFrame:
    """Lines and distinct CLIPs per county code over lines with a full header
    width, with each county's share of all counted lines."""
    counted = parsed.where(F.col("valid") & (F.col("n_fields") >= F.col("field_count")))
    groups = (counted.select(field("FIPS CODE").alias("fips_code"),
                             field(CLIP_FIELD).alias("clip"))
              .groupBy("fips_code")
              .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("clip").alias("parcels")))
    # The total is a scalar subquery over the grouped table, evaluated once.
    total = groups.agg(F.sum("lines")).scalar()
    return groups.withColumn("share", F.col("lines") / total)


def parcel_county_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines and distinct parcels per county code, with each county's share."""
    return county_counts(parse_lines(read_parcel_lines(spark, root)))


# --------------------------------------------------------- current parcels

LISTING_ORDER = ["extracted_at", "archive", "line_no"]

MASTER_COLUMNS = [
    "clip", "situs_state", "fips_code", "property_indicator_code",
    "status_use_description", "total_value_calculated", "block_level_latitude",
    "block_level_longitude", "size_living", "archive", "line_no", "extracted_at",
]


def number_or_null(text: Column) -> Column:
    """A decimal number as double; empty, NULL or other text gives NULL."""
    return F.when(_is_number(text), text.cast("double"))


def strict_number(text: Column, what: str) -> Column:
    """A decimal number as double; NULL or empty gives NULL, other text fails."""
    message = F.concat(F.lit(f"not a number in {what}: '"), text, F.lit("'"))
    return (F.when(text.isNull() | (text == ""), F.lit(None).cast("double"))
            .when(_is_number(text), text.cast("double"))
            .otherwise(F.raise_error(message).cast("double")))


def accepted_lines(parsed: DataFrame) -> DataFrame:
    """Decodable lines at least as wide as their header, with a 10-digit CLIP."""
    return parsed.where(F.col("valid") & (F.col("n_fields") >= F.col("field_count"))
                        & F.coalesce(field(CLIP_FIELD).rlike(CLIP_PATTERN), F.lit(False)))


def listings(parsed: DataFrame) -> DataFrame:
    """Accepted lines in the layout of the current-parcel table."""
    return accepted_lines(parsed).select(
        field(CLIP_FIELD).try_cast("bigint").alias("clip"),
        empty_to_null(field(STATE_FIELD)).alias("situs_state"),
        empty_to_null(field("FIPS CODE")).alias("fips_code"),
        empty_to_null(field(CODE_FIELD)).alias("property_indicator_code"),
        field("STATE USE DESCRIPTION").alias("status_use_description"),
        number_or_null(field("TOTAL VALUE CALCULATED")).alias("total_value_calculated"),
        number_or_null(field("BLOCK LEVEL LATITUDE")).alias("block_level_latitude"),
        number_or_null(field("BLOCK LEVEL LONGITUDE")).alias("block_level_longitude"),
        number_or_null(field("LIVING SQUARE FEET - ALL BUILDINGS")).alias("size_living"),
        "archive", "line_no", "extracted_at",
    )


def upsert_parcels(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge listings into a current table: one row per CLIP, where the latest
    (extracted_at, archive, line_no) wins. Merging batches one after another
    gives the same table as one merge of everything."""
    merged = incoming if current is None else current.select(*MASTER_COLUMNS) \
        .unionByName(incoming.select(*MASTER_COLUMNS))
    return last_by_order(merged, ["clip"], LISTING_ORDER).select(*MASTER_COLUMNS)


def current_parcels(spark: SparkSession, root: str) -> DataFrame:
    """The current parcel table over the whole feed."""
    return upsert_parcels(None, listings(parse_lines(read_parcel_lines(spark, root))))


def parcel_master_upsert(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge the feed into the current parcel table at ``table`` and return it.

    When ``table`` holds an earlier version it is merged with the feed and
    the result is written as a new version next to it; otherwise the table
    is created. The newest version folder is ``<table>/v=<n>``.
    """
    table = table or work_path(spark, "parcel_master")
    incoming = listings(parse_lines(read_parcel_lines(spark, root)))
    latest = latest_version(spark, table)
    current = spark.read.parquet(latest) if latest else None
    merged = upsert_parcels(current, incoming)
    path = f"{table}/v={next_version(spark, table)}"
    write_table(merged, path)
    return spark.read.parquet(path)


def parcel_duplicate_clips(spark: SparkSession, root: str) -> DataFrame:
    """CLIPs listed more than once, with how their listings differ."""
    p = accepted_lines(parse_lines(read_parcel_lines(spark, root)))
    rows = p.select(field(CLIP_FIELD).try_cast("bigint").alias("clip"), "archive",
                    F.coalesce(field("TOTAL VALUE CALCULATED"), F.lit("")).alias("value_text"),
                    "stripped")
    g = rows.groupBy("clip").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("archive").alias("archives"),
        F.countDistinct("value_text").alias("value_variants"),
        F.countDistinct("stripped").alias("_texts"))
    return g.where(F.col("lines") >= 2).select(
        "clip", "lines", "archives", "value_variants",
        (F.col("lines") - F.col("_texts")).alias("exact_repeats"))


def parcel_value_by_county(spark: SparkSession, root: str) -> DataFrame:
    """Parcel counts and value statistics per county and property code."""
    cur = current_parcels(spark, root)
    v = F.col("total_value_calculated")
    valued = F.when(v > 0, v)
    return cur.groupBy("fips_code", "property_indicator_code").agg(
        F.count(F.lit(1)).alias("parcels"),
        F.count(valued).alias("valued"),
        F.sum(valued).alias("total_value"),
        F.avg(valued).alias("avg_value"),
        F.min(valued).alias("min_value"),
        F.max(valued).alias("max_value"))


def parcel_value_quantiles_approx(spark: SparkSession, root: str,
                                  accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of current value per county."""
    cur = current_parcels(spark, root).where(F.col("total_value_calculated") > 0)
    q = F.percentile_approx("total_value_calculated", [0.5, 0.9], accuracy)
    return cur.groupBy("fips_code").agg(F.count(F.lit(1)).alias("parcels"), q.alias("_q")) \
        .select("fips_code", "parcels", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def parcel_use_description_top(spark: SparkSession, root: str, k: int = 10,
                               state: str = DEFAULT_STATE) -> DataFrame:
    """The ``k`` most common use descriptions among current parcels of a state."""
    cur = current_parcels(spark, root).where(F.col("situs_state") == state)
    g = cur.groupBy("status_use_description").agg(F.count(F.lit(1)).alias("parcels"))
    order = [F.col("parcels").desc(), F.col("status_use_description").asc_nulls_last()]
    # orderBy + limit keeps the top k of every partition before merging them.
    top = g.orderBy(*order).limit(k)
    return (top.withColumn("rank_no", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank_no", "status_use_description", "parcels"))


# ------------------------------------------------- property-code dataset

PARTITION_COLUMN = "property_indicator_code"


def parcel_records(classified: DataFrame) -> DataFrame:
    """Kept lines as records of the known fields, all text; empty or missing
    trailing fields are NULL. The property code is also the partition
    column ``property_indicator_code``."""
    kept = classified.where(F.col("status") == STATUS_KEPT)
    return kept.select(*[empty_to_null(field(f)).alias(f) for f in PARCEL_FIELDS
                         if f != CODE_FIELD],
                       empty_to_null(field(CODE_FIELD)).alias(PARTITION_COLUMN))


def write_partitioned(records: DataFrame, root: str, column: str = PARTITION_COLUMN) -> str:
    """Write a new version of the dataset at ``root`` with one folder per
    ``column`` value and return its path (``<root>/v=<n>``).

    The new version replaces the earlier ones for readers
    (:func:`read_partition` reads the latest complete version); older
    versions are left in place. Rows are rebalanced by the column first so
    each folder gets few, evenly sized files even when one value holds most
    rows.
    """
    path = f"{root}/v={next_version(records.sparkSession, root)}"
    write_table(records.hint("rebalance", column), path, partition_by=[column])
    return path


def dataset_path(spark: SparkSession, root: str) -> str:
    """The latest complete version of a dataset written by
    :func:`write_partitioned` (or ``root`` itself when it is unversioned)."""
    return latest_version(spark, root) or root


def read_partition(spark: SparkSession, root: str, value: str | None,
                   column: str = PARTITION_COLUMN) -> DataFrame:
    """Read one ``column=value`` folder of the latest version as text
    columns; only that folder is scanned. The partition column is not part
    of the result."""
    from pyspark.sql.types import StringType, StructField, StructType
    schema = StructType([StructField(f, StringType()) for f in PARCEL_FIELDS
                         if f != CODE_FIELD] + [StructField(column, StringType())])
    df = spark.read.schema(schema).parquet(dataset_path(spark, root))
    cond = F.col(column).isNull() if value is None else F.col(column) == value
    return df.where(cond).drop(column)


def parcel_partition_write(spark: SparkSession, root: str, out: str | None = None,
                           state: str = DEFAULT_STATE) -> DataFrame:
    """Write the extracted records by property code as a new version of the
    dataset at ``out``; return rows per written folder."""
    out = out or work_path(spark, "parcel_partitions")
    path = write_partitioned(parcel_records(classify_lines(read_parcel_lines(spark, root), state)),
                             out)
    from pyspark.sql.types import StringType, StructField, StructType
    written = spark.read.schema(StructType([StructField(PARTITION_COLUMN, StringType())])) \
        .parquet(path)
    return written.groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("parcel_rows"))


def points_from_xy(lon: Column, lat: Column) -> Column:
    """A longitude/latitude point, NULL when either coordinate is NULL."""
    return F.when(lon.isNotNull() & lat.isNotNull(),
                  F.struct(lon.alias("x"), lat.alias("y")))


def clean_parcels(records: DataFrame) -> DataFrame:
    """Typed point table from text records; non-numeric text fails the job."""
    def num(name: str) -> Column:
        return strict_number(F.col(f"`{name}`"), name)

    lat, lon = num("BLOCK LEVEL LATITUDE"), num("BLOCK LEVEL LONGITUDE")
    return records.select(
        code_bigint(F.col(CLIP_FIELD)).alias("clip"),
        lat.alias("block_level_latitude"),
        lon.alias("block_level_longitude"),
        num("TOTAL VALUE CALCULATED").alias("total_value_calculated"),
        F.col("`STATE USE DESCRIPTION`").alias("status_use_description"),
        num("ACRES").alias("size_parcel"),
        num("UNIVERSAL BUILDING SQUARE FEET").alias("size_building"),
        num("LIVING SQUARE FEET - ALL BUILDINGS").alias("size_living"),
    ).withColumn("geometry", points_from_xy(F.col("block_level_longitude"),
                                            F.col("block_level_latitude")))


def parcel_partition_points(spark: SparkSession, root: str, code: str = "10",
                            dataset: str | None = None,
                            save_to: str | None = None) -> DataFrame:
    """One property-code folder as a typed point table.

    ``dataset`` is a folder written by :func:`parcel_partition_write`; when
    omitted, the dataset is first written from the feed. ``save_to``
    optionally saves the typed table.
    """
    if dataset is None:
        dataset = work_path(spark, "parcel_partitions")
        write_partitioned(parcel_records(classify_lines(read_parcel_lines(spark, root))), dataset)
    points = clean_parcels(read_partition(spark, dataset, code))
    if save_to:
        write_table(points, save_to)
        return spark.read.parquet(save_to)
    return points
