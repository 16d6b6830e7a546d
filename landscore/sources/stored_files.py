"""Files kept whole in a table, one a row: ZIP archives, CSV reports, shapefiles.

Each reader unpacks the files where their rows lie and passes on bounded
batches, so a task holds the file itself and a few thousand of its records. One
file is one task's work; what is unpacked is worth storing before further use.
"""

from __future__ import annotations

import csv
import io
import lzma
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geo import ObliqueMercator
from ..functions.measures import MISSING_SPELLINGS
from .shapefile import GEOMETRY_TYPE, dbf_layout, read_shape

#: Records passed on at a time.
BATCH_RECORDS = 10_000


def _cells(batches: Iterator[pa.RecordBatch], *names: str):
    """The named cells of every row; binary ones as buffers, without a copy."""
    for batch in batches:
        for row in zip(*[batch.column(n) for n in names]):
            yield [None if not c.is_valid else c.as_buffer() if pa.types.is_binary(c.type) else c.as_py()
                   for c in row]


# ------------------------------------------------------------- ZIP archives

ARCHIVE_LINES = "archive string, member string, line_no long, line binary, problem string"
UNREADABLE = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, struct.error, EOFError, OSError,
              NotImplementedError, RuntimeError, ValueError)


def _line_batch(archive, member, first, lines, problem=None):
    n = len(lines)
    return pa.RecordBatch.from_arrays(
        [pa.array([archive] * n, pa.string()), pa.array([member] * n, pa.string()),
         pa.array([None if problem else i for i in range(first, first + n)], pa.int64()),
         pa.array(lines, pa.binary()), pa.array([problem] * n, pa.string())],
        names=["archive", "member", "line_no", "line", "problem"])


def _member_lines(archive, z, info):
    with z.open(info) as f:
        while f.read(1 << 20):  # fails on damage before any line goes out
            pass
    with z.open(info) as f:
        first, lines = 1, []
        for raw in f:
            lines.append(raw.removesuffix(b"\n"))
            if len(lines) == BATCH_RECORDS:
                yield _line_batch(archive, info.filename, first, lines)
                first, lines = first + len(lines), []
        if lines:
            yield _line_batch(archive, info.filename, first, lines)
        elif first == 1:
            yield _line_batch(archive, info.filename, 0, [None], "empty")


def _archive_lines(batches, suffix):
    for archive, content in _cells(batches, "archive", "content"):
        try:
            z = zipfile.ZipFile(pa.BufferReader(content if content is not None else b""))
        except UNREADABLE as e:
            yield _line_batch(archive, None, 0, [None], f"archive: {e}")
            continue
        for info in z.infolist():
            if info.filename.endswith(suffix):
                try:
                    yield from _member_lines(archive, z, info)
                except UNREADABLE as e:
                    yield _line_batch(archive, info.filename, 0, [None], f"member: {e}")


def archive_lines(archives: DataFrame, suffix: str = ".txt") -> DataFrame:
    """Lines of the members whose names end in ``suffix``, cut at line feeds only.

    ``archives``: archive, content. Returns archive, member, line_no (from 1), line
    (raw bytes) and problem. An archive or member that cannot be read whole gives
    no lines but one row that names the ``problem``; so does an empty member.
    """
    return archives.select("archive", "content").mapInArrow(
        lambda batches: _archive_lines(batches, suffix), ARCHIVE_LINES)


# -------------------------------------------------------------- CSV reports

# Header names that differ from the report tables' by more than case, spaces and underscores.
HEADER_NAMES = {
    "Total % Enrolled in an IHE within 0-6 months": "pct_enrolled_ihe_6m",
    "Total % Enrolled in an IHE within 0-12 months": "pct_enrolled_ihe_12m",
}


def _plain(name: str) -> str:
    return re.sub(r"[\s_]", "", name).lower()


def _report_records(batches, columns):
    csv.field_size_limit(2**31 - 1)
    missing = set(MISSING_SPELLINGS) - {"*"}
    known = {_plain(k): _plain(v) for k, v in HEADER_NAMES.items()}
    schema = pa.schema([("source_file", pa.string()), ("line_no", pa.int64()), *[(c, pa.string()) for c in columns]])

    def batch(name, first, records):
        texts = [[r[i] if i < len(r) and r[i] not in missing else None for r in records] for i in places]
        return pa.RecordBatch.from_arrays(
            [pa.array([name] * len(records), pa.string()), pa.array(range(first, first + len(records)), pa.int64()),
             *[pa.array(t, pa.string()) for t in texts]], schema=schema)

    for name, content in _cells(batches, "source_file", "content"):
        text = io.TextIOWrapper(io.BytesIO(content if content is not None else b""), "utf-8-sig", newline="")
        records = (r for r in csv.reader(text) if r)
        header = [known.get(_plain(h), _plain(h)) for h in next(records, [])]
        absent = [c for c in columns if _plain(c) not in header]
        if absent:
            raise ValueError(f"{name} has no column {', '.join(absent)}")
        places = [header.index(_plain(c)) for c in columns]
        first, waiting = 2, []
        for record in records:
            waiting.append(record)
            if len(waiting) == BATCH_RECORDS:
                yield batch(name, first, waiting)
                first, waiting = first + len(waiting), []
        if waiting:
            yield batch(name, first, waiting)


def report_records(files: DataFrame, columns: list[str]) -> DataFrame:
    """Records of CSV reports: source_file, line_no and the given text columns.

    ``files``: source_file, content. Columns are found by name in each file; a file
    that lacks one fails the job. ``line_no`` counts records, the header being the
    first. An empty cell or a spelling of a missing value is NULL, other text stays
    as it is; ``*`` is left for the measures to decode.
    """
    schema = ", ".join(["source_file string", "line_no long", *[f"{c} string" for c in columns]])
    return files.select("source_file", "content").mapInArrow(
        lambda batches: _report_records(batches, columns), schema)


# --------------------------------------------------------------- shapefiles

DEGREES, METRES = "degrees", "metres"
_POINT = pa.struct([("x", pa.float64()), ("y", pa.float64())])
_SHAPES = pa.schema([("shapefile", pa.string()), ("record_no", pa.int32()),
                     ("fields", pa.map_(pa.string(), pa.string())), ("unit", pa.string()),
                     ("geometry", pa.list_(pa.list_(pa.list_(_POINT))))])


def coordinate_unit(prj: str) -> str:
    """``degrees`` for longitude and latitude, ``metres`` for the state's oblique
    Mercator grid; any other coordinate system is an error."""
    if prj.lstrip().upper().startswith("GEOGCS"):
        return DEGREES
    found = {k.lower(): float(v) for k, v in re.findall(r'PARAMETER\s*\[\s*"([^"]+)"\s*,\s*([-+0-9.eE]+)', prj)}
    same = all(abs(found.get(k, float("inf")) - v) < 1e-6 for k, v in ObliqueMercator.PARAMETERS.items())
    unit = re.findall(r'UNIT\s*\[\s*"[^"]*"\s*,\s*([-+0-9.eE]+)', prj)
    if "hotine_oblique_mercator" in prj.lower() and same and unit and float(unit[-1]) == 1:
        return METRES
    raise ValueError(f"unknown coordinate system: {prj[:200]!r}")


def _shape_records(batches):
    for name, shp, dbf, prj in _cells(batches, "shapefile", "shp", "dbf", "prj"):
        unit = coordinate_unit(prj.to_pybytes().decode("utf-8-sig") if prj is not None else "")
        if dbf is None:
            raise ValueError(f"{name} has no attribute table")
        shp, dbf = memoryview(shp), memoryview(dbf)
        fields, start, width, _ = dbf_layout(io.BytesIO(dbf))
        rows, at, number = [], 100, 0
        while at < len(shp):
            (words,) = struct.unpack(">i", shp[at + 4:at + 8])
            record = bytes(dbf[start + width * number:start + width * (number + 1)])
            number += 1
            texts, pos = [], 1
            for field, size in fields:
                texts.append((field, record[pos:pos + size].decode("utf-8").strip(" \0") or None))
                pos += size
            rows.append({"shapefile": name, "record_no": number, "fields": texts, "unit": unit,
                         "geometry": read_shape(bytes(shp[at + 8:at + 8 + 2 * words]))})
            at += 8 + 2 * words
            if len(rows) == 500:
                yield pa.RecordBatch.from_pylist(rows, _SHAPES)
                rows = []
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _SHAPES)


def shape_records(files: DataFrame) -> DataFrame:
    """Records of polygon shapefiles: shapefile, record_no, fields (the attributes
    by name), unit (see :func:`coordinate_unit`) and geometry.

    ``files``: file_name, content. Files that share a name up to the extension
    form one shapefile.
    """
    def part(extension: str) -> Column:
        return F.first(F.when(F.lower(F.substring_index("file_name", ".", -1)) == extension, F.col("content")),
                       ignorenulls=True).alias(extension)

    name = F.regexp_replace("file_name", r"\.[^.]*\z", "").alias("shapefile")
    return (files.groupBy(name).agg(part("shp"), part("dbf"), part("prj")).where(F.col("shp").isNotNull())
            .mapInArrow(_shape_records, "shapefile string, record_no int, fields map<string, string>, "
                                        f"unit string, geometry {GEOMETRY_TYPE}"))
