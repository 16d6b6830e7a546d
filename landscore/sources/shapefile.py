"""Polygon shapefiles (``.shp`` with ``.shx`` and ``.dbf``) read in parallel.

``spark.read.format("shapefile")`` yields one row per record: ``source``
(the ``.shp`` path), ``record`` (1-based), every ``.dbf`` attribute as text
(trimmed; NULL when blank) and ``geometry`` as
``array<array<array<struct<x, y>>>>`` (polygons, rings, vertices). Rings
that run clockwise are shells and start a polygon; the others are holes and
join the polygon whose shell contains their first vertex. Null shapes give a
NULL geometry. Coordinates are left in the file's projection.

The ``.shx`` index has fixed 8-byte entries and ``.dbf`` records have a fixed
width, so a file is split into ranges of ``records_per_partition`` records
that executors read independently. The format follows the ESRI Shapefile
Technical Description (1998) and dBASE III tables. Paths must be readable by
the executors' Python workers (a local or shared mounted file system).
"""

from __future__ import annotations

import json
import os
import struct

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

POLYGON = 5
NULL_SHAPE = 0
GEOMETRY_TYPE = "array<array<array<struct<x:double,y:double>>>>"


def _sidecar(shp: str, ext: str) -> str:
    base, _ = os.path.splitext(shp)
    for cand in (base + ext, base + ext.upper()):
        if os.path.exists(cand):
            return cand
    raise FileNotFoundError(f"{base}{ext} not found next to {shp}")


def dbf_layout(f) -> tuple[list[tuple[str, int]], int, int, int]:
    """(name, width) per field, header length, record length and count of an
    open ``.dbf`` file."""
    count, header_len, record_len = struct.unpack("<IHH", f.read(32)[4:12])
    fields = []
    while True:
        d = f.read(32)
        if not d or d[0] == 0x0D:
            break
        fields.append((d[:11].split(b"\x00")[0].decode("ascii"), d[16]))
    return fields, header_len, record_len, count


def dbf_fields(path: str) -> tuple[list[tuple[str, int]], int, int, int]:
    """:func:`dbf_layout` of the file at ``path``."""
    with open(path, "rb") as f:
        return dbf_layout(f)


def _encoding(shp: str) -> str:
    try:
        with open(_sidecar(shp, ".cpg"), encoding="ascii") as f:
            name = f.read().strip()
        return name or "utf-8"
    except FileNotFoundError:
        return "utf-8"


def _signed_area(ring) -> float:
    return sum(ring[i][0] * ring[i + 1][1] - ring[i + 1][0] * ring[i][1]
               for i in range(len(ring) - 1)) / 2


def _inside(ring, x, y) -> bool:
    c = False
    for (ax, ay), (bx, by) in zip(ring, ring[1:]):
        if (ay > y) != (by > y) and x < ax + (y - ay) * (bx - ax) / (by - ay):
            c = not c
    return c


def _holds(shell, hole) -> bool:
    """Whether ``shell`` contains ``hole``; the two may touch at vertices."""
    corners = set(shell)
    (ax, ay), (bx, by) = hole[0], hole[1]
    return _inside(shell, *next((p for p in hole if p not in corners), ((ax + bx) / 2, (ay + by) / 2)))


def polygons_from_rings(rings):
    """Group rings into polygons: clockwise shells, each hole with the smallest
    shell that contains it."""
    polys = []
    holes = []
    for r in rings:
        if _signed_area(r) < 0:
            polys.append([r])
        else:
            holes.append(r)
    shells = sorted(polys, key=lambda p: -_signed_area(p[0]))
    for h in holes:
        owner = next((p for p in shells if _holds(p[0], h)), polys[-1] if polys else None)
        if owner is None:
            polys.append([h])
        else:
            owner.append(h)
    return [[[{"x": x, "y": y} for x, y in ring] for ring in poly] for poly in polys]


def read_shape(content: bytes):
    """Geometry of one record's content, or None for a null shape."""
    (kind,) = struct.unpack("<i", content[:4])
    if kind == NULL_SHAPE:
        return None
    if kind != POLYGON:
        raise ValueError(f"unsupported shape type {kind}")
    nparts, npoints = struct.unpack("<ii", content[36:44])
    parts = list(struct.unpack(f"<{nparts}i", content[44:44 + 4 * nparts]))
    off = 44 + 4 * nparts
    pts = struct.unpack(f"<{2 * npoints}d", content[off:off + 16 * npoints])
    xy = list(zip(pts[0::2], pts[1::2]))
    bounds = parts + [npoints]
    rings = [xy[bounds[i]:bounds[i + 1]] for i in range(nparts)]
    return polygons_from_rings(rings)


class _Range(InputPartition):
    def __init__(self, shp: str, first: int, last: int):
        super().__init__((shp, first, last))
        self.shp, self.first, self.last = shp, first, last


class ShapefileReader(DataSourceReader):
    def __init__(self, paths: list[str], fields: list[str], per_partition: int):
        self.paths, self.fields, self.per_partition = paths, fields, per_partition

    def partitions(self):
        out = []
        for shp in self.paths:
            n = (os.path.getsize(_sidecar(shp, ".shx")) - 100) // 8
            for a in range(0, n, self.per_partition):
                out.append(_Range(shp, a, min(n, a + self.per_partition)))
        return out

    def read(self, part: _Range):
        enc = _encoding(part.shp)
        dbf = _sidecar(part.shp, ".dbf")
        fields, header_len, record_len, _ = dbf_fields(dbf)
        with open(_sidecar(part.shp, ".shx"), "rb") as shx, open(part.shp, "rb") as shp, \
                open(dbf, "rb") as db:
            shx.seek(100 + 8 * part.first)
            index = shx.read(8 * (part.last - part.first))
            db.seek(header_len + record_len * part.first)
            for i in range(part.last - part.first):
                offset, length = struct.unpack(">ii", index[8 * i:8 * i + 8])
                shp.seek(2 * offset + 8)
                geom = read_shape(shp.read(2 * length))
                rec = db.read(record_len)
                values, pos = {}, 1
                for name, width in fields:
                    text = rec[pos:pos + width].decode(enc).strip()
                    values[name] = text or None
                    pos += width
                yield (part.shp, part.first + i + 1, *[values.get(n) for n in self.fields], geom)


class ShapefileDataSource(DataSource):
    """``spark.read.format("shapefile").option("paths", json_list)``; option
    ``records_per_partition`` (default 5000)."""

    @classmethod
    def name(cls):
        return "shapefile"

    def _paths(self):
        return json.loads(self.options["paths"])

    def _fields(self):
        return [n for n, _ in dbf_fields(_sidecar(self._paths()[0], ".dbf"))[0]]

    def schema(self):
        cols = ", ".join(f"`{n}` string" for n in self._fields())
        return f"source string, record long, {cols}, geometry {GEOMETRY_TYPE}"

    def reader(self, schema):
        return ShapefileReader(self._paths(), self._fields(),
                               int(self.options.get("records_per_partition", 5000)))


def read_shapefiles(spark: SparkSession, paths: list[str],
                    records_per_partition: int = 5000) -> DataFrame:
    """Records of polygon shapefiles with the same attribute layout."""
    spark.dataSource.register(ShapefileDataSource)
    return (spark.read.format("shapefile").option("paths", json.dumps(list(paths)))
            .option("records_per_partition", str(records_per_partition)).load())
