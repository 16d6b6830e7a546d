"""Shapefiles written by the test (made-up districts) read back in parallel."""

import os
import struct
import tempfile

from pyspark.sql import functions as F

from landscore.functions.geo import geometry_area
from landscore.plans import districts as dj
from landscore.sources.shapefile import read_shapefiles


def _ring(x0, y0, x1, y1, clockwise=True):
    pts = [(x0, y0), (x0, y1), (x1, y1), (x1, y0), (x0, y0)]
    return pts if clockwise else pts[::-1]


def write_shapefile(base, records, fields):
    """records: list of (attrs dict, list of rings or None)."""
    shp_recs = []
    for i, (_, rings) in enumerate(records, 1):
        if rings is None:
            content = struct.pack("<i", 0)
        else:
            pts = [p for r in rings for p in r]
            parts, k = [], 0
            for r in rings:
                parts.append(k)
                k += len(r)
            xs, ys = [p[0] for p in pts], [p[1] for p in pts]
            content = struct.pack("<i4d2i", 5, min(xs), min(ys), max(xs), max(ys), len(rings), len(pts))
            content += struct.pack(f"<{len(parts)}i", *parts)
            content += b"".join(struct.pack("<2d", *p) for p in pts)
        shp_recs.append(struct.pack(">2i", i, len(content) // 2) + content)
    header = lambda length: (struct.pack(">7i", 9994, 0, 0, 0, 0, 0, length)
                             + struct.pack("<2i", 1000, 5) + struct.pack("<8d", *[0.0] * 8))
    body = b"".join(shp_recs)
    with open(base + ".shp", "wb") as f:
        f.write(header((100 + len(body)) // 2) + body)
    with open(base + ".shx", "wb") as f:
        f.write(header((100 + 8 * len(records)) // 2))
        off = 100
        for r in shp_recs:
            f.write(struct.pack(">2i", off // 2, (len(r) - 8) // 2))
            off += len(r)
    widths = dict(fields)
    rec_len = 1 + sum(widths.values())
    with open(base + ".dbf", "wb") as f:
        f.write(struct.pack("<4BIHH20x", 3, 124, 1, 1, len(records), 32 + 32 * len(fields) + 1, rec_len))
        for name, w in fields:
            f.write(name.encode().ljust(11, b"\x00") + b"C" + b"\x00" * 4 + bytes([w, 0]) + b"\x00" * 14)
        f.write(b"\x0d")
        for attrs, _ in records:
            f.write(b" " + b"".join(str(attrs.get(n, "")).encode("utf-8").ljust(w, b" ")[:w]
                                     for n, w in fields))
    with open(base + ".cpg", "w") as f:
        f.write("UTF-8")


def test_read_shapefile(spark):
    d = tempfile.mkdtemp(prefix="landscore-shp-")
    fields = [("OBJECTID", 6), ("DCode", 5), ("Name", 30), ("Shape__Are", 12)]
    recs = [
        ({"OBJECTID": 1, "DCode": "00010", "Name": "Plain", "Shape__Are": "100"},
         [_ring(0, 0, 10, 10)]),
        ({"OBJECTID": 2, "DCode": "00020", "Name": "With hole", "Shape__Are": "96"},
         [_ring(20, 0, 30, 10), _ring(24, 4, 26, 6, clockwise=False)]),
        ({"OBJECTID": 3, "DCode": "00030", "Name": "Two parts", "Shape__Are": ""},
         [_ring(40, 0, 45, 5), _ring(50, 0, 55, 5)]),
        ({"OBJECTID": 4, "DCode": "00040", "Name": "Null shape"}, None),
        ({"OBJECTID": 5, "DCode": "00050", "Name": "Škola Čertovo"}, [_ring(60, 0, 61, 1)]),
    ]
    write_shapefile(os.path.join(d, "districts"), recs, fields)
    path = os.path.join(d, "districts.shp")
    rows = {r.record: r for r in read_shapefiles(spark, [path], records_per_partition=2).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5]
    assert rows[5].Name == "Škola Čertovo" and rows[3].Shape__Are is None
    assert rows[4].geometry is None
    g2 = rows[2].geometry
    assert len(g2) == 1 and len(g2[0]) == 2 and len(g2[0][1]) == 5
    assert len(rows[3].geometry) == 2
    shapes = dj.shapes_from_shapefiles(spark, [path])
    stats = {r.objectid: r for r in shapes.select("objectid", "dcode", "shape_area").collect()}
    assert stats[1].dcode == "00010" and stats[1].shape_area == 100.0
    areas = {r.objectid: r.computed_area for r in shapes.where("geometry IS NOT NULL").select(
        "objectid", geometry_area(F.col("geometry")).alias("computed_area")).collect()}
    assert areas == {1: 100.0, 2: 96.0, 3: 50.0, 5: 1.0}
