"""Properties: grid cover, split/join identity, projection round trip."""

import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from landscore.functions.geo import ObliqueMercator
from landscore.functions.text import join_fields, split_fields, strip_whitespace
from landscore.plans import locations as lc


def test_tiles_cover_box(spark):
    xmin, ymin, xmax, ymax = lc.DEFAULT_BOX
    for n in (1, 4, 8, 13):
        tiles = lc.tile_grid_for(spark.range(1).select(F.lit(n).alias("grid_n"))).collect()
        assert sorted(t.tile_id for t in tiles) == list(range(1, n * n + 1))
        area = sum((t.tile_xmax - t.tile_xmin) * (t.tile_ymax - t.tile_ymin) for t in tiles)
        assert math.isclose(area, (xmax - xmin) * (ymax - ymin), rel_tol=1e-12)
        by = {t.tile_id: t for t in tiles}
        assert math.isclose(by[1].tile_xmin, xmin) and math.isclose(by[1].tile_ymin, ymin)
        assert math.isclose(by[n * n].tile_xmax, xmax) and math.isclose(by[n * n].tile_ymax, ymax)
        for t in tiles:
            c, r = (t.tile_id - 1) % n, (t.tile_id - 1) // n
            if c + 1 < n:
                assert by[t.tile_id + 1].tile_xmin == t.tile_xmax
            if r + 1 < n:
                assert by[t.tile_id + n].tile_ymin == t.tile_ymax


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30),
                min_size=1, max_size=20))
def test_split_then_join_is_identity(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    out = df.select(strip_whitespace(F.col("line")).alias("s")) \
        .select("s", join_fields(split_fields(F.col("s"))).alias("back"),
                F.size(split_fields(F.col("s"))).alias("n")).collect()
    for r, raw in zip(out, lines):
        assert r.s == raw.strip() and r.back == r.s and r.n == r.s.count("|") + 1


def forward(lon, lat, hom=ObliqueMercator()):
    """Forward oblique Mercator (variant A) in plain Python, for the round trip."""
    e = math.sqrt(hom.e2)
    phi, lam = math.radians(lat), math.radians(lon)
    t = math.tan(math.pi / 4 - phi / 2) / ((1 - e * math.sin(phi)) / (1 + e * math.sin(phi))) ** (e / 2)
    Q = hom.H / t ** hom.B
    S, T = (Q - 1 / Q) / 2, (Q + 1 / Q) / 2
    V = math.sin(hom.B * (lam - hom.lambda0))
    U = (-V * math.cos(hom.gamma0) + S * math.sin(hom.gamma0)) / T
    v = hom.A * math.log((1 - U) / (1 + U)) / (2 * hom.B)
    u = hom.A * math.atan2(S * math.cos(hom.gamma0) + V * math.sin(hom.gamma0),
                           math.cos(hom.B * (lam - hom.lambda0))) / hom.B
    x = v * math.cos(hom.alpha) + u * math.sin(hom.alpha) + hom.fe
    y = u * math.cos(hom.alpha) - v * math.sin(hom.alpha) + hom.fn
    return x, y


def test_projection_round_trip(spark):
    rnd = random.Random(7)
    pts = [(rnd.uniform(-90.5, -82.0), rnd.uniform(41.5, 48.5)) for _ in range(500)]
    rows = [(lon, lat, *forward(lon, lat)) for lon, lat in pts]
    df = spark.createDataFrame(rows, "lon double, lat double, x double, y double")
    hom = ObliqueMercator()
    for r in df.select("lon", "lat", hom.inverse(F.col("x"), F.col("y")).alias("p")).collect():
        assert abs(r.p.x - r.lon) < 1e-9 and abs(r.p.y - r.lat) < 1e-9
    # The published control points also satisfy the forward formula.
    x, y = forward(-84.5, 42.75)
    assert abs(x - 622629.859) < 0.01 and abs(y - 245483.089) < 0.01
