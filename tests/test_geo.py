"""Geometry jobs against plain-Python brute force over the same rows."""

import math
import os

import pytest
from pyspark.sql import functions as F

from landscore.functions.geo import ObliqueMercator, geometry_contains
from landscore.plans import districts as dj
from landscore.plans import locations as lc
from landscore.plans import parcels as pc
from landscore.plans import spatial as sp

from .compare import duck

SCALES = ["sf0.001", "sf0.01", "odd"]

CONTROL_POINTS = [
    (499840.252, 528600.303, -86.0, 45.3091666666667),
    (622629.859, 245483.089, -84.5, 42.75),
    (747336.254, 193311.641, -83.0, 42.25),
    (310233.725, 733358.892, -88.5, 47.125),
]


def py_inverse(x, y, hom=ObliqueMercator()):
    """Inverse oblique Mercator in plain Python (same published formulas)."""
    e2 = hom.e2
    v = (x - hom.fe) * math.cos(hom.alpha) - (y - hom.fn) * math.sin(hom.alpha)
    u = (y - hom.fn) * math.cos(hom.alpha) + (x - hom.fe) * math.sin(hom.alpha)
    S = math.sinh(-hom.B * v / hom.A)
    T = math.cosh(hom.B * v / hom.A)
    V = math.sin(hom.B * u / hom.A)
    U = (V * math.cos(hom.gamma0) + S * math.sin(hom.gamma0)) / T
    chi = math.pi / 2 - 2 * math.atan((hom.H / math.sqrt((1 + U) / (1 - U))) ** (1 / hom.B))
    phi = (chi + math.sin(2 * chi) * (e2 / 2 + 5 * e2**2 / 24 + e2**3 / 12 + 13 * e2**4 / 360)
           + math.sin(4 * chi) * (7 * e2**2 / 48 + 29 * e2**3 / 240 + 811 * e2**4 / 11520)
           + math.sin(6 * chi) * (7 * e2**3 / 120 + 81 * e2**4 / 1120)
           + math.sin(8 * chi) * (4279 * e2**4 / 161280))
    lam = hom.lambda0 - math.atan2(S * math.cos(hom.gamma0) - V * math.sin(hom.gamma0),
                                   math.cos(hom.B * u / hom.A)) / hom.B
    return math.degrees(lam), math.degrees(phi)


def test_control_points(spark):
    df = spark.createDataFrame(CONTROL_POINTS, "x double, y double, lon double, lat double")
    hom = ObliqueMercator()
    for r in df.select("lon", "lat", hom.inverse(F.col("x"), F.col("y")).alias("p")).collect():
        assert abs(r.p.x - r.lon) < 1e-7 and abs(r.p.y - r.lat) < 1e-7
    for x, y, lon, lat in CONTROL_POINTS:
        plon, plat = py_inverse(x, y)
        assert abs(plon - lon) < 1e-7 and abs(plat - lat) < 1e-7


def shapes(root):
    return duck(root).sql("SELECT objectid, dcode, shape_area, geometry FROM district_shapes").fetchall()


@pytest.mark.parametrize("scale", SCALES)
def test_boundaries_match_python(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    got = {r.objectid: r for r in dj.district_boundaries(spark, root).collect()}
    for oid, dcode, area, geom in shapes(root):
        g = got[oid].geometry
        assert got[oid].district_code == int(dcode)
        if geom is None:
            assert g is None
            continue
        for poly, gpoly in zip(geom, g):
            for ring, gring in zip(poly, gpoly):
                assert len(ring) == len(gring)
                for p, q in zip(ring, gring):
                    lon, lat = py_inverse(p["x"], p["y"])
                    assert abs(q.x - lon) < 1e-9 and abs(q.y - lat) < 1e-9


def signed_area(ring):
    return sum(ring[i]["x"] * ring[i + 1]["y"] - ring[i + 1]["x"] * ring[i]["y"]
               for i in range(len(ring) - 1)) / 2


@pytest.mark.parametrize("scale", SCALES)
def test_shape_stats_and_area(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    stats = {r.objectid: r for r in dj.district_shape_stats(spark, root).collect()}
    areas = {r.objectid: r for r in dj.district_area_check(spark, root).collect()}
    for oid, dcode, area, geom in shapes(root):
        s = stats[oid]
        if geom is None:
            assert s.polygons is None and s.valid is False and oid not in areas
            continue
        rings = [r for p in geom for r in p]
        assert s.polygons == len(geom) and s.rings == len(rings)
        assert s.holes == len(rings) - len(geom)
        assert s.vertices == sum(len(r) for r in rings)
        closed = all(r[0] == r[-1] for r in rings)
        cw = all(signed_area(p[0]) < 0 and all(signed_area(h) > 0 for h in p[1:]) for p in geom)
        assert s.all_closed == closed and s.shells_clockwise == cw
        assert s.valid == (closed and cw and all(len(r) >= 4 for r in rings))
        want = sum(abs(signed_area(p[0])) - sum(abs(signed_area(h)) for h in p[1:]) for p in geom)
        assert math.isclose(areas[oid].computed_area, want, rel_tol=1e-12)
        if area is None:
            assert areas[oid].rel_diff is None and areas[oid].ok is False


def py_adjacency(root):
    verts = {}
    for oid, dcode, area, geom in shapes(root):
        if geom is None:
            continue
        s = verts.setdefault(int(dcode), set())
        for p in geom:
            for r in p:
                s.update((v["x"], v["y"]) for v in r)
    out = {}
    codes = sorted(verts)
    for i, a in enumerate(codes):
        for b in codes[i + 1:]:
            n = len(verts[a] & verts[b])
            if n >= 2:
                out[(a, b)] = n
    return codes, out


@pytest.mark.parametrize("scale", SCALES)
def test_adjacency_and_components(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    codes, want = py_adjacency(root)
    got = {(r.district_a, r.district_b): r.shared_vertices
           for r in dj.district_adjacency(spark, root).collect()}
    assert got == want
    parent = {c: c for c in codes}

    def find(c):
        while parent[c] != c:
            c = parent[c]
        return c
    for a, b in want:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    comps = {c: find(c) for c in codes}
    sizes = {}
    for c in comps.values():
        sizes[c] = sizes.get(c, 0) + 1
    got = {r.district_code: (r.component, r.component_size)
           for r in dj.district_adjacency_components(spark, root).collect()}
    assert got == {c: (comps[c], sizes[comps[c]]) for c in codes}


def py_contains(geom, x, y):
    def crosses(ring):
        c = 0
        for a, b in zip(ring, ring[1:]):
            if (a["y"] > y) != (b["y"] > y):
                if x < a["x"] + (y - a["y"]) * (b["x"] - a["x"]) / (b["y"] - a["y"]):
                    c += 1
        return c % 2 == 1

    def on(ring):
        for a, b in zip(ring, ring[1:]):
            cross = (b["x"] - a["x"]) * (y - a["y"]) - (b["y"] - a["y"]) * (x - a["x"])
            if cross == 0 and min(a["x"], b["x"]) <= x <= max(a["x"], b["x"]) \
                    and min(a["y"], b["y"]) <= y <= max(a["y"], b["y"]):
                return True
        return False
    for poly in geom:
        if crosses(poly[0]) or on(poly[0]):
            if not any(crosses(h) and not on(h) for h in poly[1:]):
                return True
    return False


def _as_dicts(geom):
    return [[[{"x": p.x, "y": p.y} for p in r] for r in poly] for poly in geom]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_parcels_in_district_brute_force(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    bounds = [(r.district_code, _as_dicts(r.geometry))
              for r in dj.district_boundaries(spark, root).collect() if r.geometry is not None]
    parcels = sp.mi_parcel_points(spark, root).select(
        "clip", "block_level_longitude", "block_level_latitude").collect()
    want = set()
    for p in parcels:
        for code, geom in bounds:
            if py_contains(geom, p.block_level_longitude, p.block_level_latitude):
                want.add((p.clip, code))
    got = {(r.clip, r.district_code) for r in sp.parcels_in_district(spark, root).collect()}
    assert got == want


def test_polygon_with_hole_and_two_parts(spark):
    # Made-up squares: a shell 0..10 with a hole 4..6, and a second part 20..30.
    def ring(x0, y0, x1, y1, cw=True):
        pts = [(x0, y0), (x0, y1), (x1, y1), (x1, y0), (x0, y0)]
        return [{"x": float(a), "y": float(b)} for a, b in (pts if cw else pts[::-1])]
    geom = [[ring(0, 0, 10, 10), ring(4, 4, 6, 6, cw=False)], [ring(20, 20, 30, 30)]]
    pts = [(1.0, 1.0, True), (5.0, 5.0, False), (4.0, 5.0, True), (0.0, 3.0, True),
           (25.0, 25.0, True), (15.0, 15.0, False), (10.0, 10.0, True)]
    df = spark.createDataFrame([(geom, x, y, w) for x, y, w in pts],
                               "g array<array<array<struct<x:double,y:double>>>>, "
                               "x double, y double, want boolean")
    for r in df.select("want", geometry_contains(F.col("g"), F.col("x"), F.col("y")).alias("got")).collect():
        assert r.got == r.want


def haversine(lat1, lon1, lat2, lon2, r=6371008.8):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * \
        math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * r * math.asin(min(1.0, math.sqrt(a)))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_nearest_and_radius_brute_force(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    parcels = sp.mi_parcel_points(spark, root).select(
        "clip", "block_level_latitude", "block_level_longitude").collect()
    schools = sp.open_schools(spark, root).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).collect()
    got = {r.clip: r for r in sp.parcel_nearest_school(spark, root).collect()}
    assert len(got) == (len(parcels) if schools else 0)
    for p in parcels:
        best = min((haversine(p.block_level_latitude, p.block_level_longitude, s.latitude,
                              s.longitude), s.objectid) for s in schools)
        assert got[p.clip].objectid == best[1]
        assert math.isclose(got[p.clip].distance_m, best[0], rel_tol=1e-9, abs_tol=1e-6)
    scores = {}
    from landscore.plans import education as ed
    for r in ed.school_scores(spark, root).where(F.col("school_year") == "2022-23").collect():
        if r.log_correct_education_score is not None and math.isfinite(r.log_correct_education_score):
            scores.setdefault(r.school_code, []).append(r.log_correct_education_score)
    radius = {r.clip: r for r in sp.parcel_school_score_radius(spark, root).collect()}
    for p in parcels:
        vals = []
        for s in schools:
            code = int(s.entitycd) if s.entitycd.isdigit() else None
            if code in scores and haversine(p.block_level_latitude, p.block_level_longitude,
                                            s.latitude, s.longitude) <= 5000:
                vals.append(sum(scores[code]) / len(scores[code]))
        assert radius[p.clip].schools_within == len(vals)
        if vals:
            assert math.isclose(radius[p.clip].mean_log_score, sum(vals) / len(vals), rel_tol=1e-9)
        else:
            assert radius[p.clip].mean_log_score is None


def test_nearest_far_points(spark):
    # Made-up points: the only right point is far away, so only the widest
    # search level can settle the left points.
    left = spark.createDataFrame([(1, 42.0, -85.0), (2, -33.0, 151.0)], "lid long, lat double, lon double")
    right = spark.createDataFrame([(7, 10.0, 20.0), (9, 10.0, 20.0)], "rid long, lat double, lon double")
    got = {r.lid: r for r in sp.nearest_point(left, right).collect()}
    assert got[1].rid == 7 and got[2].rid == 7
    assert math.isclose(got[1].distance_m, haversine(42.0, -85.0, 10.0, 20.0), rel_tol=1e-9)


def test_tiles_containing_edges(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 1.0), (2.0, 2.0), (4.0, 4.0), (5.0, 5.0),
                                (None, 1.0)], "x double, y double")
    got = {}
    for r in lc.tiles_containing(df, "x", "y", n=2, box=(0.0, 0.0, 4.0, 4.0)).collect():
        got.setdefault((r.x, r.y), set()).add(r.tile_id)
    assert got == {(1.0, 1.0): {1}, (2.0, 1.0): {1, 2}, (2.0, 2.0): {1, 2, 3, 4}, (4.0, 4.0): {4}}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_density_grid(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    cur = pc.current_parcels(spark, root).where(
        F.col("block_level_latitude").isNotNull() & F.col("block_level_longitude").isNotNull()).collect()
    xmin, ymin, xmax, ymax = lc.DEFAULT_BOX
    sx, sy = (xmax - xmin) / 8, (ymax - ymin) / 8
    want = {t: [0, []] for t in range(1, 65)}
    for p in cur:
        x = 6378137 * math.radians(p.block_level_longitude)
        y = 6378137 * math.log(math.tan(math.pi / 4 + math.radians(p.block_level_latitude) / 2))
        for k in range(64):
            c, r = k % 8, k // 8
            if xmin + c * sx <= x <= xmin + (c + 1) * sx and ymin + r * sy <= y <= ymin + (r + 1) * sy:
                want[k + 1][0] += 1
                if p.total_value_calculated is not None and p.total_value_calculated > 0:
                    want[k + 1][1].append(p.total_value_calculated)
    got = {r.tile_id: r for r in sp.parcel_density_grid(spark, root).collect()}
    assert set(got) == set(want)
    for t, (n, vals) in want.items():
        assert got[t].parcels == n
        if vals:
            assert math.isclose(got[t].avg_value, sum(vals) / len(vals), rel_tol=1e-9)
        else:
            assert got[t].avg_value is None


def test_request_urls_decode(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    grid = {(r.grid_n, r.tile_id): r for r in lc.tile_grid(spark, root).collect()}
    for r in lc.tile_request_urls(spark, root).collect():
        assert "\n" not in r.url and r.url.startswith(lc.DEFAULT_BASE_URL + "?")
        q = lc.params_of(r.url)
        g = grid[(r.grid_n, r.tile_id)]
        assert q["geometry"]["spatialReference"] == {"latestWkid": 3857, "wkid": 102100}
        assert math.isclose(q["geometry"]["xmin"], g.tile_xmin) and \
            math.isclose(q["geometry"]["ymax"], g.tile_ymax)
        assert q["where"] == lc.WHERE_CLAUSE
        for k, v in lc.REQUEST_PARAMS.items():
            assert q[k] == v


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_district_features_from_pairs(spark, data_dir, scale):
    from landscore.plans import education as ed
    root = os.path.join(data_dir, scale)
    pairs = {(r.clip, r.district_code) for r in sp.parcels_in_district(spark, root).collect()}
    cur = {r.clip: r for r in pc.current_parcels(spark, root).collect()}
    codes = {r.district_code for r in dj.district_boundaries(spark, root).collect()}
    summary = {r.district_code: r for r in sp.district_parcel_summary(spark, root).collect()}
    assert set(summary) == codes
    for code in codes:
        clips = [c for c, d in pairs if d == code]
        vals = [cur[c].total_value_calculated for c in clips]
        valued = [v for v in vals if v is not None and v > 0]
        both = [(cur[c].total_value_calculated, cur[c].size_living) for c in clips
                if (cur[c].total_value_calculated or 0) > 0 and (cur[c].size_living or 0) > 0]
        s = summary[code]
        assert s.parcels == len(clips) and s.valued == len(valued)
        assert (s.avg_value is None) == (not valued)
        if valued:
            assert math.isclose(s.avg_value, sum(valued) / len(valued), rel_tol=1e-9)
        if both:
            assert math.isclose(s.value_per_sqft, sum(v for v, _ in both) / sum(a for _, a in both),
                                rel_tol=1e-9)
        else:
            assert s.value_per_sqft is None
    dscores = {}
    for r in ed.district_scores(spark, root).where(F.col("school_year") == "2022-23").collect():
        dscores.setdefault(r.district_code, []).append(r.log_correct_education_score)
    feats = {(r.clip, r.district_code): r for r in sp.parcel_with_district_score(spark, root).collect()}
    assert set(feats) == pairs
    for (clip, code), r in feats.items():
        logs = dscores.get(code, [])
        finite = [x for x in logs if x is not None and math.isfinite(x)]
        assert r.score_rows == len(logs)
        assert r.total_value_calculated == cur[clip].total_value_calculated
        if finite:
            assert math.isclose(r.district_log_score, sum(finite) / len(finite), rel_tol=1e-9)
        else:
            assert r.district_log_score is None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_mismatch_bbox_and_layers(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    bounds = [r for r in dj.district_boundaries(spark, root).collect()]
    with_geom = [(r.district_code, _as_dicts(r.geometry)) for r in bounds if r.geometry is not None]
    directory = duck(root).sql("SELECT objectid, entitycd, dcode, latitude, longitude "
                               "FROM school_directory").fetchall()
    got = {r.objectid: r for r in sp.school_district_mismatch(spark, root).collect()}
    placed = [d for d in directory if d[3] is not None and d[4] is not None]
    assert set(got) == {d[0] for d in placed}
    for oid, code, dcode, lat, lon in placed:
        inside = [c for c, g in with_geom if py_contains(g, lon, lat)]
        located = min(inside) if inside else None
        assert got[oid].located_district == located
        assert got[oid].matches == (located is not None and int(dcode) == located)
    box = {r.objectid: r for r in dj.district_bbox(spark, root).collect()}
    for r in bounds:
        if r.geometry is None:
            assert r.objectid not in box
            continue
        pts = [p for poly in r.geometry for ring in poly for p in ring]
        b = box[r.objectid]
        assert (b.min_lon, b.max_lon) == (min(p.x for p in pts), max(p.x for p in pts))
        assert (b.min_lat, b.max_lat) == (min(p.y for p in pts), max(p.y for p in pts))
    layer = {r.objectid: r for r in sp.district_polygons_with_scores(spark, root).collect()}
    assert set(layer) == {r.objectid for r in bounds}


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_model_features_agree_with_parts(spark, data_dir, scale):
    from landscore.plans import value_model as vm
    root = os.path.join(data_dir, scale)
    feats = {r.clip: r for r in vm.parcel_model_features(spark, root).collect()}
    parcels = {r.clip for r in sp.mi_parcel_points(spark, root).select("clip").collect()}
    assert set(feats) == parcels
    near = {r.clip: r for r in sp.parcel_nearest_school(spark, root).collect()}
    rad = {r.clip: r for r in sp.parcel_school_score_radius(spark, root).collect()}
    pairs = {}
    for r in sp.parcels_in_district(spark, root).collect():
        pairs.setdefault(r.clip, []).append(r.district_code)
    for clip, f in feats.items():
        assert f.nearest_school_code == near[clip].school_code
        assert f.schools_within == rad[clip].schools_within
        assert f.district_code == (min(pairs[clip]) if clip in pairs else None)
