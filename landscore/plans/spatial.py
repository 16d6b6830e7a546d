"""Spatial joins between parcels, schools and districts.

Point in polygon uses a cell cover: points look up their own cell, and only
those in a cell on a district's border are tested, against the edges nearby.
The cover is a small table (it grows with the number of districts, not with
parcels); it is stored first, so that Spark knows its size when it picks the join.

Nearest school and schools within a radius are exact searches between blocks of
points that lie together. Blocks are as small as places are dense, so that a town with
many parcels and many schools does not have each parcel meet each school.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geo import EARTH_RADIUS_M, haversine_m, web_mercator_x, web_mercator_y
from ..functions.measures import code_bigint
from ..operators.joins import stored_side
from ..operators.neighbours import nearest_in_group
from ..operators.point_blocks import nearest_of, totals_within
from ..operators.polygon_cover import cell_of, covered, polygon_cover
from ..operators.scoring import is_finite
from ..operators.tables import null_safe_join
from ..sources.tables import read_table
from . import education as ed
from .districts import boundaries_from_shapes, read_shapes
from .locations import DEFAULT_BOX, open_public_filter, tile_grid_for, tiles_containing
from .parcels import current_parcels
from .score_reports import summarize_district_scores

CELL_DEG = 0.05
DEFAULT_SCHOOL_YEAR = "2022-23"
DEFAULT_RADIUS_M = 5000.0


def _cell(v: Column, cell: float) -> Column:
    return F.floor(v / F.lit(cell)).cast("long")


# ------------------------------------------------------ point in polygon

def points_in_polygons(points: DataFrame, boundaries: DataFrame, lon: str, lat: str) -> DataFrame:
    """Pairs of point rows and the district polygons containing them.

    Adds ``objectid`` (district row) and ``district_code``; points in no
    district are absent.
    """
    cover = polygon_cover(boundaries.withColumn("_district", F.struct("objectid", "district_code")), "_district")
    p = points.where(F.col(lon).isNotNull() & F.col(lat).isNotNull()) \
        .withColumn("cx", cell_of(F.col(lon))).withColumn("cy", cell_of(F.col(lat)))
    return (p.join(stored_side(cover), ["cx", "cy"])
            .where(covered(F.col("near"), F.col(lon), F.col(lat)))
            .select(*points.columns, "_district.*"))


def mi_parcel_points(spark: SparkSession, root: str, state: str = "MI") -> DataFrame:
    """Current parcels of a state with both coordinates."""
    return current_parcels(spark, root).where(
        (F.col("situs_state") == state) & F.col("block_level_latitude").isNotNull()
        & F.col("block_level_longitude").isNotNull())


def parcel_district_pairs(spark: SparkSession, root: str, carry: tuple = (), points: DataFrame | None = None) -> DataFrame:
    """Distinct (clip, district_code) pairs, plus ``carry`` parcel columns.

    ``points`` are the parcels of :func:`mi_parcel_points`, if they are stored already.
    """
    parcels = (points or mi_parcel_points(spark, root)).select(
        "clip", *carry, F.col("block_level_longitude").alias("lon"),
        F.col("block_level_latitude").alias("lat"))
    bounds = boundaries_from_shapes(read_shapes(spark, root))
    return points_in_polygons(parcels, bounds, "lon", "lat") \
        .select("clip", "district_code", *carry).dropDuplicates(["clip", "district_code"])


def parcels_in_district(spark: SparkSession, root: str) -> DataFrame:
    """Each current Michigan parcel with the districts whose polygons contain it."""
    return parcel_district_pairs(spark, root)


def school_district_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Reported district of each directory school against the containing one."""
    d = read_table(spark, root, "school_directory").where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    bounds = boundaries_from_shapes(read_shapes(spark, root))
    inside = points_in_polygons(d.select(F.col("objectid").alias("school_oid"), "longitude", "latitude"),
                                bounds, "longitude", "latitude")
    located = inside.groupBy("school_oid").agg(F.min("district_code").alias("located_district"))
    j = d.join(located, d.objectid == located.school_oid, "left")
    reported = code_bigint(F.col("dcode"))
    return j.select("objectid", code_bigint(F.col("entitycd")).alias("school_code"),
                    reported.alias("reported_district"), "located_district",
                    F.coalesce(reported == F.col("located_district"), F.lit(False)).alias("matches"))


def district_parcel_summary(spark: SparkSession, root: str) -> DataFrame:
    """Parcel counts and value per district, districts without parcels included."""
    j = parcel_district_pairs(spark, root, ("total_value_calculated", "size_living"))
    v, s = F.col("total_value_calculated"), F.col("size_living")
    both = (v > 0) & (s > 0)
    stats = j.groupBy("district_code").agg(
        F.count(F.lit(1)).alias("parcels"),
        F.count(F.when(v > 0, 1)).alias("valued"),
        F.avg(F.when(v > 0, v)).alias("avg_value"),
        F.sum(F.when(both, v)).alias("_v"), F.sum(F.when(both, s)).alias("_s"))
    districts = boundaries_from_shapes(read_shapes(spark, root)).select("district_code").distinct()
    out = null_safe_join(districts, stats, ["district_code"], "left")
    return out.select("district_code",
                      F.coalesce("parcels", F.lit(0)).cast("bigint").alias("parcels"),
                      F.coalesce("valued", F.lit(0)).cast("bigint").alias("valued"),
                      "avg_value", (F.col("_v") / F.col("_s")).alias("value_per_sqft"))


def district_year_scores(spark: SparkSession, root: str, school_year: str) -> DataFrame:
    """score_rows and mean finite log score per district for one year."""
    ds = ed.district_scores(spark, root).where(F.col("school_year") == school_year)
    log = F.col("log_correct_education_score")
    return ds.groupBy("district_code").agg(
        F.count(F.lit(1)).alias("score_rows"),
        F.avg(F.when(is_finite(log), log)).alias("district_log_score"))


def parcel_with_district_score(spark: SparkSession, root: str,
                               school_year: str = DEFAULT_SCHOOL_YEAR, points: DataFrame | None = None) -> DataFrame:
    """Parcel and district pairs with value, size and the district's score."""
    pairs = parcel_district_pairs(spark, root, ("total_value_calculated", "size_living"), points)
    scores = district_year_scores(spark, root, school_year)
    j = null_safe_join(pairs, scores, ["district_code"], "left")
    return j.select("clip", "district_code", "total_value_calculated", "size_living",
                    F.coalesce("score_rows", F.lit(0)).cast("bigint").alias("score_rows"),
                    "district_log_score")


def home_value_score_link(spark: SparkSession, root: str) -> DataFrame:
    """How strongly district scores go with home values, per school year.

    Compares a parcel's district log score with the logarithm of its value per
    living square foot, over all parcel and district pairs that have both. Lower
    scores are better, so a negative correlation means dearer homes in better districts.
    """
    value, size = F.col("total_value_calculated"), F.col("size_living")
    homes = parcel_district_pairs(spark, root, ("total_value_calculated", "size_living")).where(
        (value > 0) & (size > 0)).select("district_code", F.ln(value / size).alias("y"))
    scores = summarize_district_scores(ed.district_scores(spark, root)).where(
        F.col("avg_log").isNotNull()).select("school_year", "district_code", F.col("avg_log").alias("x"))
    varies = {c: F.min(c) < F.max(c) for c in "xy"}
    return null_safe_join(homes, stored_side(scores), ["district_code"], "inner").groupBy("school_year").agg(
        F.count(F.lit(1)).alias("pairs"), F.countDistinct("district_code").alias("districts"),
        F.when(varies["x"] & varies["y"], F.corr("x", "y")).alias("correlation"),
        F.when(varies["x"], F.regr_slope("y", "x")).alias("slope"))


def district_polygons_with_scores(spark: SparkSession, root: str,
                                  school_year: str = DEFAULT_SCHOOL_YEAR) -> DataFrame:
    """District polygons in longitude/latitude with one year's score summary."""
    b = boundaries_from_shapes(read_shapes(spark, root))
    summary = summarize_district_scores(
        ed.district_scores(spark, root).where(F.col("school_year") == school_year)
    ).select("district_code", "score_rows", "avg_log")
    j = null_safe_join(b, summary, ["district_code"], "left")
    return j.select("objectid", "district_code", "district_name", "geometry",
                    F.coalesce("score_rows", F.lit(0)).cast("bigint").alias("score_rows"),
                    "avg_log")


def open_schools(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "school_directory").where(
        open_public_filter(F.col("enttypenm"), F.col("status")))


def school_points_with_scores(spark: SparkSession, root: str) -> DataFrame:
    """Open public school points with their scores for every year."""
    scores = ed.school_scores(spark, root)
    d = open_schools(spark, root).select(
        "objectid", "latitude", "longitude", code_bigint(F.col("entitycd")).alias("_code"))
    j = scores.join(d, scores.school_code == d._code)
    return j.select("school_year", "school_code", "school_name", "objectid", "latitude",
                    "longitude", "amalgam_education_score", "log_correct_education_score")


# ------------------------------------------------------- nearest school

def nearest_point(left: DataFrame, right: DataFrame) -> DataFrame:
    """Exact nearest ``right`` point for every ``left`` point.

    ``left``: lid, lat, lon. ``right``: rid (tie-break, smaller wins), lat,
    lon, plus payload columns. Returns lid, distance_m, rid and the payload of
    the nearest right row. Left rows get a result whenever ``right`` is not
    empty.
    """
    return nearest_of(stored_side(left.select("lid", "lat", "lon")), right)


def parcel_nearest_school(spark: SparkSession, root: str, points: DataFrame | None = None) -> DataFrame:
    """The nearest open public school of every current Michigan parcel."""
    parcels = (points or mi_parcel_points(spark, root)).select(
        F.col("clip").alias("lid"), F.col("block_level_latitude").alias("lat"),
        F.col("block_level_longitude").alias("lon"))
    schools = open_schools(spark, root).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        F.col("objectid").alias("rid"), F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"), code_bigint(F.col("entitycd")).alias("school_code"))
    n = nearest_point(parcels, schools)
    return n.select(F.col("lid").alias("clip"), F.col("rid").alias("objectid"),
                    "school_code", "distance_m")


def parcel_comparables(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Each Michigan parcel's value per living square foot against that of the nearest
    parcels with the same property code. A ratio far from 1 marks a value worth a second look."""
    value, size = F.col("total_value_calculated"), F.col("size_living")
    homes = mi_parcel_points(spark, root).where((value > 0) & (size > 0)).select(
        F.col("clip").alias("id"), F.col("property_indicator_code").alias("grp"),
        F.col("block_level_latitude").alias("lat"), F.col("block_level_longitude").alias("lon"),
        (value / size).alias("val"))
    rates = F.sort_array(F.transform("neighbours", lambda n: n["val"]))
    n = F.size("neighbours")
    middle = (F.get(rates, F.floor((n - 1) / 2).cast("int")) + F.get(rates, F.floor(n / 2).cast("int"))) / 2
    return nearest_in_group(stored_side(homes), k).select(
        F.col("id").alias("clip"), n.alias("comparables"),
        F.get("neighbours", n - 1)["distance_m"].alias("farthest_m"), middle.alias("median_rate"),
        (F.col("val") / middle).alias("value_ratio"))


# --------------------------------------------------------- radius search

def within_radius(left: DataFrame, right: DataFrame, radius_m: float,
                  cell: float = CELL_DEG, mean_of: str | None = None) -> DataFrame:
    """All (left, right) pairs within ``radius_m`` great-circle metres.

    ``left``: lid, lat, lon; ``right``: rid, lat, lon, payload. Right points
    are listed under every cell their radius can reach, so each left point
    only meets the right points of its own cell.

    With ``mean_of``, a payload column without NULLs, no pairs are formed: every left
    row comes once, with the number ``n`` of its pairs and their ``mean``.
    """
    if mean_of:
        return totals_within(stored_side(left.select("lid", "lat", "lon")), right, radius_m, mean_of)
    dphi = radius_m / EARTH_RADIUS_M
    rlat = F.col("lat")
    cos_lo = F.cos(F.radians(F.abs(rlat)) + F.lit(dphi))
    ratio = F.lit(math.sin(dphi / 2) ** 2) / (F.cos(F.radians(rlat)) * cos_lo)
    dlmb = F.when((cos_lo <= 0) | (ratio >= 1), F.lit(math.pi)) \
        .otherwise(2 * F.asin(F.sqrt(ratio)))
    dlon_deg = F.degrees(dlmb)
    dlat_deg = math.degrees(dphi)
    r = right.select(
        "*",
        F.explode(F.sequence(_cell(rlat - dlat_deg, cell), _cell(rlat + dlat_deg, cell))).alias("cy"))
    # Cells are numbered round the globe, so that the date line is no border.
    around = F.lit(math.ceil(360 / cell - 1e-9))
    west = _cell(F.col("lon") - dlon_deg, cell)
    r = r.withColumn("cx", F.explode(F.sequence(
        west, F.least(_cell(F.col("lon") + dlon_deg, cell), west + around - 1))))
    r = r.select(F.pmod("cx", around).alias("cx"), "cy", "rid", F.col("lat").alias("rlat"), F.col("lon").alias("rlon"),
                 *[c for c in right.columns if c not in ("rid", "lat", "lon")])
    lft = left.withColumn("cx", F.pmod(_cell(F.col("lon"), cell), around)).withColumn("cy", _cell(F.col("lat"), cell))
    pairs = lft.join(stored_side(r), ["cx", "cy"]).withColumn(
        "distance_m", haversine_m(F.col("lat"), F.col("lon"), F.col("rlat"), F.col("rlon")))
    return pairs.where(F.col("distance_m") <= radius_m).drop("cx", "cy")


def parcel_school_score_radius(spark: SparkSession, root: str,
                               school_year: str = DEFAULT_SCHOOL_YEAR,
                               radius_m: float = DEFAULT_RADIUS_M, points: DataFrame | None = None) -> DataFrame:
    """Scored schools within a radius of each Michigan parcel and their mean score."""
    parcels = (points or mi_parcel_points(spark, root)).select(
        F.col("clip").alias("lid"), F.col("block_level_latitude").alias("lat"),
        F.col("block_level_longitude").alias("lon"))
    scores = ed.school_scores(spark, root).where(F.col("school_year") == school_year)
    log = F.col("log_correct_education_score")
    per_code = scores.where(is_finite(log)).groupBy("school_code").agg(F.avg(log).alias("score"))
    schools = open_schools(spark, root).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        F.col("objectid").alias("rid"), F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"), code_bigint(F.col("entitycd")).alias("school_code"))
    scored = schools.join(per_code, "school_code").drop("school_code")
    return within_radius(parcels, scored, radius_m, mean_of="score").select(
        F.col("lid").alias("clip"), F.col("n").alias("schools_within"), F.col("mean").alias("mean_log_score"))


# ----------------------------------------------------------- density grid

def parcel_density_grid(spark: SparkSession, root: str, n: int = 8) -> DataFrame:
    """Current parcels and mean positive value per tile of the n x n grid."""
    cur = current_parcels(spark, root).where(
        F.col("block_level_latitude").isNotNull() & F.col("block_level_longitude").isNotNull())
    xy = cur.select("total_value_calculated",
                    web_mercator_x(F.col("block_level_longitude")).alias("x"),
                    web_mercator_y(F.col("block_level_latitude")).alias("y"))
    paired = tiles_containing(xy, "x", "y", n, DEFAULT_BOX)
    v = F.col("total_value_calculated")
    stats = paired.groupBy("tile_id").agg(F.count(F.lit(1)).alias("parcels"),
                                          F.avg(F.when(v > 0, v)).alias("avg_value"))
    tiles = tile_grid_for(spark.range(1).select(F.lit(n).cast("int").alias("grid_n")))
    j = tiles.select("tile_id").join(stats, "tile_id", "left")
    return j.select("tile_id", F.coalesce("parcels", F.lit(0)).cast("bigint").alias("parcels"),
                    "avg_value")
