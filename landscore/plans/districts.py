"""School district boundaries: reprojection, shape checks, extents and the
adjacency graph.

District shapes come in the state's oblique Mercator projection (metres).
Reprojection is a nested ``transform`` over polygons, rings and vertices, so
it runs per row on the executors without a geometry library. Adjacency is a
self-join on exact shared vertex positions after de-duplicating vertices per
district; the regions are its connected components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geo import (ObliqueMercator, geometry_area, geometry_length,
                             geometry_vertices, reproject_geometry,
                             ring_closed, ring_signed_area)
from ..functions.measures import code_bigint
from ..operators.border_lines import simplify_borders
from ..operators.components import connected_components
from ..sources.sinks import write_table
from ..sources.tables import read_table

GEOMETRY_SRID_KEY = "srid"
LONLAT_SRID = 4326


def read_shapes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "district_shapes")


# Attribute names of the state's district shapefile and their table columns.
SHAPEFILE_FIELDS = {"OBJECTID": "objectid", "DCode": "dcode", "Name": "name",
                    "Shape__Are": "shape_area", "Shape__Len": "shape_length", "ISD": "isd"}


def shapes_from_shapefiles(spark: SparkSession, paths: list[str],
                           fields: dict[str, str] | None = None) -> DataFrame:
    """Shapefile records in the layout of the district shapes table:
    objectid, dcode, name, shape_area, shape_length, isd, geometry (source
    projection). ``fields`` maps attribute names to those columns."""
    from ..sources.shapefile import read_shapefiles
    fields = fields or SHAPEFILE_FIELDS
    raw = read_shapefiles(spark, paths)
    col = {v: F.col(f"`{k}`") if k in raw.columns else F.lit(None).cast("string")
           for k, v in fields.items()}
    return raw.select(
        F.coalesce(col["objectid"].try_cast("bigint"), F.col("record")).alias("objectid"),
        col["dcode"].alias("dcode"), col["name"].alias("name"),
        col["shape_area"].try_cast("double").alias("shape_area"),
        col["shape_length"].try_cast("double").alias("shape_length"),
        col["isd"].alias("isd"), "geometry")


def boundaries_from_shapes(shapes: DataFrame,
                           projection: ObliqueMercator | None = None) -> DataFrame:
    """District polygons in longitude/latitude degrees."""
    hom = projection or ObliqueMercator()
    geom = reproject_geometry(F.col("geometry"), hom.inverse)
    return shapes.select(
        "objectid", code_bigint(F.col("dcode")).alias("district_code"),
        F.col("name").alias("district_name"), F.col("shape_area").alias("district_area"),
        geom.alias("geometry", metadata={GEOMETRY_SRID_KEY: LONLAT_SRID}))


def district_boundaries(spark: SparkSession, root: str,
                        save_to: str | None = None) -> DataFrame:
    """District boundaries reprojected to longitude and latitude.

    ``save_to`` optionally saves the table; the geometry column carries its
    coordinate system (EPSG:4326) in the column metadata.
    """
    b = boundaries_from_shapes(read_shapes(spark, root))
    if save_to:
        write_table(b, save_to)
        return spark.read.parquet(save_to)
    return b


def district_borders_simplified(spark: SparkSession, root: str, tolerance_m: float = 100.0) -> DataFrame:
    """District polygons for web maps, in source metres, with far fewer vertices and no gaps between neighbours."""
    shapes = read_shapes(spark, root).select("objectid", code_bigint(F.col("dcode")).alias("district_code"), "geometry")
    return simplify_borders(shapes, "objectid", tolerance_m)


def district_bbox(spark: SparkSession, root: str) -> DataFrame:
    """Longitude/latitude extent of every district with a geometry."""
    b = boundaries_from_shapes(read_shapes(spark, root)).where(F.col("geometry").isNotNull())
    v = geometry_vertices(F.col("geometry"))
    xs = F.transform(v, lambda p: p["x"])
    ys = F.transform(v, lambda p: p["y"])
    return b.select("objectid", "district_code",
                    F.array_min(xs).alias("min_lon"), F.array_min(ys).alias("min_lat"),
                    F.array_max(xs).alias("max_lon"), F.array_max(ys).alias("max_lat"))


def district_shape_stats(spark: SparkSession, root: str) -> DataFrame:
    """Parts, rings, holes, vertices, closure and orientation per district."""
    s = read_shapes(spark, root)
    g = F.col("geometry")
    rings = F.flatten(g)
    shells_cw = F.forall(g, lambda poly: (F.size(poly) > 0) & F.forall(
        F.transform(F.sequence(F.lit(1), F.size(poly)),
                    lambda i: F.struct(i.alias("i"), F.get(poly, i - 1).alias("r"))),
        lambda t: F.when(t["i"] == 1, ring_signed_area(t["r"]) < 0)
        .otherwise(ring_signed_area(t["r"]) > 0)))
    all_closed = F.forall(rings, lambda r: ring_closed(r))
    min4 = F.forall(rings, lambda r: F.size(r) >= 4)
    has = g.isNotNull()
    return s.select(
        "objectid", code_bigint(F.col("dcode")).alias("district_code"),
        F.when(has, F.size(g)).cast("int").alias("polygons"),
        F.when(has, F.size(rings)).cast("int").alias("rings"),
        F.when(has, F.size(rings) - F.size(g)).cast("int").alias("holes"),
        F.when(has, F.aggregate(rings, F.lit(0).cast("bigint"),
                                lambda acc, r: acc + F.size(r))).alias("vertices"),
        F.when(has, all_closed).alias("all_closed"),
        F.when(has, shells_cw).alias("shells_clockwise"),
        F.coalesce(has & all_closed & shells_cw & min4, F.lit(False)).alias("valid"))


def district_area_check(spark: SparkSession, root: str, tolerance: float = 0.01) -> DataFrame:
    """Computed planar area and perimeter against the copied area attribute."""
    s = read_shapes(spark, root).where(F.col("geometry").isNotNull())
    out = s.select("objectid", code_bigint(F.col("dcode")).alias("district_code"),
                   geometry_area(F.col("geometry")).alias("computed_area"),
                   geometry_length(F.col("geometry")).alias("computed_length"),
                   "shape_area")
    rel = F.try_divide(F.abs(F.col("computed_area") - F.col("shape_area")), F.col("computed_area"))
    return out.withColumn("rel_diff", F.when(F.col("shape_area").isNotNull(), rel)) \
        .withColumn("ok", F.coalesce(F.col("rel_diff") <= tolerance, F.lit(False)))


# -------------------------------------------------------------- adjacency

def district_vertices(shapes: DataFrame) -> DataFrame:
    """Distinct (district_code, x, y) vertex positions in source metres."""
    s = shapes.where(F.col("geometry").isNotNull())
    return (s.select(code_bigint(F.col("dcode")).alias("district_code"),
                     F.explode(geometry_vertices(F.col("geometry"))).alias("v"))
            .select("district_code", F.col("v.x").alias("x"), F.col("v.y").alias("y"))
            .distinct())


def adjacency(shapes: DataFrame, min_shared: int = 2) -> DataFrame:
    """Pairs of districts sharing at least ``min_shared`` vertex positions.

    Vertices are de-duplicated per district first, so repeated rows of a
    district add nothing; a position is shared by the few districts that
    meet there, which bounds the pairs the self-join emits per position.
    """
    v = district_vertices(shapes)
    a = v.select(F.col("district_code").alias("district_a"), "x", "y")
    b = v.select(F.col("district_code").alias("district_b"), "x", "y")
    pairs = a.join(b, ["x", "y"]).where(F.col("district_a") < F.col("district_b"))
    return (pairs.groupBy("district_a", "district_b")
            .agg(F.count(F.lit(1)).alias("shared_vertices"))
            .where(F.col("shared_vertices") >= min_shared))


def district_adjacency(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of districts that share a boundary edge."""
    return adjacency(read_shapes(spark, root))


def district_adjacency_components(spark: SparkSession, root: str) -> DataFrame:
    """Contiguous regions: connected components of the adjacency graph."""
    shapes = read_shapes(spark, root)
    nodes = shapes.where(F.col("geometry").isNotNull()).select(
        code_bigint(F.col("dcode")).alias("node")).where(F.col("node").isNotNull()).distinct()
    edges = adjacency(shapes).select(F.col("district_a").alias("src"),
                                     F.col("district_b").alias("dst"))
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "label").select(
        F.col("node").alias("district_code"), F.col("label").alias("component"),
        "component_size")
