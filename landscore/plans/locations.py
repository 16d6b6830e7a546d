"""School locations: the tile grid over the state's search box, tile query
URLs, saved map service responses, and the stored school directory.

A load cuts the box into n x n tiles, asks the map service for the open
public schools of each tile and keeps every raw response. Responses may be
errors, HTML, truncated pages or late retries; for each tile the best usable
response is picked (complete before truncated, then the latest), and its
features become school points.

Pairing points with tiles needs no join: a point can only lie in the tile of
its own grid cell or a neighbouring one (edges are shared), so the candidate
cells are generated from the coordinates and checked against the closed
tile envelope.
"""

from __future__ import annotations

import json
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geo import point
from ..functions.measures import code_bigint
from ..operators.tables import first_by_order, last_by_order, null_safe_join
from ..sources.sinks import write_table
from ..sources.tables import read_table

# Default search box in spherical Mercator metres (EPSG:3857).
DEFAULT_BOX = (-10067827.77, 5106107.12, -9141446.38, 6160601.91)
DEFAULT_GRID_N = 8
DEFAULT_BASE_URL = "https://maps.example.invalid/query"

# Entity types that are not open public schools.
EXCLUDED_TYPES = [
    "Nonpublic School", "Administrative Unit", "HIGHER_ED",
    "ISD Non-Instructional Ancillary Facility",
    "LEA Non-Instructional Ancillary Facility",
    "State Non-Instructional Ancillary Facility",
]

# Fixed query parameters of every tile request.
REQUEST_PARAMS = {
    "f": "json",
    "maxRecordCountFactor": "3",
    "outFields": "*",
    "inSR": "102100",
    "outSR": "102100",
    "resultType": "tile",
    "returnExceededLimitFeatures": "false",
    "spatialRel": "esriSpatialRelIntersects",
    "geometryType": "esriGeometryEnvelope",
}
WHERE_CLAUSE = ("1=1 AND ENTTYPENM NOT IN ("
                + ", ".join(f"'{t}'" for t in EXCLUDED_TYPES)
                + ") AND STATUS NOT LIKE '%Closed%'")


def open_public_filter(type_col: Column, status_col: Column) -> Column:
    """Open public schools; a NULL type or status drops the row."""
    return ~type_col.isin(EXCLUDED_TYPES) & ~status_col.like("%Closed%")


# -------------------------------------------------------------------- grid

def _steps(n: Column, box=DEFAULT_BOX):
    xmin, ymin, xmax, ymax = box
    return (F.lit(xmax - xmin) / n, F.lit(ymax - ymin) / n)


def tile_edges(n: Column, c: Column, r: Column, box=DEFAULT_BOX) -> list[Column]:
    """tile_xmin, tile_ymin, tile_xmax, tile_ymax for column c and row r."""
    xmin, ymin, _, _ = box
    sx, sy = _steps(n, box)
    return [F.lit(xmin) + c * sx, F.lit(ymin) + r * sy,
            F.lit(xmin) + (c + 1) * sx, F.lit(ymin) + (r + 1) * sy]


def tile_grid_for(sizes: DataFrame, box=DEFAULT_BOX) -> DataFrame:
    """n x n tiles for every ``grid_n`` in ``sizes``; tile 1 is south-west,
    x runs fastest, tile n squared is north-east."""
    n = F.col("grid_n")
    cells = sizes.select("grid_n", F.explode(F.sequence(F.lit(0), n * n - 1)).alias("k"))
    c, r = F.col("k") % n, F.floor(F.col("k") / n).cast("int")
    e = tile_edges(n, c, r, box)
    return cells.select("grid_n", (F.col("k") + 1).cast("int").alias("tile_id"),
                        e[0].alias("tile_xmin"), e[1].alias("tile_ymin"),
                        e[2].alias("tile_xmax"), e[3].alias("tile_ymax"))


def grid_sizes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tile_responses").select(
        F.col("grid_n").cast("int").alias("grid_n")).distinct()


def tile_grid(spark: SparkSession, root: str) -> DataFrame:
    """Tiles of every grid size the stored loads used."""
    return tile_grid_for(grid_sizes(spark, root))


def tiles_containing(df: DataFrame, x: str, y: str, n: int = DEFAULT_GRID_N,
                     box=DEFAULT_BOX) -> DataFrame:
    """Pair each row with every tile of an n x n grid whose closed envelope
    contains (x, y); edges count, NULL coordinates pair with nothing.

    Adds ``tile_id``. Only the point's own cell and its neighbours are
    candidates, so each row expands to at most nine checks.
    """
    xmin, ymin, _, _ = box
    nn = F.lit(n)
    sx, sy = _steps(nn, box)
    c0 = F.floor((F.col(x) - F.lit(xmin)) / sx).cast("int")
    r0 = F.floor((F.col(y) - F.lit(ymin)) / sy).cast("int")
    offsets = F.array(F.lit(-1), F.lit(0), F.lit(1))
    cand = (df.withColumn("_c", F.explode(F.transform(offsets, lambda d: c0 + d)))
            .withColumn("_r", F.explode(F.transform(offsets, lambda d: r0 + d)))
            .where((F.col("_c") >= 0) & (F.col("_c") < n) & (F.col("_r") >= 0) & (F.col("_r") < n)))
    e = tile_edges(nn, F.col("_c"), F.col("_r"), box)
    inside = ((F.col(x) >= e[0]) & (F.col(x) <= e[2]) & (F.col(y) >= e[1]) & (F.col(y) <= e[3]))
    return (cand.where(inside)
            .withColumn("tile_id", (F.col("_c") + F.col("_r") * n + 1).cast("int"))
            .drop("_c", "_r"))


# -------------------------------------------------------------------- URLs

def _encode(text: Column) -> Column:
    return F.url_encode(text)


def tile_request_urls_for(tiles: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """The query URL of every tile: envelope as JSON plus fixed parameters."""
    envelope = F.to_json(F.struct(
        F.struct(F.lit(3857).alias("latestWkid"), F.lit(102100).alias("wkid"))
        .alias("spatialReference"),
        F.col("tile_xmin").alias("xmin"), F.col("tile_ymin").alias("ymin"),
        F.col("tile_xmax").alias("xmax"), F.col("tile_ymax").alias("ymax")))
    fixed = "&".join(f"{k}={quote(v, safe='')}" for k, v in REQUEST_PARAMS.items())
    url = F.concat(F.lit(base_url + "?geometry="), _encode(envelope),
                   F.lit("&" + fixed + "&where=" + quote(WHERE_CLAUSE, safe="")))
    return tiles.select("grid_n", "tile_id", url.alias("url"))


def tile_request_urls(spark: SparkSession, root: str,
                      base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """URLs of every tile of every grid size the stored loads used."""
    return tile_request_urls_for(tile_grid(spark, root), base_url)


# --------------------------------------------------------------- responses

COMPLETE = "complete"


def classify_responses(responses: DataFrame) -> DataFrame:
    """Adds ``category`` ('http', 'invalid', 'error', 'truncated' or
    'complete'), ``usable``, ``complete``, ``truncated`` and ``features``
    (the raw JSON text of the features array)."""
    top = F.from_json(F.col("body"), "map<string,string>")
    r = responses.withColumn("_top", top)
    # Within brackets, text after the object is an error and not ignored.
    whole = F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]")))
    is_json = (F.col("_top").isNotNull() & whole.isNotNull()
               & F.try_variant_get(whole, "$[1]", "variant").isNull())
    has_error = F.coalesce(F.map_contains_key(F.col("_top"), "error"), F.lit(False))
    features = F.col("_top")["features"]
    kind = F.schema_of_variant(F.try_variant_get(whole, "$[0].features", "variant"))
    is_array = F.coalesce(kind.startswith("ARRAY"), F.lit(False))
    truncated = F.coalesce(F.lower(F.col("_top")["exceededTransferLimit"]) == "true", F.lit(False))
    ok = F.col("http_status") == 200
    category = (F.when(~ok, F.lit("http")).when(~is_json, F.lit("invalid"))
                .when(has_error, F.lit("error")).when(truncated, F.lit("truncated"))
                .when(is_array, F.lit(COMPLETE)).otherwise(F.lit("invalid")))
    usable = ok & is_json & ~has_error & is_array
    return (r.withColumn("category", category)
            .withColumn("usable", usable)
            .withColumn("truncated", truncated)
            .withColumn("complete", usable & ~truncated)
            .withColumn("features", F.when(usable, features))
            .drop("_top"))


def picked_responses(responses: DataFrame) -> DataFrame:
    """The chosen usable response per (run_id, tile_id): complete before
    truncated, then the latest fetch; copies of a row are the same row."""
    usable = classify_responses(responses).where(F.col("usable")).select(
        "run_id", "tile_id", "grid_n", "complete", "fetched_at", "truncated", "features")
    return last_by_order(usable, ["run_id", "tile_id"], ["complete", "fetched_at"])


FEATURE_SCHEMA = "array<struct<attributes: map<string,string>>>"


def response_features(picked: DataFrame) -> DataFrame:
    """One row per feature of the picked responses, with its position and
    attribute map."""
    feats = picked.select("run_id", "tile_id",
                          F.posexplode(F.from_json(F.col("features"), FEATURE_SCHEMA)))
    return feats.select("run_id", "tile_id", F.col("pos"),
                        F.col("col.attributes").alias("attributes"))


def features_to_points(feats: DataFrame) -> DataFrame:
    a = F.col("attributes")
    lat = a["LATITUDE"].try_cast("double")
    lon = a["LONGITUDE"].try_cast("double")
    return feats.select(
        "run_id", "tile_id", "pos",
        code_bigint(a["ENTITYCD"]).alias("school_code"),
        a["OFFICIALNM"].alias("school_name"),
        lat.alias("latitude"), lon.alias("longitude"),
        point(lon, lat).alias("geometry"))


POINT_COLUMNS = ["run_id", "tile_id", "school_code", "school_name", "latitude",
                 "longitude", "geometry"]


def locations_from_responses(responses: DataFrame) -> DataFrame:
    return features_to_points(response_features(picked_responses(responses)))


def school_locations_from_responses(spark: SparkSession, root: str,
                                    save_to: str | None = None) -> DataFrame:
    """School points flattened from the best saved response of each tile."""
    pts = locations_from_responses(read_table(spark, root, "tile_responses")) \
        .select(*POINT_COLUMNS)
    if save_to:
        write_table(pts, save_to)
        return spark.read.parquet(save_to)
    return pts


def school_location_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One point per school and load; shared-edge copies collapse to the
    feature of the smallest tile, then the earliest position."""
    pts = locations_from_responses(read_table(spark, root, "tile_responses"))
    counted = pts.groupBy("run_id", "school_code").agg(F.count(F.lit(1)).alias("copies"))
    first = first_by_order(pts.select("run_id", "school_code", "tile_id", "pos",
                                      "school_name", "latitude", "longitude"),
                           ["run_id", "school_code"], ["tile_id", "pos"])
    joined = null_safe_join(first, counted, ["run_id", "school_code"], "inner")
    return joined.select("run_id", "school_code", "school_name", "latitude", "longitude",
                         "tile_id", "copies")


def loads(responses: DataFrame) -> DataFrame:
    """One row per load: run_id and its grid size."""
    return responses.groupBy("run_id").agg(F.max("grid_n").cast("int").alias("grid_n"))


def load_tiles(responses: DataFrame) -> DataFrame:
    """Every (run_id, grid_n, tile_id) a load should have."""
    return loads(responses).select(
        "run_id", "grid_n",
        F.explode(F.sequence(F.lit(1), F.col("grid_n") * F.col("grid_n"))).alias("tile_id"))


def tile_feature_counts(spark: SparkSession, root: str) -> DataFrame:
    """Features returned per tile of each load, zeros included."""
    responses = read_table(spark, root, "tile_responses")
    picked = picked_responses(responses).select(
        "run_id", "tile_id", F.json_array_length("features").cast("bigint").alias("n"),
        F.col("truncated").alias("t"))
    tiles = load_tiles(responses)
    j = tiles.join(picked, ["run_id", "tile_id"], "left")
    return j.select("run_id", "grid_n", F.col("tile_id").cast("int").alias("tile_id"),
                    F.coalesce("n", F.lit(0)).alias("features"),
                    F.coalesce("t", F.lit(False)).alias("truncated"))


def response_attribute_keys(spark: SparkSession, root: str) -> DataFrame:
    """Attribute keys of the picked features, how often they occur and are null."""
    feats = response_features(picked_responses(read_table(spark, root, "tile_responses")))
    kv = feats.select("run_id", F.explode(F.col("attributes")).alias("attribute", "value"))
    return kv.groupBy("attribute").agg(
        F.count(F.lit(1)).alias("features"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
        F.countDistinct("run_id").alias("runs"))


def refetch_list(responses: DataFrame) -> DataFrame:
    """Tiles of each load without a complete usable response, with the reason
    of the latest attempt, attempt count and last fetch time."""
    c = classify_responses(responses)
    per_tile = c.groupBy("run_id", "tile_id").agg(
        F.max(F.col("complete")).alias("has_complete"),
        F.countDistinct("fetched_at").alias("attempts"),
        F.max(F.struct("fetched_at", "category")).alias("_last"))
    tiles = load_tiles(responses)
    j = tiles.join(per_tile, ["run_id", "tile_id"], "left")
    return j.where(~F.coalesce(F.col("has_complete"), F.lit(False))).select(
        "run_id", "grid_n", F.col("tile_id").cast("int").alias("tile_id"),
        F.coalesce(F.col("_last.category"), F.lit("missing")).alias("reason"),
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
        F.col("_last.fetched_at").alias("last_fetched_at"))


def tiles_to_refetch(spark: SparkSession, root: str) -> DataFrame:
    """Tiles a resumed load still has to fetch."""
    return refetch_list(read_table(spark, root, "tile_responses"))


def tile_response_errors(spark: SparkSession, root: str) -> DataFrame:
    """Per load: responses by outcome, retried tiles and incomplete tiles."""
    responses = read_table(spark, root, "tile_responses")
    c = classify_responses(responses)
    per_run = c.groupBy("run_id").agg(
        F.max("grid_n").cast("int").alias("grid_n"),
        F.count(F.lit(1)).alias("responses"),
        *[F.count(F.when(F.col("category") == k, 1)).alias(f"{k}_rows")
          for k in ["http", "invalid", "error", "truncated"]])
    retried = (c.groupBy("run_id", "tile_id").agg(F.countDistinct("fetched_at").alias("n"))
               .groupBy("run_id").agg(F.count(F.when(F.col("n") > 1, 1)).alias("retried_tiles")))
    incomplete = refetch_list(responses).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("incomplete_tiles"))
    j = per_run.join(retried, "run_id", "left").join(incomplete, "run_id", "left")
    return j.select("run_id", "grid_n", (F.col("grid_n") * F.col("grid_n")).cast("int").alias("tiles"),
                    "responses", "http_rows", "invalid_rows", "error_rows", "truncated_rows",
                    F.coalesce("retried_tiles", F.lit(0)).alias("retried_tiles"),
                    F.coalesce("incomplete_tiles", F.lit(0)).alias("incomplete_tiles"))


# --------------------------------------------------------------- directory

def open_public_schools(directory: DataFrame) -> DataFrame:
    return directory.where(open_public_filter(F.col("enttypenm"), F.col("status")))


def school_locations_from_directory(spark: SparkSession, root: str,
                                    n: int = DEFAULT_GRID_N) -> DataFrame:
    """Open public directory schools paired with the 8 x 8 tiles they lie in."""
    d = open_public_schools(read_table(spark, root, "school_directory"))
    paired = tiles_containing(d, "web_x", "web_y", n)
    return paired.select(
        "tile_id", "objectid", code_bigint(F.col("entitycd")).alias("school_code"),
        F.col("officialnm").alias("school_name"), "latitude", "longitude",
        point(F.col("longitude"), F.col("latitude")).alias("geometry"))


def latest_directory(directory: DataFrame) -> DataFrame:
    """Current record per entitycd: latest updated_at, ties to larger objectid."""
    cols = ["entitycd", "updated_at", "objectid", "officialnm", "enttypenm", "status",
            "latitude", "longitude"]
    counts = directory.groupBy("entitycd").agg(F.count(F.lit(1)).alias("records"))
    latest = last_by_order(directory.select(*cols), ["entitycd"], ["updated_at", "objectid"])
    return latest.join(counts, "entitycd")


def merge_directory(current: DataFrame | None, snapshot: DataFrame) -> DataFrame:
    """Merge a directory snapshot into the current table by entitycd.

    ``current`` rows carry ``records``; merging keeps the newest record and
    adds up the record counts, so merging snapshots one after another equals
    one pass over all of them (snapshots hold distinct records)."""
    snap = latest_directory(snapshot)
    if current is None:
        merged = snap
    else:
        both = current.select(*snap.columns).unionByName(snap)
        counts = both.groupBy("entitycd").agg(F.sum("records").alias("records"))
        latest = last_by_order(both.drop("records"), ["entitycd"], ["updated_at", "objectid"])
        merged = latest.join(counts, "entitycd")
    return merged.select(
        "entitycd", code_bigint(F.col("entitycd")).alias("school_code"), "objectid",
        "officialnm", "enttypenm", "status", "latitude", "longitude", "updated_at", "records")


def school_directory_latest(spark: SparkSession, root: str) -> DataFrame:
    """Current directory record per school code."""
    return merge_directory(None, read_table(spark, root, "school_directory"))


def params_of(url: str) -> dict:
    """Decoded query parameters of a tile URL (envelope parsed as JSON)."""
    from urllib.parse import parse_qs, urlsplit
    q = {k: v[0] for k, v in parse_qs(urlsplit(url).query).items()}
    q["geometry"] = json.loads(q["geometry"])
    return q
