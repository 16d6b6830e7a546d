"""Cells, bodies and points at the edges of what counts. All inputs are made up."""

from landscore.functions.measures import measure_kind
from landscore.plans.locations import classify_responses
from landscore.plans.spatial import nearest_point
from landscore.session import work_path
from landscore.sources.sinks import write_csv
from pyspark.sql import functions as F


def test_a_number_ends_with_its_last_digit(spark):
    rows = spark.createDataFrame([("57",), ("57\n",), ("57 ",)], "cell string")
    assert [r[0] for r in rows.select(measure_kind(F.col("cell"))).collect()] == ["number", "undecodable", "undecodable"]


def test_a_body_must_be_json_with_an_array(spark):
    bodies = ['{"features":[]}', '{"features":[]} trailing', '{"features":"[]"}', '{"features":[]},{"a":1}', "[1]", "<html>"]
    rows = spark.createDataFrame([(200, b) for b in bodies], "http_status int, body string")
    got = {r["body"]: r["category"] for r in classify_responses(rows).collect()}
    assert [got[b] for b in bodies] == ["complete"] + ["invalid"] * 5


def test_csv_keeps_outer_spaces(spark):
    path = work_path(spark, "csv")
    write_csv(spark.createDataFrame([(" Elm High ",)], "name string"), path)
    assert {r["value"] for r in spark.read.text(path).collect()} == {"name", " Elm High "}


def test_every_point_has_a_nearest_one(spark):
    points = spark.createDataFrame([(1, 427.5, -845.0), (2, 45.0, -84.0), (3, 0.0, 179.99)], "lid long, lat double, lon double")
    schools = spark.createDataFrame([(10, 45.1, -84.0), (11, 0.0, 179.96), (12, 0.0, -179.995)], "rid long, lat double, lon double")
    got = {r["lid"]: r["rid"] for r in nearest_point(points, schools).collect()}
    assert set(got) == {1, 2, 3} and got[2] == 10 and got[3] == 12
