"""Assessed parcel value from size, location and nearby education scores.

Rows are current Michigan parcels with a positive value, a positive living
area and both coordinates. Parcels whose CLIP is divisible by 5 are held out;
the model learns only from the others. Features: living area, coordinates,
county, property code and use description (target-encoded from the
training rows: smoothed mean log value per category), the district's mean log
education score and the number and mean log score of scored schools within
five kilometres. The label is ln(value); predictions are exp of the model's
output, so they are always positive. Training is a Spark ML pipeline
(gradient-boosted trees with a fixed seed), so the same inputs give the same
predictions.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import stored_side
from ..session import work_path
from ..sources.sinks import write_table
from .spatial import (DEFAULT_SCHOOL_YEAR, mi_parcel_points,
                      parcel_school_score_radius, parcel_with_district_score)

CATEGORICAL = ["fips_code", "property_indicator_code", "status_use_description"]
NUMERIC = ["log_size_living", "block_level_latitude", "block_level_longitude",
           "district_log_score", "has_district_score", "schools_within",
           "mean_log_score", "has_school_score"]
HOLDOUT_MODULUS = 5
SEED = 42


def model_rows(spark: SparkSession, root: str, school_year: str = DEFAULT_SCHOOL_YEAR) -> DataFrame:
    """Eligible parcels with their features and label."""
    cur = stored_side(mi_parcel_points(spark, root).where(
        (F.col("total_value_calculated") > 0) & (F.col("size_living") > 0)))
    district = parcel_with_district_score(spark, root, school_year, cur).groupBy("clip").agg(
        F.avg("district_log_score").alias("district_log_score"))
    radius = parcel_school_score_radius(spark, root, school_year, points=cur)
    rows = cur.join(district, "clip", "left").join(radius, "clip", "left")
    return rows.select(
        "clip", "total_value_calculated",
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in CATEGORICAL],
        F.ln("size_living").alias("log_size_living"),
        "block_level_latitude", "block_level_longitude",
        F.coalesce("district_log_score", F.lit(0.0)).alias("district_log_score"),
        F.col("district_log_score").isNotNull().cast("double").alias("has_district_score"),
        F.coalesce("schools_within", F.lit(0)).cast("double").alias("schools_within"),
        F.coalesce("mean_log_score", F.lit(0.0)).alias("mean_log_score"),
        F.col("mean_log_score").isNotNull().cast("double").alias("has_school_score"),
        F.ln("total_value_calculated").alias("label"),
    )


SMOOTHING = 20.0


def target_encoders(train: DataFrame, mu: float) -> dict[str, DataFrame]:
    """Per categorical column: mean label per value, shrunk towards the
    overall mean ``mu``, from training rows only. Tables are as large as the
    number of distinct values."""
    out = {}
    for c in CATEGORICAL:
        stats = train.groupBy(c).agg(F.sum("label").alias("s"), F.count(F.lit(1)).alias("n"))
        out[c] = stats.select(
            c, ((F.col("s") + F.lit(SMOOTHING * mu)) / (F.col("n") + F.lit(SMOOTHING)))
            .alias(f"{c}_enc"))
    return out


def encode(rows: DataFrame, encoders: dict[str, DataFrame], mu: float) -> DataFrame:
    for c, table in encoders.items():
        rows = rows.join(table, c, "left").withColumn(
            f"{c}_enc", F.coalesce(F.col(f"{c}_enc"), F.lit(mu)))
    return rows


def pipeline(max_iter: int = 80, max_depth: int = 6) -> Pipeline:
    assembler = VectorAssembler(inputCols=NUMERIC + [f"{c}_enc" for c in CATEGORICAL],
                                outputCol="features", handleInvalid="keep")
    gbt = GBTRegressor(featuresCol="features", labelCol="label", maxIter=max_iter,
                       maxDepth=max_depth, maxBins=64, stepSize=0.1, seed=SEED)
    return Pipeline(stages=[assembler, gbt])


def holdout(col: str = "clip"):
    return F.pmod(F.col(col), F.lit(HOLDOUT_MODULUS)) == 0


def train_and_predict(rows: DataFrame, model_path: str) -> tuple[PipelineModel, DataFrame]:
    """Fit on non-held-out rows, save the model and its encoders under
    ``model_path``, and predict the held-out rows."""
    spark = rows.sparkSession
    train = rows.where(~holdout())
    mu = train.agg(F.avg("label")).first()[0]
    encoders = target_encoders(train, mu)
    for c, table in encoders.items():
        write_table(table, f"{model_path}/encoders/{c}")
    encoders = {c: spark.read.parquet(f"{model_path}/encoders/{c}") for c in encoders}
    model = pipeline().fit(encode(train, encoders, mu))
    model.write().save(f"{model_path}/pipeline")
    test = encode(rows.where(holdout()), encoders, mu)
    pred = PipelineModel.load(f"{model_path}/pipeline").transform(test)
    return model, pred.select("clip", F.col("total_value_calculated").alias("actual"),
                              F.exp("prediction").alias("predicted"))


def holdout_quality(pred: DataFrame) -> dict:
    """R squared of ln(predicted) against ln(actual) and the median relative
    absolute error over the held-out rows."""
    la, lp = F.ln("actual"), F.ln("predicted")
    m = pred.select(
        F.avg(la).alias("mean_la"), F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.abs(F.col("predicted") - F.col("actual")) / F.col("actual"),
                            0.5, 100000).alias("median_rel_error")).first()
    ss = pred.select(F.sum(F.pow(la - lp, 2)).alias("res"),
                     F.sum(F.pow(la - F.lit(m.mean_la), 2)).alias("tot")).first()
    r2 = 1 - ss.res / ss.tot if ss.tot else None
    return {"rows": m.n, "r2_log": r2, "median_rel_error": m.median_rel_error}


def parcel_value_model(spark: SparkSession, root: str, model_path: str | None = None,
                       school_year: str = DEFAULT_SCHOOL_YEAR) -> DataFrame:
    """Train on non-held-out parcels, save the model (``<model_path>/pipeline``
    and ``/encoders``) and its holdout quality as JSON text
    (``<model_path>/quality``), and return the predictions."""
    model_path = model_path or work_path(spark, "parcel_value_model")
    rows = model_rows(spark, root, school_year).checkpoint()
    _, pred = train_and_predict(rows, model_path)
    pred = pred.checkpoint()
    quality = holdout_quality(pred)
    spark.createDataFrame([(json.dumps(quality),)], "quality string").coalesce(1) \
        .write.mode("errorifexists").text(f"{model_path}/quality")
    return pred


def parcel_model_features(spark: SparkSession, root: str,
                          school_year: str = DEFAULT_SCHOOL_YEAR) -> DataFrame:
    """One feature row per current Michigan parcel with both coordinates:
    value and size, county and property code, the containing district with
    the smallest code and its mean log education score, the nearest open
    public school and its distance, and the scored schools within five
    kilometres with their mean log score."""
    from .spatial import parcel_nearest_school
    cur = stored_side(mi_parcel_points(spark, root).select(
        "clip", "total_value_calculated", "size_living", "fips_code",
        "property_indicator_code", "block_level_latitude", "block_level_longitude"))
    district = parcel_with_district_score(spark, root, school_year, cur).groupBy("clip").agg(
        F.min(F.struct("district_code", "district_log_score")).alias("_d"))
    nearest = parcel_nearest_school(spark, root, cur).select(
        "clip", F.col("school_code").alias("nearest_school_code"),
        F.col("distance_m").alias("nearest_school_m"))
    radius = parcel_school_score_radius(spark, root, school_year, points=cur)
    j = cur.join(district, "clip", "left").join(nearest, "clip", "left").join(radius, "clip", "left")
    return j.select("clip", "total_value_calculated", "size_living", "fips_code",
                    "property_indicator_code", "block_level_latitude", "block_level_longitude",
                    F.col("_d.district_code").alias("district_code"),
                    F.col("_d.district_log_score").alias("district_log_score"),
                    "nearest_school_code", "nearest_school_m",
                    F.coalesce("schools_within", F.lit(0)).alias("schools_within"),
                    "mean_log_score")
