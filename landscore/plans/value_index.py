"""Repeat-listing index of assessed values.

A mean over listed parcels moves when other kinds of parcels are listed.
Here each parcel is only compared with itself: its value in one
month against that in the month of its next listing. Per county, the
levels of all months are fitted to these ratios by least squares.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.parcels import read_parcel_lines
from .parcels import current_parcels, listings, parse_lines
from .value_history import merge_listings


def month_links(counted: DataFrame) -> DataFrame:
    """``clip``, ``month_a``, ``month_b`` and ``log_ratio`` from each listing with a value to the parcel's next."""
    in_time = Window.partitionBy("clip").orderBy("extracted_at")
    value, month = F.col("total_value_calculated"), F.date_format("extracted_at", "yyyy-MM")
    rows = counted.where(value > 0).select("clip", month.alias("month_b"), F.ln(value).alias("log_b"), "extracted_at")
    rows = rows.withColumns({"month_a": F.lag("month_b").over(in_time), "log_a": F.lag("log_b").over(in_time)})
    return rows.where("month_a <> month_b").select("clip", "month_a", "month_b", (F.col("log_b") - F.col("log_a")).alias("log_ratio"))


def fit_levels(months: list[str], a: np.ndarray, b: np.ndarray, n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The level of each month that fits the sums ``total`` of ``n`` log ratios from month ``a`` to ``b`` best.

    The first month has level 0; months without a chain of links to it get NaN.
    """
    size = len(months)
    joined = np.zeros(size, bool)
    joined[0] = True
    while (more := np.concatenate([a[joined[b]], b[joined[a]]])).size and not joined[more].all():
        joined[more] = True
    weights, sums = np.zeros((size, size)), np.zeros(size)
    np.add.at(weights, (a, b), n)
    weights += weights.T
    np.add.at(sums, b, total)
    np.add.at(sums, a, -total)
    normal = np.diag(weights.sum(1)) - weights
    rest = np.flatnonzero(joined)[1:]
    levels = np.where(joined, 0.0, np.nan)
    if len(rest):
        levels[rest] = np.linalg.solve(normal[np.ix_(rest, rest)], sums[rest])
    return levels


def _county_index(links: pd.DataFrame) -> pd.DataFrame:
    months = sorted({*links["month_a"], *links["month_b"]})
    a, b = (np.searchsorted(months, links[c]) for c in ("month_a", "month_b"))
    n = links["n"].to_numpy()
    levels = fit_levels(months, a, b, n, links["total"].to_numpy())
    ends = np.bincount(np.concatenate([a, b]), np.concatenate([n, n]), len(months)).astype(int)
    value = [None if np.isnan(v) else float(v) for v in 100 * np.exp(levels)]
    return pd.DataFrame({"fips_code": links["fips_code"].iloc[0], "month": months, "links": ends,
                         "value_index": pd.Series(value, dtype=object)})


def parcel_value_index(spark: SparkSession, root: str) -> DataFrame:
    """Value level of each county and month, 100 in the county's first month."""
    links = month_links(merge_listings(None, listings(parse_lines(read_parcel_lines(spark, root)))))
    counties = current_parcels(spark, root).select("clip", "fips_code")
    # A county has one row for each pair of months, however many parcels it has.
    pairs = links.join(counties, "clip").groupBy("fips_code", "month_a", "month_b").agg(
        F.count(F.lit(1)).alias("n"), F.sum("log_ratio").alias("total"))
    return pairs.groupBy("fips_code").applyInPandas(
        _county_index, "fips_code string, month string, links long, value_index double")
