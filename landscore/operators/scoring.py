"""Composite education score: sentinel imputation, reciprocal product, log.

With enrollment e, effectiveness h (schools only), science s and social
studies o, and means taken per school year over all joined rows::

    e'    = mean(e) where e = sentinel (0.05), else e
    score = 1 / (e' h s o)                       when s and o are present
          = 1 / (e' h mean(s) mean(o))           when s or o is missing
    log   = ln(score)

A zero factor gives +Infinity rather than an error. A lower score is better.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ENROLLMENT_SENTINEL = 0.05


def impute_sentinel(value: Column, mean: Column,
                    sentinel: float = ENROLLMENT_SENTINEL) -> Column:
    """Replace a value of exactly ``sentinel`` with ``mean``."""
    return F.when(value == F.lit(sentinel), mean).otherwise(value)


def reciprocal_score(factors: Sequence[Column]) -> Column:
    """1 / product(factors); NULL if any factor is NULL, +Infinity if it is 0."""
    product = reduce(lambda a, b: a * b, factors)
    return F.when(product.isNull(), F.lit(None).cast("double")) \
        .when(product == 0, F.lit(float("inf"))) \
        .otherwise(F.lit(1.0) / product)


def score_with_fallback(required: Sequence[Column], imputable: Sequence[Column],
                        imputable_means: Sequence[Column]) -> Column:
    """Primary score, or, when any imputable factor is missing, the score with
    the means of all imputable factors. Missing required factors give NULL."""
    primary = reciprocal_score([*required, *imputable])
    fallback = reciprocal_score([*required, *imputable_means])
    any_missing = reduce(lambda a, b: a | b, [c.isNull() for c in imputable])
    return F.when(any_missing, fallback).otherwise(primary)


def log_score(score: Column) -> Column:
    """Natural log; +Infinity stays +Infinity, non-positive gives NULL."""
    return F.ln(score)


def is_finite(x: Column) -> Column:
    """True for a non-NULL value that is neither infinite nor NaN."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
