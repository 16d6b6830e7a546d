"""Joins texts that differ in at most two characters.

Two edits leave one of three parts of a text as it was, and move it by
two places at most. So texts meet by equal parts, and only those that share one
are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDITS = 2
_PARTS = EDITS + 1


def _part(length: Column, i: int) -> tuple[Column, Column]:
    """Start (from 0) and length of one part of a text of ``length`` characters."""
    start = F.floor(length * i / _PARTS).cast("int")
    return start, F.floor(length * (i + 1) / _PARTS).cast("int") - start


def near_pairs(texts: DataFrame, group: str, text: str) -> DataFrame:
    """Pairs of different texts of one group with an edit distance of 1 or 2.

    ``texts`` has distinct, non-NULL rows. Returns ``group``, ``text_a``, ``text_b`` (the first comes
    first in binary order) and ``distance``, in characters.
    """
    rows = texts.select(F.col(group).alias("g"), F.col(text).alias("t"), F.char_length(text).alias("n"))
    listed, sought = [], []
    for i in range(_PARTS):
        start, size = _part(F.col("n"), i)
        listed.append(F.struct(F.col("n").alias("of"), F.lit(i).alias("i"), F.substring("t", start + 1, size).alias("part")))
        for longer in range(-EDITS, EDITS + 1):
            start, size = _part(F.col("n") + longer, i)
            # A part that has moved beyond the text's ends is cut there and meets nothing false: pairs are compared in full.
            sought += [F.when((F.col("n") + longer >= 0) & (start + moved >= 0), F.struct(
                (F.col("n") + longer).alias("of"), F.lit(i).alias("i"), F.substring("t", start + moved + 1, size).alias("part")))
                for moved in range(-EDITS, EDITS + 1)]
    a = rows.select("g", F.col("t").alias("text_a"), F.explode(F.array(*listed)).alias("key"))
    b = rows.select("g", F.col("t").alias("text_b"), F.explode(F.array_distinct(F.array_compact(F.array(*sought)))).alias("key"))
    return (a.join(b, ["g", "key"]).where("text_a < text_b").select("g", "text_a", "text_b").distinct()
            .withColumn("distance", F.levenshtein("text_a", "text_b", EDITS)).where("distance >= 0")
            .withColumnRenamed("g", group))
