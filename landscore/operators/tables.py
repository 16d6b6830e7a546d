"""Generic table steps: column checks, first/last row per key, null-safe joins.

First and last rows per key are computed with a grouped ``min``/``max`` over a
struct that leads with the ordering columns. Unlike a ``row_number`` window,
this aggregates partially on the map side, so a key holding a large share of
the rows never has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise when one of ``names`` is not a column of ``df``."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}; have {df.columns}")


def _pick_by_order(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   agg) -> DataFrame:
    payload = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])
    return (
        df.groupBy(*keys)
        .agg(agg(packed).alias("_row"))
        .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in (*order, *payload)])
        .select(*df.columns)
    )


def first_by_order(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The whole row that comes first in ``order`` for every key.

    ``order`` columns must not be NULL and should identify a row, e.g. a file
    name and line number; the result then does not depend on partitioning.
    """
    return _pick_by_order(df, keys, order, F.min)


def last_by_order(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The whole row that comes last in ``order`` for every key."""
    return _pick_by_order(df, keys, order, F.max)


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str, suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Equi-join on ``keys`` where NULL keys match each other.

    The key columns appear once, taken from whichever side has the row.
    Non-key columns present on both sides get ``suffixes``.
    """
    require_columns(left, keys)
    require_columns(right, keys)
    clash = (set(left.columns) & set(right.columns)) - set(keys)
    lsuf, rsuf = suffixes
    lcols = {c: (c + lsuf if c in clash else c) for c in left.columns if c not in keys}
    rcols = {c: (c + rsuf if c in clash else c) for c in right.columns if c not in keys}
    lk = {k: f"__lk_{i}" for i, k in enumerate(keys)}
    rk = {k: f"__rk_{i}" for i, k in enumerate(keys)}
    lt = left.select(*[F.col(f"`{k}`").alias(lk[k]) for k in keys],
                     *[F.col(f"`{c}`").alias(n) for c, n in lcols.items()])
    rt = right.select(*[F.col(f"`{k}`").alias(rk[k]) for k in keys],
                      *[F.col(f"`{c}`").alias(n) for c, n in rcols.items()])
    cond = reduce(lambda a, b: a & b, [lt[lk[k]].eqNullSafe(rt[rk[k]]) for k in keys])
    joined = lt.join(rt, cond, how)
    if how in ("left", "left_outer", "leftouter", "inner"):
        key_cols = [F.col(lk[k]).alias(k) for k in keys]
    elif how in ("right", "right_outer", "rightouter"):
        key_cols = [F.col(rk[k]).alias(k) for k in keys]
    else:
        key_cols = [F.coalesce(F.col(lk[k]), F.col(rk[k])).alias(k) for k in keys]
    return joined.select(*key_cols, *[F.col(n) for n in lcols.values()],
                         *[F.col(n) for n in rcols.values()])


def union_by_name(*frames: DataFrame) -> DataFrame:
    """UNION ALL by column name; columns absent from a frame become NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def null_safe_full_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                        suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Full outer join with NULL-safe keys, written as an inner join plus the
    unmatched rows of each side.

    The result equals ``null_safe_join(..., "full")``. Adaptive execution can
    split a hot key of the inner (many-to-many) part across tasks, which it
    does not do for full outer joins.
    """
    inner = null_safe_join(left, right, keys, "inner", suffixes)
    cols = inner.columns
    clash = (set(left.columns) & set(right.columns)) - set(keys)
    lsuf, rsuf = suffixes
    lnames = {c: (c + lsuf if c in clash else c) for c in left.columns if c not in keys}
    rnames = {c: (c + rsuf if c in clash else c) for c in right.columns if c not in keys}

    def unmatched(a: DataFrame, b: DataFrame) -> DataFrame:
        bk = b.select(*[F.col(f"`{k}`").alias(f"__k_{i}") for i, k in enumerate(keys)]).distinct()
        cond = reduce(lambda x, y: x & y,
                      [a[f"`{k}`"].eqNullSafe(bk[f"__k_{i}"]) for i, k in enumerate(keys)])
        return a.join(bk, cond, "left_anti")

    lonly = unmatched(left, right).select(
        *[F.col(f"`{k}`") for k in keys], *[F.col(f"`{c}`").alias(n) for c, n in lnames.items()],
        *[F.lit(None).cast(right.schema[c].dataType).alias(n) for c, n in rnames.items()])
    ronly = unmatched(right, left).select(
        *[F.col(f"`{k}`") for k in keys],
        *[F.lit(None).cast(left.schema[c].dataType).alias(n) for c, n in lnames.items()],
        *[F.col(f"`{c}`").alias(n) for c, n in rnames.items()])
    return inner.unionByName(lonly.select(*cols)).unionByName(ronly.select(*cols))
