"""Row identity of documents, and joins that leave most texts where they are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landscore.session import work_path

#: Stands for a NULL id, which sorts before all others.
NO_ID = -(1 << 63)
KEYS = ["key_id", "key_crc"]
#: Words of 64 bits in the fixed-size filter of ``mark_touched``.
_FILTER_WORDS = 1 << 17
#: A key is frequent if it has more than one in so many rows; so fewer keys than this are.
_SHARES = 1000


def keyed(docs: DataFrame, id_col: str, text_col: str, *more: Column) -> DataFrame:
    """``key_id``, ``key_crc`` and ``text`` of each row; only rows alike in id and text share keys.

    No other column of ``docs`` is read, so its names cannot clash.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("key_id"),
                       F.crc32(text).alias("key_crc"), text.alias("text"), *more)


def original_id(name: str = "key_id") -> Column:
    return F.when(F.col(name) != NO_ID, F.col(name))


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the shared work folder and read back: later jobs start from there."""
    path = work_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def join_spread(rows: DataFrame, found: DataFrame, on: list[str], count: str = "count") -> DataFrame:
    """``rows`` that have a match in ``found``, with its columns; rows of a frequent key stay where they are.

    ``found`` has one row for each ``on``, and in ``count`` the number of
    ``rows`` it matches. The frequent keys, fewer than a thousand, are broadcast.
    """
    total = found.agg(F.sum(count)).first()[0] or 0
    frequent = F.col(count) * _SHARES > total
    often = found.where(frequent)
    rest = rows.join(F.broadcast(often.select(*on)), on, "left_anti")
    return rows.join(F.broadcast(often), on).unionAll(rest.join(found.where(~frequent), on))


def _slot(rows: DataFrame) -> Column:
    return F.xxhash64(*[rows[k] for k in KEYS])


def mark_touched(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Adds ``touched``: false only for rows of ``docs`` whose keys are not in ``found``.

    The keys of ``found`` set bits in a filter of fixed size (2 MB at most),
    which is broadcast. Rows it lets through by chance are sorted out by the
    join that follows; the others need not be shuffled.
    """
    slot = _slot(found)
    bits = (found.select(F.pmod(slot, F.lit(_FILTER_WORDS)).alias("slot_word"),
                         F.expr("1L").alias("one"), F.shiftright(slot, 40).bitwiseAND(F.lit(63)).cast("int").alias("bit"))
            .select("slot_word", F.call_function("shiftleft", F.col("one"), F.col("bit")).alias("bits"))
            .groupBy("slot_word").agg(F.bit_or("bits").alias("bits")))
    slot = _slot(docs)
    bit = F.shiftright(slot, 40).bitwiseAND(F.lit(63)).cast("int")
    marked = docs.withColumns({"slot_word": F.pmod(slot, F.lit(_FILTER_WORDS)), "bit": bit})
    hit = F.call_function("getbit", F.coalesce(F.col("bits"), F.lit(0).cast("long")), F.col("bit"))
    return (marked.join(F.broadcast(bits), "slot_word", "left")
            .withColumn("touched", hit == 1).drop("slot_word", "bit", "bits"))


def attach(docs: DataFrame, found: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with the ``columns`` of ``found`` (one row a key), NULL where it has none."""
    marked = mark_touched(docs, found)
    near = marked.where("touched").drop("touched")
    joined = near.join(found.hint("shuffle_hash"), KEYS, "left").select(*docs.columns, *columns)
    kinds = dict(found.dtypes)
    rest = marked.where("not touched").select(
        *docs.columns, *[F.lit(None).cast(kinds[c]).alias(c) for c in columns])
    return joined.unionAll(rest)
