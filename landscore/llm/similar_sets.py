"""Groups documents whose sets of word shingles are nearly the same, exactly.

Two documents are linked if the Jaccard similarity of their shingle sets
reaches a threshold. The join follows the relations between sets:

* Equal sets have equal answers, so only one document of each set is compared.
* A set with many shingles that occur nowhere else has no partner and is
  skipped before any index is built.
* The index lists the sets under their rarest shingles, in blocks by size and
  with the shingle's place, so that blocks and entries that cannot reach the
  threshold are skipped.
* A set is first compared with a few leading sets of its lists. Where it is
  linked to one, it shares that one's group, and need not be compared with
  the group's other members. Only pairs across groups are left.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landscore.llm.exchange import GROUP_BYTES, PACKED, Entries, bucket_count, hash_bucket, key_bucket, pack
from landscore.llm.keys import KEYS, attach, keyed, original_id, stored
from landscore.llm.words import U64, Texts, column_bytes, gathered, hash_words, mix, slices, split_words, window_hashes
from landscore.operators.components import connected_components

#: Leading sets that each set is compared with before the groups are formed.
LEADERS = 2
#: Cells in which shingles are counted to order them by rarity; the order need only be the same for all sets.
CELLS = 1 << 18
#: Two hashes that only equal sets share.
SET = ["set_a", "set_b"]


def shingle_sets(texts: Texts, size: int) -> list[np.ndarray]:
    """The distinct shingles of each text, as ascending hashes; a shorter text is one shingle."""
    words = split_words(texts)
    hashes = hash_words(texts, words, lower=True)
    windows, found = window_hashes(hashes, size), []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= size:
            found.append(np.unique(windows[a: b - size + 1]))
        else:
            found.append(window_hashes(hashes[a:b], b - a) if b > a else np.zeros(0, U64))
    return found


def _sizes(source: DataFrame, size: int) -> DataFrame:
    """``n``, the number of shingles of each row, and the hashes ``SET`` of its set."""
    def measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for texts in slices(batch["text"]) for s in shingle_sets(texts, size)]
            sums = [(len(s), mix(s).sum(dtype=U64), mix(s ^ U64(0x5555)).sum(dtype=U64)) for s in sets]
            n, a, b = zip(*sums) if sums else ((),) * 3
            yield pa.record_batch({**{k: batch[k] for k in KEYS}, "n": pa.array(n, pa.int64()),
                                   **{k: pa.array(np.array(v, U64).view(np.int64)) for k, v in zip(SET, (a, b))}})

    return source.select(*KEYS, "text").mapInArrow(measured, "key_id long, key_crc long, n long, set_a long, set_b long")


def _lone_shingles(source: DataFrame, size: int) -> DataFrame:
    """``lone``: how many shingles of each document occur in no other."""
    buckets = bucket_count(source)

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in gathered(batches, GROUP_BYTES):
            sets = [s for texts in slices(table["text"]) for s in shingle_sets(texts, size)]
            row, hashes = np.repeat(np.arange(len(sets), dtype=np.int32), [len(s) for s in sets]), np.concatenate(sets)
            del sets
            order = np.argsort(hashes, kind="stable")
            same = hashes[order[1:]] == hashes[order[:-1]]
            later, twice = np.zeros(len(row), bool), np.zeros(len(row), bool)
            later[order[1:][same]] = True
            twice[order[1:][same]] = twice[order[:-1][same]] = True
            keys = table["key_id"].to_numpy(), table["key_crc"].to_numpy().astype(np.uint32)
            # A shingle of several texts here is sent once, for others to meet; its own texts know already.
            for some, settled in ((~twice, False), (twice & ~later, True)):
                if some.any():
                    yield pack(buckets, hash_bucket(hashes[some], buckets), *keys, row[some],
                               np.zeros(int(some.sum()), np.int32), hashes[some], settled)

    def counted(table: pa.Table) -> pa.Table:
        e = Entries(table)
        order = np.argsort(e.hash, kind="stable")
        same = e.hash[order[1:]] == e.hash[order[:-1]]
        lone = ~e.settled
        lone[order[1:][same]] = lone[order[:-1][same]] = False
        n = np.bincount(e.doc[lone], minlength=len(e.key_id))
        return pa.Table.from_batches([pack(buckets, key_bucket(e.key_id, e.key_crc, buckets), e.key_id, e.key_crc,
                                           np.arange(len(n)), n)])

    def summed(table: pa.Table) -> pa.Table:
        e = Entries(table)
        found = pa.table({"key_id": e.key_id[e.doc], "key_crc": e.key_crc[e.doc].astype(np.int64),
                          "lone": e.extra.astype(np.int64)}).group_by(KEYS).aggregate([("lone", "sum")])
        return found.select([*KEYS, "lone_sum"]).rename_columns([*KEYS, "lone"])

    return (source.select(*KEYS, "text").mapInArrow(packed, PACKED).groupBy("bucket").applyInArrow(counted, PACKED)
            .groupBy("bucket").applyInArrow(summed, "key_id long, key_crc long, lone long"))


def _sets(source: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """``node``, ``n`` and ``shingles`` (packed hashes) of the ``wanted`` documents."""
    found = attach(source, wanted, ["node"]).where("node is not null")

    def taken(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                sets = shingle_sets(texts, size)
                yield pa.record_batch({"node": batch["node"].slice(texts.first, len(texts)),
                                       "n": pa.array([len(s) for s in sets], pa.int64()),
                                       "shingles": pa.array([s.tobytes() for s in sets], pa.binary())})

    return found.select("node", "text").mapInArrow(taken, "node long, n long, shingles binary")


def _index(sets: DataFrame, threshold: float) -> DataFrame:
    """``shingle``, ``node``, ``n``, ``place``: each set under its rarest shingles.

    Of two sets that reach the threshold, each holds at least ``threshold`` of
    the other's shingles, so they share one among the first listed here.
    """
    def cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CELLS, np.int64)
        for batch in batches:
            shingles = column_bytes(batch["shingles"])[0].view(U64)
            counts += np.bincount((shingles % U64(CELLS)).astype(int), minlength=CELLS)
        used = np.flatnonzero(counts)
        yield pa.record_batch({"cell": used, "n": counts[used]})

    counts = sets.select("shingles").mapInArrow(cells, "cell long, n long").groupBy("cell").agg(F.sum("n")).toArrow()
    often = np.zeros(CELLS, np.int64)
    often[counts[0].to_numpy()] = counts[1].to_numpy()
    held = sets.sparkSession.sparkContext.broadcast(often)

    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for node, s in zip(batch["node"].to_pylist(), batch["shingles"]):
                s = np.frombuffer(s.as_buffer(), U64)
                first = len(s) - math.ceil(threshold * len(s) - 1e-9) + 1
                order = np.lexsort((s, held.value[(s % U64(CELLS)).astype(int)]))[:first]
                parts.append((s[order].view(np.int64), np.full(first, node), np.full(first, len(s)), np.arange(first)))
            if parts:
                yield pa.record_batch(dict(zip(("shingle", "node", "n", "place"), map(np.concatenate, zip(*parts)))))

    return sets.mapInArrow(listed, "shingle long, node long, n long, place long")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``src``, ``dst`` whose sets reach the threshold."""
    one = sets.select(F.col("node").alias("src"), F.col("shingles").alias("one"))
    other = sets.select(F.col("node").alias("dst"), F.col("shingles").alias("other"))

    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch["one"], batch["other"]):
                a, b = np.frombuffer(one.as_buffer(), U64), np.frombuffer(other.as_buffer(), U64)
                both = np.sort(np.concatenate([a, b]))
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield pa.record_batch({k: batch[k] for k in ("src", "dst")}).filter(pa.array(keep, pa.bool_()))

    return pairs.join(one, "src").join(other, "dst").mapInArrow(compared, "src long, dst long")


def _with_leaders(index: DataFrame) -> DataFrame:
    """Each set paired with the leading sets of its lists.

    One leader is the set in which the list's shingle has the earliest place.
    It has the fewest rare shingles of its own, as the original of many edited
    copies does, and is linked to most of them. The others are arbitrary.
    """
    def first(i: int) -> Column:
        rank = [F.xxhash64("node", F.lit(i)).alias("rank"), F.col("node").alias("lead")]
        place = F.col("place") if i == 0 else F.lit(0).cast("long")
        return F.min(F.struct(place.alias("place"), *rank)).alias(f"lead{i}")

    leaders = [first(i) for i in range(LEADERS)]
    names = [f"lead{i}" for i in range(LEADERS)]
    lists = index.groupBy("shingle").agg(F.count("*").alias("held"), *leaders).where("held > 1").drop("held")
    own = index.select("shingle", "node").join(lists, "shingle").groupBy("node").agg(*[F.min(c).alias(c) for c in names])
    return (own.select(F.col("node").alias("src"), F.explode(F.array(*[F.col(c)["lead"] for c in names])).alias("dst"))
            .where("src != dst").distinct())


def _across_groups(index: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of different groups that share a listed shingle and may still reach the threshold.

    In each list, the members of its largest group are not paired with each
    other, only with the strays, so a list of one large group gives few pairs.
    """
    entries = stored(index.join(groups, "node"), "grouped-index")
    sizes = entries.groupBy("shingle", "label").count()
    main = (sizes.groupBy("shingle").agg(F.count("*").alias("groups"), F.max_by("label", "count").alias("main"))
            .where("groups > 1").drop("groups"))
    block = F.floor(F.log("n") / math.log(100 / percent))
    mixed = entries.join(main, "shingle").withColumn("block", block)
    strays = mixed.where("label != main").select(
        "shingle", F.explode(F.array(*[F.col("block") + d for d in (-1, 0, 1)])).alias("block"),
        *[F.col(c).alias(f"stray_{c}") for c in ("node", "n", "place", "label")])
    shared = 1 + F.least(F.col("n") - F.col("place"), F.col("stray_n") - F.col("stray_place")) - 1
    fits = (100 + percent) * shared >= percent * (F.col("n") + F.col("stray_n"))
    once = (F.col("label") == F.col("main")) | (F.col("stray_node") < F.col("node"))
    return (strays.join(mixed, ["shingle", "block"]).where((F.col("label") != F.col("stray_label")) & fits & once)
            .select(F.col("stray_node").alias("src"), F.col("node").alias("dst")).distinct())


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """The group of each document: all that are linked to it, directly or through others.

    Words are runs of characters other than ASCII white space, without regard
    to the case of A-Z. A document's set has its distinct shingles of ``size``
    words; with fewer words, all of them are one shingle. Documents are linked
    if ``percent`` of their united shingles or more are in both.

    Returns ``id_col``, ``n_shingles``, ``component_id`` (the smallest id of the
    group), ``keeper`` (whether this is the row of that id) and the row's ``KEYS``.
    A document without words has an empty set and a group of its own. A NULL
    id sorts first. Rows that are alike are linked as any others.
    """
    source = keyed(docs, id_col, text_col)
    sizes = stored(_sizes(source, size), "set-sizes")
    lone = stored(_lone_shingles(source, size), "lone-shingles")
    # A partner holds at least this share of a set's shingles.
    possible = (sizes.where("n > 0").join(lone, KEYS, "left")
                .where(100 * (F.col("n") - F.coalesce("lone", F.lit(0))) >= percent * F.col("n")))
    nodes = stored(possible.groupBy(*SET).agg(F.min(F.struct(*KEYS)).alias("first"), F.count("*").alias("copies"))
                   .select(F.xxhash64(*SET).alias("node"), *SET, "first.*", "copies"), "distinct-sets")
    sets = stored(_sets(source, nodes.select(*KEYS, "node").dropDuplicates(KEYS), size).dropDuplicates(["node"]), "sets")
    index = stored(_index(sets, percent / 100), "shingle-index")

    links = stored(_linked(_with_leaders(index), sets, percent), "leader-links")
    groups = connected_components(sets.select("node"), links)
    more = stored(_linked(_across_groups(index, groups, percent), sets, percent), "other-links")
    # Only whole groups are left to be joined.
    named = groups.withColumnsRenamed({"node": "src", "label": "a"})
    bridges = (more.join(named, "src").join(groups.withColumnsRenamed({"node": "dst", "label": "b"}), "dst")
               .select(F.col("a").alias("src"), F.col("b").alias("dst")).distinct())
    joined = connected_components(groups.select(F.col("label").alias("node")).distinct(), bridges)
    groups = stored(groups.join(joined.select(F.col("node").alias("label"), F.col("label").alias("all")), "label")
                    .select("node", F.col("all").alias("label")), "set-groups")

    named = groups.join(nodes, "node")
    smallest = named.groupBy("label").agg(F.min(F.struct(*KEYS)).alias("least"))
    found = sizes.join(named.join(smallest, "label").select(*SET, "least"), SET, "left")
    least = F.when((F.col("n") > 0) & F.col("least").isNotNull(), F.col("least")).otherwise(F.struct(*KEYS))
    return found.withColumn("least", least).select(
        original_id().alias(id_col), F.col("n").alias("n_shingles"), original_id("least.key_id").alias("component_id"),
        (F.col("least") == F.struct(*KEYS)).alias("keeper"), *KEYS)


def one_of_each_group(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of ``similar_groups``: the one of smallest id.

    Documents without words all stay, but for rows alike in id and text.
    """
    groups = similar_groups(docs, size, percent, id_col, text_col)
    marks = groups.groupBy(*KEYS).agg(F.count("*").alias("rows"), F.first("keeper").alias("keeper"))
    marks = stored(marks.where("rows > 1 or not keeper").select(*KEYS, "keeper"), "group-marks")
    keys = keyed(docs, id_col, text_col, F.struct("*").alias("document")).select(*KEYS, "document")
    found = attach(keys, marks, ["keeper"])
    repeated = found.where("keeper").groupBy(*KEYS).agg(F.first("document").alias("document"))
    return found.where("keeper is null").select("document.*").unionAll(repeated.select("document.*"))
