"""Prepares a corpus for training: from stored documents to packed batches.

Each stage takes the documents that the one before has kept. All but the last
return documents again. A stage's output is written before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landscore.llm.benchmark_overlap import find_benchmark_passages, is_contaminated
from landscore.llm.byte_repeats import remove_repeated_strings
from landscore.llm.length_buckets import pack_by_length
from landscore.llm.quality_outliers import judge_quality
from landscore.llm.similar_sets import one_of_each_group
from landscore.llm.tokens import tokenizer_path
from landscore.session import work_path

#: Bytes from which a passage counts as repeated: some thirty words.
PASSAGE_BYTES = 200


def drop_odd_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and are of ordinary make-up."""
    return judge_quality(docs).where("kept").select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that occurred before; documents that had nothing else go."""
    cut = remove_repeated_strings(docs, PASSAGE_BYTES, keep_first=True, characters=True, keep=docs.columns)
    text = F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("document.text"))
    new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return (cut.where((F.col("n_removed") == 0) | F.col("kept").cast("string").rlike(r"\S"))
            .select(*[new[c].alias(c) if c in new else F.col(f"document.`{c}`") for c in docs.columns]))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth comes from benchmark items."""
    found = find_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    clean = ~is_contaminated(F.size("hit_words"), F.col("n_words"))
    return found.where(clean).select("document.*")


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document, or of each of its parts, in training batches."""
    return pack_by_length(docs, tokenizer_path())


STAGES = [
    ("quality rules", drop_odd_documents),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_contaminated),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed batches of all documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
