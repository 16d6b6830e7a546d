"""The corpus operators applied to the stored tables, with digests of their outputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landscore.llm.benchmark_overlap import find_benchmark_passages, is_contaminated
from landscore.llm.byte_repeats import remove_repeated_strings
from landscore.llm.chat_format import format_chats, read_loss, read_turns, records_of_turns
from landscore.llm.corpus_scores import score_documents
from landscore.llm.length_buckets import pack_by_length
from landscore.llm.license_scan import find_licenses
from landscore.llm.personal_data import KINDS, find_personal_data
from landscore.llm.quality_outliers import judge_quality
from landscore.llm.ranked_search import rank_documents
from landscore.llm.similar_sets import similar_groups
from landscore.llm.token_shards import read_token_shards, write_token_shards
from landscore.llm.tokens import tokenizer_path
from landscore.llm.window_dedup import remove_repeated_windows
from landscore.session import work_path


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def repeated_word_windows(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document after passages of 20 words that occurred before are removed."""
    cut = remove_repeated_windows(_documents(spark, root), size=20)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document was copied from benchmark items, and from which."""
    found = find_benchmark_passages(_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"),
                                    size=13, keep=["doc_id"])
    n_hit = F.size("hit_words").cast("long")
    return found.select("document.doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
                        is_contaminated(n_hit, F.col("n_words")).alias("contaminated"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text counts of each document, and whether it is kept as one of ordinary make-up."""
    judged = judge_quality(_documents(spark, root), keep=["doc_id"])
    return judged.select("document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "distance")


def license_statements(spark: SparkSession, root: str) -> DataFrame:
    """Licences that each document states, with the places of fixed phrases."""
    found = find_licenses(_documents(spark, root), keep=["doc_id"])
    base = F.array_sort(F.array_distinct("phrases.label"))
    return found.select("document.doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
                        F.array_min("phrases.first").alias("first_word"), F.array_max("phrases.first").alias("last_word"),
                        F.array_join(base, ",").alias("base_labels"),
                        F.array_join(F.array_sort(F.array_union(base, F.col("detections.label"))), ",").alias("labels"),
                        "score")


def token_shard_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Writes the token ids of all documents to binary shards, and reads their places back."""
    path = work_path(spark, "token-shards")
    write_token_shards(_documents(spark, root), path, tokenizer_path(), end_id=2)
    return read_token_shards(spark, path)


def length_bucket_batches(spark: SparkSession, root: str) -> DataFrame:
    """The training batch of every document, or of each of its parts."""
    return pack_by_length(_documents(spark, root), tokenizer_path())


def repeated_byte_strings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document after all strings of 400 bytes that occur twice are removed."""
    cut = remove_repeated_strings(_documents(spark, root), size=400)
    return cut.select("document.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def formatted_chats(conversations: DataFrame) -> DataFrame:
    """Formats conversations stored by turn, and reads turns and loss text back from the output."""
    chats = format_chats(records_of_turns(conversations))
    back = chats.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                        read_loss(F.col("formatted"), F.col("loss")).alias("learned"))
    said = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
                       F.char_length("learned").cast("long").alias("loss_chars"),
                       F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of each document; a tenth of them, chosen by their ids, are held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return score_documents(_documents(spark, root), held_out)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar_groups(_documents(spark, root)).select("doc_id", "n_shingles", "component_id")


def _listed(spans: Column) -> Column:
    """Spans as text, by kind and then by place."""
    by_kind = F.flatten(F.array(*[F.sort_array(F.filter(spans, lambda s: s["kind"] == kind)) for kind in KINDS]))
    return F.array_join(F.transform(by_kind, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document: numbers of known forms, and all places, also those found by their context."""
    found = find_personal_data(_documents(spark, root), keep=["doc_id"])
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("document.doc_id", *counts, F.sha2(_listed(F.col("spans")).cast("binary"), 256).alias("base_sha256"),
                        _listed(F.concat("spans", "learned")).alias("spans"))


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return rank_documents(_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
