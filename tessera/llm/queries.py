"""The corpus operators applied to the tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    chat, decontamination, hard_negatives, host_rules, lexical_search, licenses, packing, quality_model,
    sharding, simhash, substrings, token_counts, toxicity,
)
from tessera.session import work_dir
from tessera.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A file of the tokenizer folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the third that models never learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def training_labels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "labels").where(~held_out(F.col("doc_id")))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document under the 32k piece vocabulary."""
    return token_counts.count_tokens(read_table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))


def _judged(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.withColumn("held_out", held_out(F.col("doc_id"))).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document."""
    docs = read_table(spark, root, "documents")
    scored = quality_model.score_quality(docs, training_labels(spark, root))
    return _judged(scored, 0.5).select("doc_id", "held_out", "score", "predicted")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, with its toxic words."""
    docs = read_table(spark, root, "documents")
    scored = toxicity.tag_documents(docs, training_labels(spark, root))
    return _judged(scored, 0.7).select("doc_id", "held_out", "score", "predicted", "toxic_spans")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document's tokens in sequences of 4096."""
    return packing.pack(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations for training and digest what reads back from the result.

    One row per conversation: its turns and a hash of them, the trainable characters and their
    hash, and the size of all its examples.
    """
    read = chat.read_back(chat.reply_examples(conversations))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    replies = F.array_join("replies", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"),
        F.length(replies).cast("long").alias("loss_chars"),
        F.sha2(replies, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices in all documents."""
    return licenses.license_notices(read_table(spark, root, "documents"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document once repeated 35-word windows are removed."""
    cut = substrings.remove_repeats(read_table(spark, root, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document."""
    groups = simhash.near_duplicates(read_table(spark, root, "documents"))
    hexadecimal = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", hexadecimal.alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in a window of a benchmark item."""
    found = decontamination.contamination(
        read_table(spark, root, "documents"), read_table(spark, root, "benchmark")
    )
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def host_judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return host_rules.judge_documents(read_table(spark, root, "documents")).drop("source")


def embedding_hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth embedding among all embeddings.

    Components are scaled by 256 and rounded down, so that scores are exact. Every seventh row's label is
    moved on by one, as wrong labels to mine against.
    """
    whole = F.expr("forall(embedding, x -> x is not null and abs(x) < double('infinity'))")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, root, "embeddings").where("embedding is not null").where(whole).select(
        "vec_id", moved.alias("label"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("embedding")
    )
    return hard_negatives.hard_negatives(rows, rows.where("vec_id % 100 = 0"))


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document in 40 equal shards, and its shard if there were one more.

    The shards are written under the checkpoint folder; sizes and checksums are those of the stored texts.
    """
    shards = [1.0] * 40
    written = sharding.write_shards(read_table(spark, root, "documents"), shards, work_dir(spark, "shards"))
    text = F.coalesce(F.col("text"), F.lit(""))
    return written.select(
        "doc_id",
        (F.octet_length(text) + F.lit(16)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_of(F.col("doc_id"), [*shards, 1.0]).alias("grown_shard"),
    )
