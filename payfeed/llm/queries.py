"""The operators applied to whole tables of a data folder.

Each function takes the session and a folder of Parquet tables and returns one
row per document (or conversation, or page) with the operator's result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payfeed.llm import bpe, chat, collocations, contamination, mixing, quality_neighbours, quality_rules, secrets, simhash, syncmers, toxicity

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """A fifth of all documents, whose labels no model is fitted on."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    model = quality_neighbours.fit_quality(docs, labels.where(~held_out()))
    return quality_neighbours.score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    groups = simhash.simhash_groups(read(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def encoded_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts, and digests of the ids and of the text decoded from them."""
    return token_ids(read(spark, folder, "documents"), tokenizer_dir).drop("tokens")


def token_ids(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The packed token ids of each document, their count, and digests of the ids and of the text decoded from them."""
    ranks = bpe.read_ranks(docs.sparkSession, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    return bpe.encode_with_digest(docs.select("doc_id", "text"), ranks).select(
        "doc_id", "tokens", F.floor(F.octet_length("tokens") / 4).alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"), "decoded_sha256")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    found = secrets.scan_secrets(read(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(secrets.spans_text(F.col("secrets"), secrets.KINDS[:3]), 256).alias("base_sha256"),
                        secrets.spans_text(F.col("secrets")).alias("spans"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    return mixing.mix_sources(read(spark, folder, "documents"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality rules, with all documents labelled as good for trusted text."""
    docs, labels = read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "labels")
    # Labels grow with the documents, so they are shuffled, never broadcast.
    trusted = docs.join(labels.where("quality = 1").hint("merge"), "doc_id", "left_semi")
    return quality_rules.apply_rules(docs, trusted).select(
        "doc_id", *quality_rules.MEASURES, "base_failed", "kept", "likeness")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    scored = toxicity.ToxicityModel(docs, labels.where(~held_out())).score(docs.select("doc_id", "text"))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def text_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return syncmers.edited_likeness(read(spark, folder, "documents"), parts)


def chats(spark: SparkSession, folder: str) -> DataFrame:
    return chat.chat_transcripts(read(spark, folder, "conversations"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words of benchmark passages per document, and a digest of the items they come from."""
    found = contamination.find_contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    return collocations.mine_collocations(read(spark, folder, "documents"))
