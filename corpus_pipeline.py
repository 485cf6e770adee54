"""From raw documents to token ids: filter, remove near copies, redact, mix, encode.

Each stage takes the documents that the one before it kept. `run` writes every
stage's result as Parquet in the shared checkpoint folder, so a lost executor
or a later stage never repeats earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payfeed.llm import mixing, quality_neighbours, queries, secrets, simhash
from payfeed.session import scratch_path

LOWEST_QUALITY = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a quality score of 0.3 or more, by a model fitted on the folder's labels."""
    labels = queries.read(spark, sf_dir, "labels").where(~queries.held_out())
    model = quality_neighbours.fit_quality(docs, labels)
    rows = docs.select("text", F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    return quality_neighbours.score_quality(rows, model).where(F.col("quality_score") >= LOWEST_QUALITY).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints link."""
    return simhash.keep_one_per_group(docs, shingle=4, max_bits=4)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials replaced by a note of their kind."""
    return secrets.redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as its source's target weight asks for."""
    return mixing.repeat_by_copies(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document in the mix, with their count and digests."""
    return queries.token_ids(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-dedup", drop_near_copies),
    ("secret scans", remove_secrets),
    ("mixing sources to target weights", mix),
    ("byte-level BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs, folder = queries.read(spark, sf_dir, "documents"), scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
