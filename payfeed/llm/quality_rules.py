"""Rules on repetition and symbols, and likeness to trusted text.

Words and word pairs are hashed to 65,536 slots. Their counts in all trusted
documents and in the whole corpus give two multinomials, and a document's score
is the mean log-likelihood ratio of its n-grams. A document is kept if it
passes the fixed rules and its score reaches a threshold.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payfeed.llm.arrow import append_columns

SLOTS = 1 << 16
WINDOW = 8
# One odd multiplier per place of a window, so that equal windows, and no others, get equal sums.
PLACES = np.random.default_rng(5).integers(1 << 62, 1 << 63, WINDOW, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LOWEST_RATIO = -0.2


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def ngram_slots(words: list[bytes]) -> np.ndarray:
    """Slots of all words and neighbouring pairs of words."""
    one = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    two = one[:-1] * np.uint64(0x9E3779B97F4A7C15) + one[1:] * np.uint64(0xC2B2AE3D27D4EB4F)
    return np.concatenate([one % np.uint64(SLOTS), two >> np.uint64(48)]).astype(np.int64)


def repeated_words(words: list[bytes]) -> int:
    """Words inside any 8-word window that occurs twice or more."""
    windows = len(words) - WINDOW + 1
    if windows < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    sums = np.zeros(windows, np.uint64)
    for place in range(WINDOW):
        sums += codes[place:place + windows] * PLACES[place]
    order = np.argsort(sums, kind="stable")
    same = sums[order[1:]] == sums[order[:-1]]
    if not same.any():
        return 0
    repeated = np.zeros(windows, bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:windows] += repeated
    edges[WINDOW:WINDOW + windows] -= repeated
    return int((np.cumsum(edges) > 0).sum())


def measures(text: str | None, words: list[bytes]) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""
    text = text or ""
    lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
    return (len(words), len(text) - sum(map(text.count, " \t\n\v\f\r")), sum(map(text.count, "#*$%&|<>")),
            len(lines) - len(set(lines)), repeated_words(words))


def corpus_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """N-gram counts of all documents by slot: each task adds up its own, and Spark the tasks'."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(ngram_slots(words_of(text.as_py())), minlength=SLOTS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "count"])

    rows = docs.select(text_col).mapInArrow(run, "slot long, count long").groupBy("slot").agg(F.sum("count").alias("count")).collect()
    total = np.zeros(SLOTS, np.int64)
    total[[r["slot"] for r in rows]] = [r["count"] for r in rows]
    return total


def log_ratios(trusted: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Log of each slot's probability in trusted text over that in the corpus, both smoothed."""
    share = (corpus + 1) / (corpus.sum() + SLOTS)
    return np.log((trusted + 100 * share) / (trusted.sum() + 100)) - np.log(share)


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def apply_rules(docs: DataFrame, trusted: DataFrame, text_col: str = "text",
                lowest: float = LOWEST_RATIO) -> DataFrame:
    """`docs` with the five measures, `likeness`, `base_failed` and `kept`.

    `trusted` holds the target texts, in a column of the same name; without any, every likeness is 0.
    Null and empty texts have no words, likeness 0, and fail the rules, as does
    every text of fewer than 20 words or with over 30 % of its words in repeated windows."""
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(corpus_counts(trusted, text_col), corpus_counts(docs, text_col)))

    def judge(text: str | None) -> tuple:
        words = words_of(text)
        likeness = float(ratios.value[ngram_slots(words)].mean()) if words else 0.0
        return (*measures(text, words), likeness)

    fields = T.StructType([*[T.StructField(c, T.LongType()) for c in MEASURES], T.StructField("likeness", T.DoubleType())])
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return append_columns(docs, text_col, fields, lambda: judge).withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("likeness") >= lowest))
