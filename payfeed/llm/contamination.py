"""Passages of benchmark items in documents.

An item is cut into windows of neighbouring words, and a document is
contaminated where it holds all words of a window in their order. A window's
shingles are ordered by how rare they are in the documents. A document that
holds the window holds its rarest shingle too, so only that one is looked up:
where it stands in a document, the window must start at a known place, must fit
between the document's first and last word, and is then compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payfeed.llm.arrow import append_columns
from payfeed.llm.phrase_codes import bitmap_of, perhaps_in, sequence_codes, word_codes
from payfeed.session import scratch_path

# Digits, letters and all bytes of other scripts belong to words, A-Z in lower case; the rest parts them.
IN_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
SHINGLE = 4
MATCH = T.StructType([T.StructField("at", T.LongType()), T.StructField("code", T.LongType()),
                      T.StructField("before", T.IntegerType()), T.StructField("around", T.StringType())])


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(IN_WORDS).split()


def item_windows(text: str | None, window: int) -> list[dict]:
    """Windows of an item's text with the codes of their shingles; a shorter text is one window, an empty one none."""
    words = words_of(text)
    length = min(window, len(words))
    shingle = min(SHINGLE, length)
    codes = sequence_codes(word_codes(words), shingle).view(np.int64).tolist() if words else []
    return [{"words": b" ".join(words[i:i + length]).decode("utf-8", "surrogatepass"), "n": length, "shingle": shingle,
             "codes": codes[i:i + length - shingle + 1]} for i in range(len(words) - length + 1 if words else 0)]


def shingle_counts(docs: DataFrame, text_col: str, bitmap: np.ndarray, shingles: list[int]) -> DataFrame:
    """(code, count) of the documents' shingles that are in the bitmap; tasks add up before Spark does."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.uint64)]
            for text in batch.column(0):
                words = word_codes(words_of(text.as_py()))
                for length in shingles:
                    codes = sequence_codes(words, length)
                    found.append(codes[perhaps_in(shared.value, codes)])
            codes, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(counts.astype(np.int64))], ["code", "count"])

    return docs.select(text_col).mapInArrow(run, "code long, count long").groupBy("code").agg(F.sum("count").alias("count"))


def prefix_matches(text: str | None, bitmap: np.ndarray, shingles: list[int], window: int) -> tuple[int, list[dict]]:
    """The number of words, and every place of a shingle in the bitmap with the words that its windows can cover."""
    words = words_of(text)
    codes, found = word_codes(words), []
    for length in shingles:
        own = sequence_codes(codes, length)
        reach = window - length if length == SHINGLE else 0  # a shorter shingle is its whole window
        for at in np.flatnonzero(perhaps_in(bitmap, own)).tolist():
            first = max(0, at - reach)
            found.append({"at": at, "code": int(own[at].view(np.int64)), "before": at - first,
                          "around": b" ".join(words[first:at + length + reach]).decode("utf-8", "surrogatepass")})
    return len(words), found


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """(doc_id, n_words, n_hit, items) per row of `docs` (doc_id, text), given `items` (item_id, text).

    `n_hit` counts the words inside any occurrence of a window, `items` holds the
    ids, as sorted strings, of the items with an occurring window. Null and empty
    texts have no words, and such items no windows; rows that repeat stay; items
    that share an id count as one, and windows of items without an id are hits
    that name no item. Empty tables give no rows, or rows without hits."""
    spark = docs.sparkSession
    folder = scratch_path(spark, "contamination")
    field = T.StructField("windows", T.ArrayType(T.StructType([
        T.StructField("words", T.StringType()), T.StructField("n", T.IntegerType()),
        T.StructField("shingle", T.IntegerType()), T.StructField("codes", T.ArrayType(T.LongType()))])))
    cut = append_columns(items.select("item_id", "text"), "text", T.StructType([field]),
                         lambda: lambda text: (item_windows(text, window),))
    cut.select(F.col("item_id").cast("string").alias("item"), F.inline("windows")).write.parquet(f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows")
    shingles = sorted(r["shingle"] for r in windows.select("shingle").distinct().collect())

    # Each window's rarest shingle. A window with a shingle that no document has occurs nowhere.
    parts = windows.select("words", "n", "codes").distinct().select("words", "n", F.posexplode("codes").alias("offset", "code"))
    texts = docs.select("doc_id", "text")
    counts = shingle_counts(texts, "text", bitmap_of(parts, F.col("code")), shingles)
    rarest = parts.join(counts, "code", "left").groupBy("words", "n").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "code", "offset")).alias("rarest"))
    rarest.where("rarest.count > 0").select("words", "n", "rarest.code", "rarest.offset").write.parquet(f"{folder}/rarest")
    rarest = spark.read.parquet(f"{folder}/rarest")

    bitmap = spark.sparkContext.broadcast(bitmap_of(rarest, F.col("code")))
    fields = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("matches", T.ArrayType(MATCH))])
    scanned = append_columns(texts, "text", fields, lambda: lambda text: prefix_matches(text, bitmap.value, shingles, window))
    scanned.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_words", "matches").write.parquet(f"{folder}/scanned")
    scanned = spark.read.parquet(f"{folder}/scanned")

    start = F.col("at") - F.col("offset")
    covered = F.array_join(F.slice(F.split("around", " "), F.greatest(F.col("before") - F.col("offset") + 1, F.lit(1)), F.col("n")), " ")
    hits = scanned.select("row", "n_words", F.inline("matches")).join(rarest, "code").where(
        (start >= 0) & (start + F.col("n") <= F.col("n_words")) & (covered == F.col("words")))
    hits = hits.groupBy("row").agg(F.array_sort(F.collect_set(F.struct(start.alias("start"), (start + F.col("n")).alias("end")))).alias("spans"),
                                   F.array_sort(F.collect_set("words")).alias("found"))
    reached = F.aggregate("spans", F.struct(F.lit(0).cast("long").alias("to"), F.lit(0).cast("long").alias("n")), lambda done, span: F.struct(
        F.greatest(done["to"], span["end"]).alias("to"),
        (done["n"] + F.greatest(span["end"] - F.greatest(done["to"], span["start"]), F.lit(0))).alias("n")), lambda done: done["n"])
    hits.select("row", reached.alias("n_hit"), "found").write.parquet(f"{folder}/hits")
    hits = spark.read.parquet(f"{folder}/hits")

    # Documents with the same windows have the same items, so these are looked up once per set of windows.
    sets = hits.select("found").distinct()
    named = sets.select("found", F.explode("found").alias("words")).join(windows.select("words", "item").distinct(), "words").groupBy(
        "found").agg(F.array_sort(F.collect_set("item")).alias("items"))
    hits = hits.join(named, "found").drop("found")
    return scanned.select("row", "doc_id", "n_words").join(hits, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
