"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is the bitwise majority of the hashes of a text's word shingles.
Two documents are linked when their fingerprints differ in few bits, and links
are followed to any depth.

Links are searched on distinct fingerprints, so any number of copies counts
once. A fingerprint is cut into segments of two neighbouring bits, at even and at
odd places, and the numbers of set bits per segment are a point in a grid. One
differing bit moves a point by one step in either half, so the distance of two
points never tells more than the bits do. Of `max_bits + 3` blocks of bits, three
at least hold no differing bit, and there the points agree. So fingerprints meet
when they agree in three blocks, and the differing bits of each pair are then
counted exactly. Three blocks fix some 27 bits, which keeps chance meetings rare
among hundreds of millions of fingerprints.
"""

from __future__ import annotations

import itertools

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payfeed.llm.arrow import append_columns
from payfeed.operators.components import connected_components
from payfeed.session import scratch_path

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """64-bit SimHash; A-Z are lower-cased, words are split at ASCII white space."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    if len(words) < shingle:
        starts, ends = starts[:1], ends[-1:]
    else:
        starts, ends = starts[:len(words) - shingle + 1], ends[shingle - 1:]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), CHUNK):  # bounds the memory of a very long text
        spans = zip(starts[at:at + CHUNK].tolist(), ends[at:at + CHUNK].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], 42) for s, e in spans], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big", signed=True)


def add_fingerprints(docs: DataFrame, text_col: str = "text", shingle: int = 4) -> DataFrame:
    """`docs` with a long column `simhash`; null and empty texts get zero."""
    field = T.StructType([T.StructField("simhash", T.LongType())])
    return append_columns(docs, text_col, field, lambda: lambda text: (fingerprint(text, shingle),))


def _block_masks(count: int) -> list[int]:
    """64 bits in `count` blocks of about equal size."""
    ends = [64 * i // count for i in range(count + 1)]
    return [(1 << end) - (1 << start) for start, end in itertools.pairwise(ends)]


def _long(bits: int) -> Column:
    return F.lit(bits - (1 << 64) if bits >> 63 else bits).cast("long")


def near_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints `simhash`, a < b, that differ in at most `max_bits` bits."""
    masks = _block_masks(max_bits + 3)
    chosen = list(itertools.combinations(range(len(masks)), 3))
    even_bits = _long(0x5555555555555555)

    def cell(blocks: tuple[int, ...]) -> Column:
        """Bits set in each segment of these blocks, by even and by odd places, as one number."""
        bits = F.col("simhash").bitwiseAND(_long(sum(masks[i] for i in blocks)))
        place = lambda n: F.shiftrightunsigned(bits, n).bitwiseAND(even_bits)
        # A segment's count, 0 to 2, as its two binary digits.
        count = lambda x, y: (x.bitwiseXOR(y), x.bitwiseAND(y))
        return F.xxhash64(*count(place(0), place(1)), *count(place(1), place(2)))

    sides = prints.select("simhash", F.posexplode(F.array(*[cell(blocks) for blocks in chosen])).alias("choice", "cell"))
    left, right = sides.withColumnRenamed("simhash", "a"), sides.withColumnRenamed("simhash", "b")
    # A pair may agree in more than three blocks; it counts where it meets in the first three.
    differing = F.col("a").bitwiseXOR(F.col("b"))
    touched = sum((F.when(differing.bitwiseAND(_long(mask)) != 0, 1 << i).otherwise(0) for i, mask in enumerate(masks)), F.lit(0))
    free = [tuple(i for i in range(len(masks)) if not t >> i & 1)[:3] for t in range(1 << len(masks))]
    first = F.get(F.lit([chosen.index(f) if len(f) == 3 else -1 for f in free]), touched)
    # Spark takes a side for as small as the fingerprints, not 35 times as large, and would broadcast it.
    return left.join(right.hint("merge"), ["choice", "cell"]).where(
        (F.col("a") < F.col("b")) & (F.bit_count(differing) <= max_bits) & (first == F.col("choice"))).select("a", "b")


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: doc_id, simhash, component_id and part.

    `component_id` is the smallest id in reach over links, the document's own
    included; `part` is the smallest fingerprint in reach. Repeated rows stay;
    rows with a null id take part in the links, and a component of null ids
    alone has a null component_id. No documents give no rows."""
    spark = docs.sparkSession
    folder = scratch_path(spark, "simhash")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    add_fingerprints(rows, "text", shingle).select("doc_id", "simhash").write.parquet(f"{folder}/prints")
    prints = spark.read.parquet(f"{folder}/prints")
    distinct = prints.groupBy("simhash").agg(F.min("doc_id").alias("first_id"))
    parts = connected_components(spark, near_links(distinct.select("simhash"), max_bits))
    parts = distinct.join(parts, distinct["simhash"] == parts["node"], "left").select(
        "simhash", "first_id", F.coalesce("component", "simhash").alias("part"))
    ids = parts.groupBy("part").agg(F.min("first_id").alias("component_id"))
    labels = parts.join(ids, "part").select("simhash", "component_id", "part")
    return prints.join(labels, "simhash").select("doc_id", "simhash", "component_id", "part")


def keep_one_per_group(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """`docs` with one row of each group, that of the smallest id, and a null id only if there is no other.

    An id that several rows share doesn't tell which of them to keep, so their
    fingerprints are worked out again and decide."""
    spark = docs.sparkSession
    groups = simhash_groups(docs, "doc_id", "text", shingle, max_bits)
    shared = groups.groupBy(F.col("doc_id").alias("shared_id")).agg(F.count(F.lit(1)).alias("rows")).where(
        "rows > 1 or shared_id is null")
    first = groups.groupBy("part").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "simhash")).alias("first"))
    folder = scratch_path(spark, "kept")
    first.select(F.col("first.doc_id").alias("kept_id"), F.col("first.simhash").alias("kept_print")).join(
        shared, F.col("kept_id").eqNullSafe(F.col("shared_id")), "left").write.parquet(folder)
    kept = spark.read.parquet(folder)

    # One join serves both cases, so each text moves once.
    # Its table grows with the documents and packs well on disk, so it is shuffled, never broadcast.
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row")).join(
        kept.hint("merge"), F.col("row.doc_id").eqNullSafe(F.col("kept_id")))
    several = add_fingerprints(rows.where("rows is not null").select("row", "kept_id", "kept_print", F.col("row.text").alias("text")), "text", shingle)
    once = several.where("simhash = kept_print").dropDuplicates(["kept_id", "simhash"])
    return rows.where("rows is null").select("row.*").union(once.select("row.*"))
