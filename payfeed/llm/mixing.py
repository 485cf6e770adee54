"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words. Its documents first get the whole
copies they are certain of; the rest of the target is filled with one more copy
of documents in Pareto order, that is by their random odds divided by their
inclusion odds, until the target is met. Random numbers come from the document
id and a seed, so reruns agree.

The cut in each source's order is found from sums over 4,096 ranges of the order and a
sort of the one range that holds the cut, so a source with most of the
documents is never sorted as a whole.

A document's inclusion odds are in proportion to its weight. By default that is
its length up to 256 words: very short texts teach little, so they are repeated less.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payfeed.session import scratch_path

RANGES = 4096
FULL_WEIGHT = 256  # words
STEPS = 8  # of weights between a number and its double


def word_count(text: Column) -> Column:
    """Words between ASCII white space; zero for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """(source, source_size, target) from rows (source, size).

    Sources in code point order, null last, take `weights` in turn and share
    `share` times all words; none gets above `most` times its own words, and
    what it can't take goes to the others by weight."""
    every = Window.partitionBy()
    ranked = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "turn", F.row_number().over(every.orderBy(F.col("source").asc_nulls_last())) - 1)
    share_of = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("turn") % len(weights) + 1).cast("int"))
    ranked = ranked.withColumn("share", share_of).withColumn("limit", F.lit(float(most)) * F.col("source_size"))
    # The level (words per unit of weight) if this source and all with a higher limit per weight stay under theirs.
    order = every.orderBy(F.col("limit") / F.col("share"), "turn")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    level = (F.lit(float(share)) * F.sum("source_size").over(every)
             - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("share").over(after)
    ranked = ranked.withColumn("level", level)
    level = F.max(F.when(F.col("level") * F.col("share") <= F.col("limit"), F.col("level"))).over(every)
    return ranked.select("source", "source_size",
                         F.least("limit", F.coalesce(level * F.col("share"), F.col("limit"))).alias("target"))


def copies_per_weight(sizes: DataFrame, sources: DataFrame, most: int) -> DataFrame:
    """`sources` with `rate`: a document's expected copies are its weight times the rate, or `most` if that is more.

    The rate is such that a source's expected words meet its target. Its heaviest documents
    reach `most` first: for every weight, the rate is worked out as if exactly the heavier ones
    had. The highest rate that leaves its own weight below `most` is the right one; if none does, all
    documents are at `most`."""
    levels = sizes.groupBy("source", "weight").agg(F.sum("size").alias("size"))
    target = sources.select(F.col("source").alias("its_source"), "source_size", "target")
    levels = levels.join(target, levels["source"].eqNullSafe(target["its_source"]))
    heavy_first = Window.partitionBy("source").orderBy(F.desc("weight"))
    heavier = F.coalesce(F.sum("size").over(heavy_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    others = F.sum(F.col("size") * F.col("weight")).over(heavy_first.rowsBetween(0, Window.unboundedFollowing))
    levels = levels.withColumn("rate", F.try_divide(F.col("target") - most * heavier, others))
    return levels.groupBy("source", "source_size", "target").agg(
        F.max(F.when(F.col("rate") * F.col("weight") <= most, F.col("rate"))).alias("rate"))


def _ordered(sized: DataFrame, sources: DataFrame, seed: int, most: int) -> DataFrame:
    """Adds each document's certain copies `whole` and its place `odds` in the Pareto order, from 0 to 1."""
    other = sources.withColumnRenamed("source", "its_source")
    rows = sized.join(other, sized["source"].eqNullSafe(other["its_source"])).drop("its_source")
    wanted = F.when(F.col("weight") <= 0, 0.0).otherwise(F.least(F.coalesce(F.col("rate") * F.col("weight"), F.lit(float(most))), F.lit(float(most))))
    whole = F.floor("wanted")
    chance = F.col("wanted") - whole
    random = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / float(1 << 53)
    # random odds / (random odds + inclusion odds): rises with the ratio of the two.
    random_part, chance_part = random * (1 - chance), chance * (1 - random)
    return rows.withColumn("wanted", wanted).withColumn("whole", whole).withColumn(
        "odds", F.when(whole >= most, 2.0).otherwise(random_part / (random_part + chance_part)))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: int = 2,
                seed: int = 17, weight_col: str | None = None) -> DataFrame:
    """Per document of `docs` (doc_id, text, source): size, source_size, target, copies and taken words.

    A document's expected copies are its source's target over the source's
    words, times its weight over their mean, up to `most`. Weights are `weight_col`, to the nearest of eight steps between
    a number and its double, or by default rise with the words. Each source's words differ from its target by
    half a document at most, unless weights of zero leave it short.
    Null and empty texts have size 0 and take no words; a null source is a
    source of its own; rows that repeat an id share its random number and are
    taken apart by size. No documents give no rows."""
    spark = docs.sparkSession
    folder = scratch_path(spark, "mixing")
    given = F.least("size", F.lit(FULL_WEIGHT)) if weight_col is None else F.coalesce(F.col("weight").cast("double"), F.lit(0.0))
    weight = F.when(given > 0, F.pow(F.lit(2.0), F.round(F.log2(given) * STEPS) / STEPS)).otherwise(0.0)
    docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), (F.lit(None) if weight_col is None else F.col(weight_col)).alias("weight")).withColumn(
        "weight", weight).write.parquet(f"{folder}/sizes")
    sized = spark.read.parquet(f"{folder}/sizes")
    copies_per_weight(sized, source_targets(sized, weights, share, most), most).write.parquet(f"{folder}/sources")
    rows = _ordered(sized, spark.read.parquet(f"{folder}/sources"), seed, most).withColumn(
        "range", F.when(F.col("odds") <= 1, F.least(F.floor(F.col("odds") * RANGES), F.lit(RANGES - 1))))

    # Words in each range of each source, and the first range that passes the target.
    ranges = rows.groupBy("source", "target", "range").agg(
        F.sum("size").alias("words"), F.sum(F.col("size") * F.col("whole")).alias("certain"))
    of_source = Window.partitionBy("source")
    so_far = of_source.orderBy(F.col("range").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    ranges = ranges.withColumn("left", F.col("target") - F.sum("certain").over(of_source)).withColumn(
        "reached", F.sum("words").over(so_far))
    cuts = ranges.groupBy(F.col("source").alias("cut_source")).agg(
        F.min(F.when(F.col("reached") > F.col("left"), F.col("range"))).alias("cut"),
        F.min(F.when(F.col("reached") > F.col("left"), F.struct("range", (F.col("left") - F.col("reached") + F.col("words")).alias("room")))).alias("at"))
    cuts.select("cut_source", "cut", "at.room").write.parquet(f"{folder}/cuts")
    cuts = spark.read.parquet(f"{folder}/cuts")
    rows = rows.join(cuts, rows["source"].eqNullSafe(cuts["cut_source"]))

    inside = Window.partitionBy("source").orderBy("odds", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    at_cut = rows.where(F.col("range") == F.col("cut")).withColumn(
        "extra", (F.sum("size").over(inside) - F.col("size") / 2 <= F.col("room")).cast("int"))
    rest = rows.where(~F.col("range").eqNullSafe(F.col("cut")) | F.col("cut").isNull()).withColumn(
        "extra", (F.col("range").isNotNull() & (F.col("cut").isNull() | (F.col("range") < F.col("cut")))).cast("int"))
    copies = (F.col("whole") + F.col("extra")).cast("int")
    return rest.unionByName(at_cut).select("doc_id", "size", "source_size", "target", copies.alias("copies"),
                                           (F.col("size") * copies).alias("taken"))


def repeat_by_copies(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each row of `docs` as often as `mix_sources` takes it.

    Rows with a null id, or whose id repeats, are all taken as often as the most of them."""
    copies = mix_sources(docs, **options).where("copies > 0").groupBy(F.col("doc_id").alias("its_id")).agg(
        F.max("copies").alias("its_copies"))
    taken = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row")).join(copies, F.col("row.doc_id").eqNullSafe(F.col("its_id")))
    return taken.select("row", F.explode(F.sequence(F.lit(1), "its_copies"))).select("row.*")
