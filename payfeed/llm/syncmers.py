"""Document fingerprints from closed syncmers.

Four neighbouring words are an anchor when the smallest of their four hashes
stands first or last. That depends on these words alone, so an edit elsewhere
moves no anchor. A fingerprint holds all anchors of a document in the order of
the text, and two fingerprints are alike as far as their anchors match in order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is worked out only once."""
    return F.transform(F.array(value), use)[0]


def run_starts(items: Column, breaks: Callable[[Column, Column], Column]) -> Column:
    """Places in `items` (not empty) where a run starts: the first, and each that `breaks` with the item before it."""
    return F.filter(F.sequence(F.lit(0), F.size(items) - 1),
                    lambda i: F.coalesce(breaks(F.get(items, i - 1), F.get(items, i)), F.lit(True)))


def placed(items: Column) -> Column:
    """(item, place) in the order of the items."""
    return F.sort_array(F.transform(items, lambda x, i: F.struct(x.alias("item"), i.alias("place"))))


def numbered(anchors: Column) -> Column:
    """The anchors in their order, each repeat hashed with its number, so that all differ."""
    def of_sorted(s: Column) -> Column:
        def of_starts(starts: Column) -> Column:
            run = lambda at, j: F.transform(
                F.slice(s, at + 1, F.coalesce(F.get(starts, j + 1), F.size(s)) - at),
                lambda x, n: F.struct(x["place"], F.when(n == 0, x["item"]).otherwise(F.xxhash64(x["item"], n)).alias("item")))
            return F.transform(F.sort_array(F.flatten(F.transform(starts, run))), lambda x: x["item"])

        return once(run_starts(s, lambda x, y: x["item"] != y["item"]), of_starts)

    return once(placed(anchors), of_sorted)


def fingerprint(text: Column) -> Column:
    """Hashes of all anchors of a text, in order; the hash of the whole text if it has none."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def of_hashes(h: Column) -> Column:
        def anchor(i: Column) -> Column:
            a, b, c, d = (F.get(h, i + n) for n in range(4))
            return F.when(F.least(a, d) <= F.least(b, c), F.xxhash64(a, b, c, d))

        places = F.when(F.size(h) >= 4, F.sequence(F.lit(0), F.size(h) - 4)).otherwise(F.array().cast("array<int>"))
        return F.array_compact(F.transform(places, anchor))

    whole = F.array(F.xxhash64(F.coalesce(text, F.lit(""))))
    return once(once(F.transform(words, lambda w: F.xxhash64(w)), of_hashes), lambda x: F.when(F.size(x) == 0, whole).when(
        F.size(F.array_distinct(x)) == F.size(x), x).otherwise(numbered(x)))


def longest_in_order(x: Column, y: Column) -> Column:
    """How many items at most stand in the same order in `x` and `y`, two orders of the same distinct items.

    Items that follow each other in both are taken as one block. Each block extends the longest
    chain that ends before it. A chain that ends later than another and isn't longer is dropped,
    so even shuffled texts of many thousand words keep few."""
    def of_places(to: Column) -> Column:
        def of_starts(starts: Column) -> Column:
            blocks = F.transform(starts, lambda at, j: F.struct(
                F.get(to, at).alias("first"), (F.coalesce(F.get(starts, j + 1), F.size(to)) - at).alias("n")))

            def add(chains: Column, block: Column) -> Column:
                before = F.transform(F.filter(chains, lambda c: c["first"] < block["first"]), lambda c: c["n"])
                longest = block["n"] + F.coalesce(F.array_max(before), F.lit(0))
                return once(longest, lambda n: F.concat(F.filter(chains, lambda c: (c["first"] < block["first"]) | (c["n"] > n)),
                                                        F.array(F.struct(block["first"].alias("first"), n.alias("n")))))

            none = F.array().cast("array<struct<first:int,n:int>>")
            return F.aggregate(blocks, none, add, lambda chains: F.array_max(F.transform(chains, lambda c: c["n"])))

        return once(run_starts(to, lambda p, q: q != p + 1), of_starts)

    pairs = F.zip_with(placed(x), placed(y), lambda p, q: F.struct(p["place"].alias("at"), q["place"].alias("to")))
    return once(F.transform(F.sort_array(pairs), lambda p: p["to"]), of_places)


def likeness(a: Column, b: Column) -> Column:
    """Share (0 to 1) of the anchors of two texts that match in order: 1 for equal fingerprints only."""
    common = F.struct(F.array_intersect(a, b).alias("x"), F.array_intersect(b, a).alias("y"))
    matched = once(common, lambda c: F.when(c["x"] == c["y"], F.size(c["x"])).otherwise(longest_in_order(c["x"], c["y"])))
    return 2.0 * matched / (F.size(a) + F.size(b))


def as_text(print_: Column) -> Column:
    return F.array_join(F.transform(print_, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def with_next(docs: DataFrame, columns: list[str], parts: int) -> DataFrame:
    """`docs` with `next_<column>` of the document with the next lower doc_id; the last takes the first's.

    Documents are dealt into `parts` ranges of ids. The document that ends a
    range is also sent to the range above it, so no range needs another's rows.
    Null ids follow the lowest one."""
    ends = docs.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts + 1)], 100 * parts), F.max("doc_id")).first()
    ids = sorted({*(ends[0] or []), ends[1]} - {None})
    if not ids:
        return docs.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    bounds = F.split(F.lit(",".join(map(str, ids))), ",").cast("array<bigint>")
    own = F.coalesce(F.array_position(bounds, F.get(F.filter(bounds, lambda b: b >= F.col("doc_id")), F.lit(0))), F.lit(1))
    after = F.array_position(bounds, F.col("doc_id"))
    copies = F.when(after > 0, F.array(
        F.struct(own.alias("part"), F.lit(False).alias("copy")),
        F.struct((after % len(ids) + 1).alias("part"), F.lit(True).alias("copy")))).otherwise(
        F.array(F.struct(own.alias("part"), F.lit(False).alias("copy"))))
    dealt = docs.withColumn("dealt", F.explode(copies))
    order = Window.partitionBy("dealt.part").orderBy("dealt.copy", F.col("doc_id").desc_nulls_last())
    return dealt.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns]).where("not dealt.copy").drop("dealt")


def edited_likeness(docs: DataFrame, parts: int) -> DataFrame:
    """Fingerprints of each text, of an edited copy and of the next document, compared.

    The edited copy has its last third replaced by the start of the next
    document. Null texts count as empty; equal texts have equal fingerprints."""
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(rows, ["text"], parts)
    third = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - third), F.substring("next_text", F.lit(1), third))
    rows = rows.select("doc_id", F.length("text").cast("long").alias("n_chars"), "text", "next_text", edited.alias("edited"))
    rows = rows.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                       *[fingerprint(F.col(text)).alias(name) for text, name in (
                           ("text", "print"), ("next_text", "next_print"), ("edited", "edited_print"))])
    a, b, c = F.col("print"), F.col("edited_print"), F.col("next_print")
    return rows.select("doc_id", "n_chars", "edited_sha256", as_text(a).alias("fingerprint"),
                       as_text(b).alias("edited_fingerprint"), likeness(a, b).alias("near_edited"),
                       likeness(a, c).alias("near_next"))
