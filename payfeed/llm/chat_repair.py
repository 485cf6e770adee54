"""Repair of damaged conversations with the fewest changes.

A sound conversation is empty, or an optional system turn followed by pairs of
a user's and an assistant's turn. Turns can be kept, given another role,
deleted or inserted, at a cost each. The repair is a weighted parse: a
nonterminal `p q` stands for turns that take the conversation from form p to
form q, and derives either two shorter spans (`p q -> p r, r q`) or a single
turn's edit, each with any insertions around it. A span's cell holds the
cheapest (cost, audit) of every nonterminal, and cells of neighbouring spans are
combined bottom-up, from single turns to the whole conversation. In this
grammar every way to split a span leads to the same cell, so one split each is
enough and a conversation of n turns takes n steps.

Conversations are sorted over all tasks by id and turn. Each task parses the
stretches it holds, so a conversation of any length is shared out, and only the
stretches' cells (a letter per turn and nonterminal) meet in one place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from payfeed.llm.arrow import append_columns
from payfeed.session import scratch_path

# Forms of a conversation so far: nothing yet, a system turn, ends with a user's turn, ends with an assistant's turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
# A turn by its role's initial leads from one form to the next.
TURNS = {"s": [(EMPTY, SYSTEM)], "u": [(EMPTY, USER), (SYSTEM, USER), (ASSISTANT, USER)], "a": [(USER, ASSISTANT)]}
RELABEL, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
STRETCH = 4096
Cell = dict[tuple[int, int], tuple[int, str]]


def combine(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans. Among equal costs the first audit by its letters stands."""
    best: Cell = {}
    for (p, r), (cost, audit) in left.items():
        for q in range(r, 4) if r < USER else (USER, ASSISTANT):
            if (r, q) in right:
                more, rest = right[r, q]
                found = (cost + more, audit + rest)
                if (p, q) not in best or found < best[p, q]:
                    best[p, q] = found
    return best


def _inserted() -> Cell:
    """What insertions alone can do: each form stays as it is, or is led on by one or two inserted turns."""
    one = {(form, form): (0, "") for form in range(4)}
    one |= {step: (INSERT, "I") for initial in "ua" for step in TURNS[initial]}
    return combine(one, one)


INSERTED = _inserted()


@lru_cache(1024)
def turn_cell(initial: str, fault: str) -> Cell:
    """The cell of a single turn."""
    edits: Cell = {(form, form): (DELETE, "D") for form in range(4)}
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED if fault == "truncated" else 0
        edits |= {step: (RELABEL + extra, "R") for role in "ua" for step in TURNS[role]}
        edits |= {step: (extra, "K") for step in TURNS.get(initial, [])}
    return combine(combine(INSERTED, edits), INSERTED)


def parse(cells: list[Cell]) -> Cell:
    """The cell of a whole span from those of its parts: spans of one part, then of two, four and so on."""
    while len(cells) > 1:
        pairs = [combine(a, b) for a, b in zip(cells[::2], cells[1::2], strict=False)]
        cells = pairs + cells[len(pairs) * 2:]
    return cells[0] if cells else INSERTED


def whole_repair(cell: Cell) -> tuple[int, str]:
    """Cost and audit of the cheapest sound conversation."""
    return min(cell[to] for to in ((EMPTY, EMPTY), (EMPTY, ASSISTANT)) if to in cell)


def turns_made(audit: str, initials: str) -> list[str]:
    """Per original turn, what it becomes with the insertions before it; those at the end go to the last turn.

    One letter per turn made: k keeps the turn, U and A give it another role, u and a are inserted."""
    made, now, last, at = [], "", "", 0
    for edit in audit:
        role = "a" if last == "u" else "u"
        if edit == "K":
            role = initials[at]
        if edit != "D":
            now, last = now + {"K": "k", "R": role.upper(), "I": role}[edit], role
        if edit != "I":
            made.append(now)
            now, at = "", at + 1
    if now and made:
        made[-1] += now
    return made


def _faults(turns: DataFrame) -> DataFrame:
    """`turns` with the first of its faults that applies to each, or an empty text."""
    seen = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    last = F.regexp_extract("text", r"(?s)([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    return turns.withColumn("again", F.row_number().over(seen) > 1).withColumn(
        "fault", F.when(last == "", "blank").when(F.col("again"), "duplicate").when(~last.isin(*".!?"), "truncated").otherwise("")).drop("again")


COUNTS = ("blank", "duplicate", "truncated")
CELL = T.ArrayType(T.StructType([T.StructField("p", T.IntegerType()), T.StructField("q", T.IntegerType()),
                                 T.StructField("cost", T.LongType()), T.StructField("audit", T.StringType())]))
PART = T.StructType([
    T.StructField("first", T.LongType()), T.StructField("low", T.LongType()), T.StructField("high", T.LongType()),
    T.StructField("distinct", T.LongType()), *[T.StructField(c, T.LongType()) for c in COUNTS],
    T.StructField("illegal", T.LongType()), T.StructField("initials", T.StringType()), T.StructField("cell", CELL)])


def illegal_pairs(initials: str) -> int:
    """Neighbouring turns whose roles can't follow each other."""
    return sum(pair not in ("su", "ua", "au") for pair in map(str.__add__, initials, initials[1:]))


def _stretch(rows: list[tuple]) -> dict:
    """Counts and cell of neighbouring turns (at, turn, initial, fault) of one conversation."""
    numbers = [turn for _, turn, _, _ in rows if turn is not None]
    faults = [fault for *_, fault in rows]
    initials = "".join(initial for _, _, initial, _ in rows)
    cell = parse([turn_cell(initial, fault) for _, _, initial, fault in rows])
    return {"first": rows[0][0], "low": min(numbers, default=None), "high": max(numbers, default=None), "distinct": len(set(numbers)),
            **{c: faults.count(c) for c in COUNTS}, "illegal": illegal_pairs(initials), "initials": initials,
            "cell": [{"p": p, "q": q, "cost": cost, "audit": audit} for (p, q), (cost, audit) in cell.items()]}


def _stretches(sorted_turns: DataFrame) -> DataFrame:
    """(conv_id, part) for every run of at most 4,096 turns that follow each other in a file."""
    schema = T.StructType([sorted_turns.schema["conv_id"], T.StructField("part", PART)])
    kinds = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, rows = None, []
        for batch in batches:
            done = []
            for its_conv, *row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if rows and (its_conv != conv or row[0] != rows[-1][0] + 1 or len(rows) == STRETCH):
                    done.append((conv, _stretch(rows)))
                    rows = []
                conv = its_conv
                rows.append(tuple(row))
            yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], kinds[0].type), pa.array([p for _, p in done], kinds[1].type)], schema=kinds)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array([conv], kinds[0].type), pa.array([_stretch(rows)], kinds[1].type)], schema=kinds)

    return sorted_turns.select("conv_id", "at", "turn", F.rpad(F.substring("role", 1, 1), 1, " ").alias("initial"), "fault").mapInArrow(run, schema)


RESULT = T.StructType([
    T.StructField("gaps", T.LongType()), *[T.StructField(c, T.LongType()) for c in COUNTS], T.StructField("illegal", T.LongType()),
    T.StructField("cost", T.LongType()), T.StructField("audit", T.StringType()),
    T.StructField("made", T.ArrayType(T.StructType([T.StructField("first", T.LongType()), T.StructField("letters", T.ArrayType(T.StringType()))])))])


def _whole(parts: list[dict]) -> tuple:
    """The columns of RESULT from a conversation's stretches in their order."""
    lows = [p["low"] for p in parts if p["low"] is not None]
    highs = [p["high"] for p in parts if p["high"] is not None]
    # Stretches are in order of turn, so the last number of one can only be the first of the next.
    distinct = sum(p["distinct"] for p in parts) - sum(a == b for a, b in zip(highs, lows[1:], strict=False))
    initials = "".join(p["initials"] for p in parts)
    cost, audit = whole_repair(parse([{(c["p"], c["q"]): (c["cost"], c["audit"]) for c in p["cell"]} for p in parts]))
    made, at, pieces = turns_made(audit, initials), 0, []
    for p in parts:
        pieces.append({"first": p["first"], "letters": made[at:at + len(p["initials"])]})
        at += len(p["initials"])
    return (max(highs) - min(lows) + 1 - distinct if lows else 0, *[sum(p[c] for p in parts) for c in COUNTS],
            illegal_pairs(initials), cost, audit, pieces)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report per conversation, and the repaired turns, from `turns` (conv_id, turn, role, text).

    Turns are in order of `turn`, null first, then role and text. Null roles and
    texts count as a space. A turn is blank without a visible character, else a duplicate if an
    earlier one has its role and text, else truncated if it doesn't end in a full
    stop, exclamation or question mark. Blank and duplicate turns must go.

    The report has conv_id, gaps (numbers missing between the lowest and highest turn),
    counts of the faults and of illegal neighbours, and the cost and audit of the cheapest
    repair: a letter each for Keep, Relabel, Delete and Insert. The repaired turns have conv_id,
    place, role and text; `place` rises within a conversation. Rows without a conv_id are one
    conversation, and an empty table gives empty results."""
    spark = turns.sparkSession
    folder = scratch_path(spark, "repair")
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = _faults(rows).repartitionByRange(parts, "conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
    order.withColumn("at", F.monotonically_increasing_id()).write.parquet(f"{folder}/turns")
    order = spark.read.parquet(f"{folder}/turns")

    found = _stretches(order).groupBy("conv_id").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    append_columns(found, "parts", RESULT, lambda: _whole).drop("parts").write.parquet(f"{folder}/report")
    report = spark.read.parquet(f"{folder}/report")

    made = report.select(F.inline("made")).select("first", F.posexplode("letters").alias("n", "letters")).where("letters <> ''")
    made = made.select((F.col("first") + F.col("n")).alias("at"), "letters")
    letter = F.lower("letter")
    repaired = order.join(made, "at").select("conv_id", "role", "text", "at", F.posexplode(F.split("letters", "")).alias("n", "letter")).where("letter <> ''")
    return report.drop("made"), repaired.select(
        "conv_id", F.struct("at", "n").alias("place"),
        F.when(letter == "k", F.col("role")).when(letter == "u", "user").otherwise("assistant").alias("role"),
        F.when(F.col("letter").isin("u", "a"), "").otherwise(F.col("text")).alias("text"))


def text_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's `role:text` lines, read one by one in their order."""
    schema = T.StructType([repaired.schema["conv_id"], T.StructField("sha256", T.StringType())])
    kinds = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digest = None, None
        for batch in batches:
            done = []
            for its_conv, line in zip(batch.column(0), batch.column(1), strict=True):
                its_conv = its_conv.as_py()
                if digest is None or its_conv != conv:
                    if digest is not None:
                        done.append((conv, digest.hexdigest()))
                    conv, digest = its_conv, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(line.as_py().encode("utf-8", "surrogatepass"))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in done], kinds[i].type) for i in (0, 1)], schema=kinds)
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([conv], kinds[0].type), pa.array([digest.hexdigest()])], schema=kinds)

    lines = repaired.select("conv_id", F.concat("role", F.lit(":"), "text").alias("line"), "place")
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "line").mapInArrow(run, schema)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The report of `repair_conversations`, with a digest of the repaired text, for every id in `conversations` (conv_id).

    An id without turns has zeros, an empty audit and the digest of an empty text."""
    report, repaired = repair_conversations(turns)
    digests = text_digests(repaired).withColumnRenamed("conv_id", "digest_id")
    ids = conversations.select(F.col("conv_id").alias("id")).distinct()
    rows = ids.join(report, F.col("id").eqNullSafe(F.col("conv_id")), "left").join(digests, F.col("id").eqNullSafe(F.col("digest_id")), "left")
    zero: list[Column] = [F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", *COUNTS, "illegal", "cost")]
    return rows.select(F.col("id").alias("conv_id"), *zero, F.coalesce("audit", F.lit("")).alias("audit"),
                       F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
