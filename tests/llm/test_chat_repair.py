"""Repaired conversations against a search for the cheapest edits, turn by turn."""

import hashlib
import random
import re
from heapq import heappop, heappush

from pyspark.sql import functions as F

from payfeed.llm import chat_repair

TURNS = "conv_id long, turn long, role string, text string"
NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
ROLES = {"u": "user", "a": "assistant"}


def cheapest_repair(turns):
    """The report's columns after conv_id, by a best-first search over edits in order."""
    seen, faults = set(), []
    for _, role, text in turns:
        visible = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else "")
        seen.add((role, text))
    numbers = [turn for turn, _, _ in turns if turn is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    initials = [role[:1] for _, role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    ahead, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, form, lines = heappop(ahead)
        if (at, form) in done:
            continue
        done.add((at, form))
        if at == len(turns) and form in ("", "a"):
            digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
            return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, digest)
        steps = [("I", 2, 0, initial, ROLES[initial] + ":") for initial in "ua"]
        if at < len(turns):
            heappush(ahead, (cost + 3, audit + "D", at + 1, form, lines))
            if faults[at] not in ("blank", "duplicate"):
                _, role, text = turns[at]
                extra = int(faults[at] == "truncated")
                steps += [("K", extra, 1, role[:1], f"{role}:{text}"), *[("R", 2 + extra, 1, i, f"{ROLES[i]}:{text}") for i in "ua"]]
        for edit, more, used, initial, line in steps:
            if initial in NEXT[form]:
                heappush(ahead, (cost + more, audit + edit, at + used, initial, (*lines, line)))


def made_up_turns():
    """Made-up damaged chats: every kind of fault, ties in the turn numbers, and unknown roles."""
    random.seed(5)
    rows = []
    for conv in [*range(150), None]:
        for turn in range(random.randrange(1, 14)):
            role = random.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""])
            text = random.choice(["Yes.", "No!", "Why?", "so", f"Text {turn}. ", f"{turn}?\n", "", " \n", None])
            rows += [(conv, random.choice([turn, turn, turn + 2, None]), role, text)] * random.choice([1, 1, 1, 2])
    return rows


def by_conversation(rows):
    found = {}
    for conv, turn, role, text in rows:
        found.setdefault(conv, []).append((turn, " " if role is None else role, " " if text is None else text))
    return {conv: sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, *t[1:])) for conv, turns in found.items()}


def test_equals_a_search_for_the_cheapest_edits(spark):
    rows = made_up_turns()
    table = spark.createDataFrame(rows, TURNS).selectExpr("*", "1 as at", "2 as fault", "3 as cost", "4 as id")
    ids = spark.createDataFrame([(r[0],) for r in rows] + [(-1,)], "conv_id long")
    report = {r.conv_id: tuple(r)[1:] for r in chat_repair.repair_report(table, ids).collect()}
    assert report.pop(-1) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert report == {conv: cheapest_repair(turns) for conv, turns in by_conversation(rows).items()}
    assert chat_repair.repair_report(table.limit(0), ids.limit(0)).count() == 0


def test_any_split_of_a_conversation_gives_the_same_cell():
    random.seed(6)
    for _ in range(50):
        cells = [chat_repair.turn_cell(random.choice("uasx"), random.choice(["", "blank", "truncated"])) for _ in range(12)]
        one_by_one = cells[0]
        for cell in cells[1:]:
            one_by_one = chat_repair.combine(one_by_one, cell)
        cut = random.randrange(1, 11)
        assert chat_repair.parse(cells) == one_by_one == chat_repair.combine(chat_repair.parse(cells[:cut]), chat_repair.parse(cells[cut:]))


def test_a_conversation_with_most_of_all_turns(spark):
    # Made up: a long chat over many tasks, in which every seventh turn has the wrong role.
    turns = spark.range(30_000).select(F.when(F.col("id") < 29_000, 0).otherwise(F.col("id")).alias("conv_id"), F.col("id").alias("turn"),
                                       F.when((F.col("id") % 2 == 0) | (F.col("id") % 7 == 0), "user").otherwise("assistant").alias("role"),
                                       F.concat("id", F.lit(".")).alias("text"))
    report, repaired = chat_repair.repair_conversations(turns)
    row = report.where("conv_id = 0").first()
    wrong = sum(i % 2 == 1 and i % 7 == 0 for i in range(29_000))
    assert (row.cost, row.illegal, row.gaps) == (2 * wrong, 2 * wrong, 0) and row.audit.count("R") == wrong and len(row.audit) == 29_000
    roles = [r.role for r in repaired.where("conv_id = 0").orderBy("place").collect()]
    assert roles == ["user", "assistant"] * 14_500
