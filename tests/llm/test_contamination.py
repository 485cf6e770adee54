"""Benchmark passages in documents against a search of every window at every place."""

import random
import re

from payfeed.llm.contamination import find_contamination

DOCS, ITEMS = "doc_id long, text string", "item_id long, text string"


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def search_everywhere(docs, items, window=10):
    windows = {}
    for item, text in items:
        words = words_of(text)
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(str(item))
    rows = []
    for doc, text in docs:
        words, hit, found = words_of(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[tuple(words[i:i + size])]
        rows.append((doc, len(words), len(hit), sorted(found)))
    return sorted(rows, key=str)


def found_by_spark(spark, docs, items):
    found = find_contamination(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS))
    return sorted([(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found.collect()], key=str)


def test_equals_a_search_of_all_windows(spark):
    random.seed(4)
    text = lambda n, of: " ".join(f"{random.choice(of)}{random.choice([' ', ', ', '. '])}" for _ in range(n))
    few, many = ["a", "b", "É", "中"], [f"W{i}" for i in range(300)]
    # Items of every length up to the window's, two that share windows, one repeated, and one of a single common word.
    items = [(i, text(i, few)) for i in range(1, 12)] + [(20 + i, text(40, many)) for i in range(6)]
    items += [(30, items[-1][1] + " more"), (20, items[-6][1]), (31, "b")]
    docs = [(i, text(30, few)) for i in range(20)]
    for i in range(40):
        words = items[random.randrange(11, 19)][1].split()
        at = random.randrange(len(words))
        docs.append((100 + i, text(15, many) + " ".join(words[at:at + random.randrange(8, 30)]).upper() + " " + text(15, many)))
    docs += [(100, docs[20][1]), (None, docs[21][1]), (7, None), (8, ""), (9, "... --"), (10, "b " * 5000)]
    assert found_by_spark(spark, docs, items) == search_everywhere(docs, items)


def test_odd_items_and_empty_tables(spark):
    items = [(None, "one two three"), (1, None), (2, ""), (3, "!?")]
    assert found_by_spark(spark, [(1, "zero one two three four"), (2, None)], items) == [(1, 5, 3, []), (2, 0, 0, [])]
    assert found_by_spark(spark, [(1, "zero one")], []) == [(1, 2, 0, [])]
    assert found_by_spark(spark, [], items) == []


def test_columns_with_clashing_names(spark, documents):
    odd = documents.selectExpr("*", "1 as n_words", "2 as row", "3 as code", "4 as n")
    assert find_contamination(odd, odd.selectExpr("doc_id as item_id", "text", "5 as windows", "6 as words")).where("n_hit > 0").count() == 6
