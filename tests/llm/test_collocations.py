"""Mined phrases against plain counting."""

import random
import re
from collections import Counter

from payfeed.llm import collocations
from payfeed.llm.collocations import frequent_phrases, mine_collocations

ROWS = "lang string, text string"


def plainly_counted(rows, fewest, most):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, 5):
                counts.setdefault(lang, Counter()).update(zip(*[words[i:] for i in range(n)]))
    found = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= fewest}
        inside = {q[i:i + n] for q, a in frequent.items() for n in range(2, len(q)) for i in range(len(q) - n + 1)
                  if 100 * a >= 80 * frequent[q[i:i + n]]}
        rows = []
        for phrase, a in frequent.items():
            cuts = [(2_000_000 * a // (count[phrase[:k]] + count[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            if phrase not in inside:
                rows.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        found += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                  for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:most], 1)]
    return sorted(found)


def made_up_rows():
    random.seed(8)
    words = ["the", "The", "new", "york", "é", "中文", "of", "\x1c", "a b", "it's"] + [f"w{i}" for i in range(40)]
    rows = []
    for i in range(400):
        text = "".join(random.choice(words) + random.choice([" ", " ", "  ", "\t", ", ", "\n"]) for _ in range(60))
        rows.append((random.choice(["en", "de", None]), text + random.choice(["new york city hall", "New York", ""])))
    return rows + [rows[0], rows[0], ("en", None), ("fr", ""), ("fr", " \n."), ("en", "la la la la " * 300)]


def test_equals_plain_counting(spark):
    rows = made_up_rows()
    table = spark.createDataFrame(rows, ROWS)
    for fewest, most in ((5, 50), (30, 2000)):
        assert sorted(map(tuple, mine_collocations(table, fewest, most).collect())) == plainly_counted(rows, fewest, most)
    assert mine_collocations(table.limit(0)).count() == 0


def test_counts_do_not_depend_on_the_sample_or_on_where_texts_are_cut(spark, monkeypatch):
    table = spark.createDataFrame(made_up_rows(), ROWS).na.fill("und", "lang").coalesce(1)
    counts = lambda sample: {(r.lang, r.phrase): r["count"] for r in frequent_phrases(table, 5, sample).collect()}
    whole = counts(1.0)
    assert counts(0.0) == counts(0.02) == whole and len(whole) > 500
    # Workers get the function with its module's settings by value only if they are read when it is made, so count here.
    monkeypatch.setattr(collocations, "SLICE", 100)
    text = "a b c d e f g, h i j k " * 50
    assert [w for part in collocations._slices(text) for w in part] == [*text.replace(",", " \xff").encode("latin-1").split(), b"\xff"]


def test_columns_with_clashing_names(spark, documents):
    odd = documents.selectExpr("*", "source as lang", "1 as phrase", "2 as count", "3 as words")
    assert {r.lang for r in mine_collocations(odd).collect()} == {"c"}
