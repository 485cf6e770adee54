"""Toxicity scores by boosted trees over dense text features.

A lexicon of insulting words and word stems is learned from one part of the
labelled documents, the trees from a second part, and an isotonic calibration
from a third. The features are densities of lexicon words, how many of them
stand near a second-person pronoun, and rates of capitals, punctuation and
obfuscated words.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payfeed.llm.arrow import append_columns
from payfeed.llm.quality_neighbours import labelled_sample

# Second-person pronouns in English, German, French and Spanish.
YOU = frozenset(["you", "your", "yours", "u", "du", "dich", "dir", "dein", "tu", "te", "toi", "ton", "vous", "votre", "ti", "usted"])
# Signs and digits that stand for letters.
LOOKALIKES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"})
WORD = re.compile(r"[^\W\d_]+")
# Starts at a whole run of letters and never gives letters back, so it takes linear time.
OBFUSCATED = re.compile(r"(?<![^\W\d_])[^\W\d_]++[0134578@$!*]++[^\W\d_]++")
CAPITAL = re.compile(r"[A-Z]")
PUNCTUATION = re.compile(r"[!?.,;:]")
STEMS = (4, 5)


def learn_lexicon(rows: list[tuple[str | None, int]], fewest: int = 3, odds: float = 8.0) -> tuple[frozenset, frozenset]:
    """Words, and word stems, found in `fewest` toxic documents and `odds` times as often there as elsewhere."""
    shown = {0: Counter(), 1: Counter()}
    for text, toxic in rows:
        words = set(WORD.findall((text or "").lower()))
        shown[int(toxic)].update(words | {w[:n] + "-" for w in words for n in STEMS if len(w) > n})
    toxic = max(1, sum(t for _, t in rows))
    clean = max(1, len(rows) - toxic)
    terms = {w for w, n in shown[1].items()
             if len(w) > 3 and n >= fewest and n / toxic >= odds * (shown[0][w] + 0.5) / clean}
    return (frozenset(w for w in terms if w[-1] != "-"), frozenset(w[:-1] for w in terms if w[-1] == "-"))


def text_features(text: str | None, words: frozenset, stems: frozenset) -> list[float]:
    """Nine features; all zero for null, empty and wordless texts."""
    text = text or ""
    tokens = WORD.findall(text.lower())
    if not tokens:
        return [0.0] * 9
    hits = [i for i, w in enumerate(tokens) if w in words]
    stem_hits = sum(w[:4] in stems or w[:5] in stems for w in tokens)
    near = sum(not YOU.isdisjoint(tokens[max(0, i - 3):i + 4]) for i in hits)
    hidden = OBFUSCATED.findall(text)
    unmasked = sum(w.lower().translate(LOOKALIKES).replace("*", "") in words for w in hidden)
    n, size = len(tokens), len(text)
    return [float(len(hits)), 100 * len(hits) / n, float(stem_hits), 100 * stem_hits / n, float(near),
            len(CAPITAL.findall(text)) / size, len(PUNCTUATION.findall(text)) / size, len(hidden) / n, float(unmasked)]


class ToxicityModel:
    """Lexicon, trees and calibration, fitted on a bounded sample of labelled documents."""

    def __init__(self, docs: DataFrame, labels: DataFrame, sample: int = 9000):
        rows = [(r["text"], int(r["its_label"])) for r in labelled_sample(docs, labels, "toxic", sample)]
        self.words, self.stems = learn_lexicon(rows[0::3])
        self.trees = self.calibration = None
        if len({label for _, label in rows[1::3]}) == 2 and rows[2::3]:
            spark, form = docs.sparkSession, "features array<double>, label double"
            table = lambda part: spark.createDataFrame(
                [(text_features(text, self.words, self.stems), float(label)) for text, label in part], form).select(
                array_to_vector("features").alias("features"), "label").coalesce(1)
            self.trees = GBTClassifier(maxIter=12, maxDepth=3, seed=7).fit(table(rows[1::3]))
            raw = self.trees.transform(table(rows[2::3])).select(vector_to_array("probability")[1].alias("raw"), "label")
            self.calibration = IsotonicRegression(featuresCol="raw_vector").fit(
                raw.select(array_to_vector(F.array("raw")).alias("raw_vector"), "label"))

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """`docs` with a double column `toxicity` from 0 to 1; 0 for all if the labels hold one class only."""
        if self.trees is None:
            return docs.withColumn("toxicity", F.lit(0.0))
        words, stems = self.words, self.stems
        names = [c for c in docs.columns if c != "toxicity"]
        field = T.StructType([T.StructField("toxicity_features", T.ArrayType(T.DoubleType()))])
        rows = append_columns(docs, text_col, field, lambda: lambda text: (text_features(text, words, stems),))
        rows = rows.select(F.struct(*[f"`{c}`" for c in names]).alias("row"),
                           array_to_vector("toxicity_features").alias("features"))
        raw = self.trees.transform(rows).select("row", array_to_vector(F.array(vector_to_array("probability")[1])).alias("raw_vector"))
        return self.calibration.transform(raw).select("row.*", F.col("prediction").alias("toxicity"))
