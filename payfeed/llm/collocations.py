"""Phrases whose words keep company, mined exactly from the whole corpus.

Phrases of up to four words are counted by Toivonen's method. A sample of the
documents proposes the phrases that look frequent. A full pass counts exactly
those and their negative border: the phrases that weren't proposed though both
phrases one word shorter were. The border is large and hardly any of it is frequent,
so it is counted by codes, which can only make a phrase look more frequent than it is. Whatever is frequent outside both contains a border
phrase that is frequent too. So if none is, the counts are complete; otherwise an
expansion pass counts the frequent border phrases, and all that can be frequent
beyond them, word by word, which closes the border.

Every frequent phrase is then scored at its loosest joint: the cut whose parts
occur most often without each other.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payfeed.llm.phrase_codes import PLACES, bitmap_of, perhaps_in, sequence_codes
from payfeed.session import scratch_path

# A-Z in lower case, tabs as spaces, and marks between pieces as a byte that no UTF-8 text has.
MARK = 0xFF
PIECES = bytes(MARK if c in b".,;:!?" or 10 <= c <= 13 else c + 32 if 65 <= c <= 90 else 32 if c == 9 else c for c in range(256))
LONGEST = 4
AT_ONCE = 1 << 19  # words that a task counts together
CODE_BITS = np.uint64(-1 << 24 & (1 << 64) - 1)  # of a code that are shuffled; the rest only tell few phrases apart
SLICE = 1 << 22  # bytes of a text that are split into words at once


class _Words:
    """Numbers of words per language, given in turn; 0 is the mark between pieces."""

    def __init__(self):
        self.words, self.langs, self.codes = [b""], [""], [0]
        self.known: dict[str, _Numbers] = {}

    def number(self, lang: str, words: list[bytes]) -> list[int]:
        if lang not in self.known:
            self.known[lang] = _Numbers(lang, self.words, self.langs, self.codes)
        return list(map(self.known[lang].__getitem__, words))


class _Numbers(dict):
    """Numbers by word for one language. It shares the lists, not their owner, so that memory is free at once when a count ends."""

    def __init__(self, lang: str, words: list[bytes], langs: list[str], codes: list[int]):
        super().__init__({b"\xff": 0})
        self.words, self.langs, self.codes = words, langs, codes
        self.lang, self.seed = lang, zlib.crc32(lang.encode("utf-8", "surrogatepass"))

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self.words)
        self.words.append(word)
        self.langs.append(self.lang)
        self.codes.append(zlib.crc32(word, self.seed))
        return number


def _slices(text: str | None) -> Iterator[list[bytes]]:
    """Words and marks of a text, split a few megabytes at a time; a mark ends every text."""
    data = (text or "").encode("utf-8", "surrogatepass").translate(PIECES)
    at = 0
    while at < len(data):
        end = data.find(b" ", at + SLICE)
        end = len(data) if end < 0 else end
        yield data[at:end].replace(b"\xff", b" \xff ").split()
        at = end
    yield [b"\xff"]


class Border:
    """What a pass counts, given bitmaps of the proposed and, later, of the frequent phrases.

    Without any, everything by its code. The first full pass takes the words and every phrase
    whose parts one word shorter are both proposed: the proposed ones as words, the negative
    border by its codes. Once the frequent codes are known, the second takes, as words, the
    frequent part of the border and what the border hid, unless a part of it isn't frequent."""

    def __init__(self, proposed: np.ndarray | None = None, frequent: np.ndarray | None = None):
        self.proposed, self.frequent = proposed, frequent

    def to_count(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For phrases of one word, two words and so on: their codes, and whether the one at each place is counted as words, or by its code."""
        both = lambda x: x[:-1] & x[1:]
        reached = possible = np.ones(len(codes) + 1, bool)
        for n in range(1, min(LONGEST, len(codes)) + 1):
            own = sequence_codes(codes, n)
            if self.proposed is None:
                yield own, np.zeros(len(own), bool), np.ones(len(own), bool)
                continue
            reached, proposed = both(reached), perhaps_in(self.proposed, own)
            if self.frequent is None:
                yield own, reached & proposed, reached & ~proposed
            else:
                possible = both(possible) & (~reached | perhaps_in(self.frequent, own))
                yield own, possible & ~(reached & proposed), np.zeros(len(own), bool)
            reached = proposed


def _distinct(numbers: np.ndarray, places: np.ndarray, n: int, size: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The different phrases of n words at these places, as an array of numbers for each of their words, and their counts."""
    if size ** n >= 1 << 63:
        rows, counts = np.unique(np.stack([numbers[places + j] for j in range(n)], axis=1), axis=0, return_counts=True)
        return list(rows.T), counts
    keys = numbers[places]
    for j in range(1, n):
        keys = keys * size + numbers[places + j]
    keys, counts = np.unique(keys, return_counts=True)
    return [keys // size ** (n - 1 - j) % size for j in range(n)], counts


COUNTED = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("words", pa.int32()), ("code", pa.int64()), ("count", pa.int64())])


def _count(held: list[int], starts: int, words: _Words, border: Border) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases that begin at one of the first `starts` places, and of all words there by language."""
    numbers, word_codes = np.array(held, np.int64), np.array(words.codes, np.uint64)
    texts, langs = pa.array(words.words, pa.binary()), pa.array(words.langs, pa.string())
    rows = lambda lang, phrase, n, code, count: pa.RecordBatch.from_arrays(
        [lang, phrase, pa.array(np.full(len(count), n, np.int32)), pa.array((code & CODE_BITS).view(np.int64)), pa.array(count.astype(np.int64))], schema=COUNTED)
    inside = numbers > 0
    if border.proposed is not None and border.frequent is None:
        every = pc.value_counts(langs.take(pa.array(numbers[:starts][inside[:starts]])))
        yield rows(every.field(0), pa.nulls(len(every), pa.string()), 0, np.zeros(len(every), np.uint64), every.field(1).to_numpy())
    for n, (codes, as_words, by_code) in enumerate(border.to_count(word_codes[numbers]), 1):
        if n > 1:
            inside = inside[:-1] & (numbers[n - 1:] > 0)
        if by_code.any():
            codes, counts = np.unique(codes[:starts][(inside & by_code)[:starts]], return_counts=True)
            yield rows(pa.nulls(len(codes), pa.string()), pa.nulls(len(codes), pa.string()), n, codes, counts)
        found, counts = _distinct(numbers, np.flatnonzero((inside & as_words)[:starts]), n, len(words.words))
        phrase = pc.binary_join_element_wise(*[texts.take(pa.array(x)) for x in found], b" ").cast(pa.string())
        codes = np.full(len(counts), n, np.uint64)
        for j, x in enumerate(found):
            codes += word_codes[x] * PLACES[j]
        yield rows(langs.take(pa.array(found[0])), phrase, n, codes, counts)


def phrase_counts(docs: DataFrame, border: Border) -> DataFrame:
    """(lang, phrase, words, code, count) of what `border` picks in `docs` (lang, text).

    Lang and phrase are null where it counts by code. The first full pass also has the
    number of all words of each language, with `words` 0."""
    shared = docs.sparkSession.sparkContext.broadcast(border)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, held = _Words(), []
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1), strict=True):
                for part in _slices(text.as_py()):
                    held += words.number(lang.as_py(), part)
                    if len(held) >= AT_ONCE:
                        # Phrases that begin at the last words may go on, so these wait.
                        yield from _count(held, len(held) + 1 - LONGEST, words, shared.value)
                        last = [(words.langs[i], words.words[i] or b"\xff") for i in held[1 - LONGEST:]]
                        words = _Words()
                        held = [words.number(its_lang, [word])[0] for its_lang, word in last]
        if held:
            yield from _count(held, len(held), words, shared.value)

    found = docs.select("lang", "text").mapInArrow(run, "lang string, phrase string, words int, code long, count long")
    return found.groupBy("lang", "phrase", "words", "code").agg(F.sum("count").alias("count"))


def frequent_phrases(docs: DataFrame, fewest: int, sample: float = 0.1) -> DataFrame:
    """(lang, phrase, words, count) of all phrases with at least `fewest` occurrences, and of all words together with `words` 0.

    `sample` only decides how much each pass has to count, never the result."""
    spark, folder = docs.sparkSession, scratch_path(docs.sparkSession, "phrases")
    likely = phrase_counts(docs.sample(sample, seed=3), Border()).where(F.col("count") >= max(2, round(fewest * sample)))
    proposed = bitmap_of(likely, F.col("code"))

    enough = (F.col("count") >= fewest) | (F.col("words") == 0)
    phrase_counts(docs, Border(proposed)).where(enough).write.parquet(f"{folder}/pass=1")
    frequent = spark.read.parquet(f"{folder}/pass=1")
    if not frequent.where("words > 0 and phrase is null").isEmpty():
        border = Border(proposed, bitmap_of(frequent.where("words > 0"), F.col("code")))
        phrase_counts(docs, border).where(enough).write.parquet(f"{folder}/pass=2")
    return spark.read.parquet(folder).where("words = 0 or phrase is not null").select("lang", "phrase", "words", "count")


def mine_collocations(docs: DataFrame, fewest: int = 30, most: int = 2000) -> DataFrame:
    """The `most` best phrases of two to four words of each language in `docs` (lang, text).

    Columns: lang, rank, phrase, a (its occurrences), l and r (those of the two
    parts at its loosest joint), n (all words of the language) and score, the whole
    part of 2,000,000 a / (l + r). Phrases need `fewest` occurrences, and one that
    mostly occurs inside a longer one is left out for it. Ties go to the more
    frequent phrase, then to the first by its bytes. A null language is `und`; null and
    empty texts have no words, repeated rows count again, and no documents give no rows."""
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts = frequent_phrases(rows, fewest)
    totals = counts.where("words = 0").select("lang", F.col("count").alias("n"))
    frequent = counts.where("words > 0")

    words = F.split("phrase", " ")
    part = lambda first, length: F.array_join(F.slice(words, first, length), " ")
    phrases = frequent.where("words > 1").withColumnRenamed("count", "a")
    cuts = phrases.select("lang", "phrase", "a", F.explode(F.transform(F.sequence(F.lit(1), F.col("words") - 1), lambda k: F.struct(
        k.alias("k"), part(F.lit(1), k).alias("left"), part(k + 1, F.col("words") - k).alias("right")))).alias("cut"))
    side = lambda name, count: frequent.select("lang", F.col("phrase").alias(name), F.col("count").alias(count))
    cuts = cuts.select("lang", "phrase", "a", "cut.*").join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"])
    score = F.expr("cast(a as decimal(28, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = phrases.where("words > 2").select("lang", "a", F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("words") - 1), lambda n: F.transform(F.sequence(F.lit(1), F.col("words") - n + 1), lambda at: part(at, n))))).alias("phrase"))
    longer = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where("longer is null or cast(longer as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * 80")

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
