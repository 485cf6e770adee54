"""Byte-level BPE encoding and decoding with the ranks of a public tokenizer.

Texts are split into words by the tokenizer's pattern. A distinct word is
encoded once per worker: it starts as single bytes, and the neighbours whose
joined bytes have the lowest rank are merged until none has one. Decoding puts
the bytes of the tokens together.

Token ids are packed as little-endian unsigned 32-bit integers, the form in
which training reads them.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import struct

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from payfeed.llm.arrow import append_columns

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 500_000
SHORT = 64
NEVER = 1 << 62


def read_ranks(spark: SparkSession, rank_file: str) -> dict[bytes, int]:
    """Token bytes and their rank, from a file with a base64 token and a rank per line."""
    lines = (row.value.split() for row in spark.read.text(rank_file).collect())
    return {base64.b64decode(line[0]): int(line[1]) for line in lines if line}


def fold_merges(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a word by merging neighbours, lowest rank first and leftmost among equals.

    Takes n log n steps, so a word as long as a text is no burden."""
    if word in ranks:
        return [ranks[word]]
    if len(word) <= SHORT:
        return _fold_short(word, ranks)
    end = list(range(1, len(word) + 1))  # of the part that starts here; 0 once it is merged
    start = list(range(-1, len(word)))  # of the part that ends before this place
    open_ = [(ranks[word[i:i + 2]], i, i + 1, i + 2) for i in range(len(word) - 1) if word[i:i + 2] in ranks]
    heapq.heapify(open_)

    def offer(left: int, right: int) -> None:
        rank = ranks.get(word[left:end[right]])
        if rank is not None:
            heapq.heappush(open_, (rank, left, right, end[right]))

    while open_:
        _, left, right, stop = heapq.heappop(open_)
        if end[left] != right or end[right] != stop:
            continue
        end[left], end[right], start[stop] = stop, 0, left
        if left:
            offer(start[left], left)
        if stop < len(word):
            offer(left, stop)
    ids, at = [], 0
    while at < len(word):
        ids.append(ranks[word[at:end[at]]])
        at = end[at]
    return ids


def _fold_short(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same by looking through all neighbours each time, which is faster for a usual word."""
    rank = ranks.get
    parts = [word[i:i + 1] for i in range(len(word))]
    pairs = [rank(word[i:i + 2], NEVER) for i in range(len(word) - 1)]
    while pairs and (lowest := min(pairs)) < NEVER:
        i = pairs.index(lowest)
        parts[i] += parts.pop(i + 1)
        del pairs[i]
        if i:
            pairs[i - 1] = rank(parts[i - 1] + parts[i], NEVER)
        if i < len(pairs):
            pairs[i] = rank(parts[i] + parts[i + 1], NEVER)
    return [ranks[part] for part in parts]


class _Words(dict):
    """Packed ids by word, worked out when first asked for; forgets all when full."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def __missing__(self, word: str) -> bytes:
        ids = fold_merges(word.encode("utf-8", "surrogatepass"), self.ranks)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) >= REMEMBERED:
            self.clear()
        if len(word) < 100:
            self[word] = packed
        return packed


def _encoder(ranks: dict[bytes, int]):
    words, split = _Words(ranks), regex.compile(PATTERN).findall
    return lambda text: b"".join(map(words.__getitem__, split(text or "")))


def _decoder(ranks: dict[bytes, int]):
    pieces = {rank: token for token, rank in ranks.items()}
    return lambda tokens: b"".join(map(pieces.__getitem__, np.frombuffer(tokens or b"", "<u4").tolist()))


TOKENS, DECODED = T.StructField("tokens", T.BinaryType()), T.StructField("decoded", T.BinaryType())


def encode(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text") -> DataFrame:
    """`docs` with a binary column `tokens`; empty for null and empty texts."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def make():
        tokens = _encoder(shared.value)
        return lambda text: (tokens(text),)

    return append_columns(docs, text_col, T.StructType([TOKENS]), make)


def decode(docs: DataFrame, ranks: dict[bytes, int], tokens_col: str = "tokens") -> DataFrame:
    """`docs` with a binary column `decoded`, the UTF-8 text that the tokens stand for."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def make():
        decoded = _decoder(shared.value)
        return lambda tokens: (decoded(tokens),)

    return append_columns(docs, tokens_col, T.StructType([DECODED]), make)


def encode_with_digest(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text") -> DataFrame:
    """`docs` with `tokens`, and with `decoded_sha256`, the digest of the text decoded from them.

    One worker does both, so a text crosses to Python once and the decoded one never comes back."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def make():
        tokens, decoded = _encoder(shared.value), _decoder(shared.value)
        return lambda text: (ids := tokens(text), hashlib.sha256(decoded(ids)).hexdigest())

    return append_columns(docs, text_col, T.StructType([TOKENS, T.StructField("decoded_sha256", T.StringType())]), make)
