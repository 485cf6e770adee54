"""Word sequences as 64-bit codes, and sets of codes as bitmaps of fixed size.

A code is a sum over the words' checksums, each times the multiplier of its
place, so the codes of all sequences of a text come from a few array sums. A
bitmap answers "not in the set" or "perhaps": whoever uses it counts or compares
the words themselves afterwards. Its size never depends on the data, so it can
be sent to every worker; a fuller one only lets more through.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 26  # 8 MB
BUCKET = 1 << 15  # bits that Spark's bitmap functions keep in one row
PLACES = np.random.default_rng(11).integers(1 << 62, 1 << 63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def word_codes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), np.uint64, len(words))


def sequence_codes(codes: np.ndarray, length: int) -> np.ndarray:
    """Codes of all sequences of `length` neighbouring words, by the place of their first word."""
    places = len(codes) - length + 1
    if places < 1:
        return np.zeros(0, np.uint64)
    total = np.full(places, length, np.uint64)
    for j in range(length):
        total += codes[j:j + places] * PLACES[j]
    return total


def bitmap_of(codes: DataFrame, code: Column) -> np.ndarray:
    """The set of a table's codes (long), built by Spark; at most 2 ** BITS bits reach the driver."""
    slot = F.shiftrightunsigned(code, 64 - BITS) + 1
    rows = codes.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
    bitmap = np.zeros((1 << BITS) // 8, np.uint8)
    for row in rows:
        at = (row["bucket"] - 1) * BUCKET // 8
        bitmap[at:at + BUCKET // 8] = np.frombuffer(row["bits"], np.uint8)
    return bitmap


def perhaps_in(bitmap: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Whether each code may be in the set; false only for codes that are not."""
    slots = codes >> np.uint64(64 - BITS)
    return bitmap[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & np.uint8(1) == 1
