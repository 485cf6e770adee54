"""The employee master without real people, for test deliveries.

Personal data is replaced by keyed hashes of itself, so equal values stay equal
and tables still join and compute as before. Nothing can be traced back, or
worked out again, without the secret.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUMBERS = 1_000_000_000  # of nine digits
STEP = 387_420_489  # 3 ** 18: without a common factor with NUMBERS, so its multiples pass through all of them
RANGES = 1 << 16
CONSONANTS, VOWELS = "bdfghklmnprstvz", "aeiou"


def _keyed(secret: str, kind: str, value: Column) -> Column:
    """64 hexadecimal digits that depend on the value, its kind and the secret."""
    return F.sha2(F.concat_ws("\x1f", F.lit(secret), F.lit(kind), value, F.lit(secret)).cast("binary"), 256)


def _number(hashed: Column, part: int, below: int) -> Column:
    """A number from 0 to `below` - 1 out of one of a hash's parts."""
    return F.conv(F.substring(hashed, 1 + 8 * part, 8), 16, 10).cast("long") % below


def _letter(letters: str, number: Column) -> Column:
    return F.substring(F.lit(letters), number.cast("int") + 1, F.lit(1))


def masked_ssns(ssns: DataFrame, secret: str) -> DataFrame:
    """(plain, masked): nine digits for every distinct text in `ssns` (plain), no two alike.

    The texts are numbered in the order of their keyed hashes: by counts over
    65,536 ranges of hashes, and within each range. Each number owns two of the nine-digit
    numbers, so a text that happens to be the first takes the second. That is enough
    for 500 million people; a larger table fails."""
    hashed = _keyed(secret, "ssn", F.col("plain"))
    rows = ssns.distinct().select("plain", hashed.alias("hash"), F.conv(F.substring(hashed, 1, 4), 16, 10).cast("int").alias("range"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("range").agg(F.count(F.lit(1)).alias("n")).select("range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    inside = F.row_number().over(Window.partitionBy("range").orderBy("hash"))
    place = F.when(F.col("place") < NUMBERS // 2, F.col("place")).otherwise(F.raise_error(F.lit("more than 500 million SSNs to mask")).cast("long"))
    shift = int(hashlib.sha256(f"shift of {secret}".encode()).hexdigest(), 16) % NUMBERS
    nine = lambda n: F.lpad(((n * STEP + shift) % NUMBERS).cast("string"), 9, "0")
    return rows.withColumn("inside", inside - 1).join(starts, "range").withColumn("place", F.col("start") + F.col("inside")).select(
        "plain", nine(place * 2).alias("first"), nine(place * 2 + 1).alias("second")).select(
        "plain", F.when(F.col("first") == F.col("plain"), F.col("second")).otherwise(F.col("first")).alias("masked"))


def _name(hashed: Column) -> Column:
    """Three syllables with a capital letter."""
    return F.initcap(F.concat(*[letter for i in range(3) for letter in (
        _letter(CONSONANTS, _number(hashed, 2 * i, len(CONSONANTS))), _letter(VOWELS, _number(hashed, 2 * i + 1, len(VOWELS))))]))


def masked_text(column: str, secret: str, kind: str) -> Column:
    """A made-up name, street or ZIP code in place of each text that isn't blank, and never the text itself."""
    plain = F.trim(F.col(column))
    hashed = _keyed(secret, kind, plain)
    if kind == "zip":
        code = _number(hashed, 0, 100_000)
        made, other = (F.lpad(n.cast("string"), 5, "0") for n in (code, (code + 1) % 100_000))
    elif kind == "address":
        street = F.concat((_number(hashed, 7, 9899) + 100).cast("string"), F.lit(" "), _name(hashed))
        made, other = F.concat(street, F.lit(" St")), F.concat(street, F.lit(" Ave"))
    else:
        made, other = _name(hashed), F.concat(_name(hashed), F.lit("n"))
    return F.when(plain.isNull() | (plain == ""), F.col(column)).when(F.lower(plain) == F.lower(made), other).otherwise(made)


def masked_date(column: str, secret: str, ssn: Column) -> Column:
    """Another day of the same year, the same for a person in all their records."""
    day, first = F.col(column), F.trunc(column, "year")
    days = F.dayofyear(F.date_sub(F.add_months(first, 12), 1))
    ahead = 1 + F.conv(F.substring(_keyed(secret, "birth", F.concat_ws("/", day.cast("string"), ssn)), 1, 8), 16, 10).cast("long") % (days - 1)
    return F.date_add(first, ((F.dayofyear(day) - 1 + ahead) % days).cast("int"))


def masked_employee_master(master: DataFrame, secret: str) -> DataFrame:
    """One row per row of `master`, with names, address, SSN and birth date replaced and all else copied.

    Nulls and blank texts stay. SSNs are equal after masking exactly if they were equal
    before, outer spaces aside. The secret stands in the query plan, so treat plans and
    event logs as secret too."""
    if not secret:
        raise ValueError("masking needs a secret")
    plain = F.trim("ssn")
    ssns = masked_ssns(master.where(plain != "").select(plain.alias("plain")), secret)
    rows = master.join(ssns, plain == F.col("plain"), "left")
    replaced = {c: masked_text(c, secret, kind) for c, kind in (
        ("last_name", "name"), ("first_name", "name"), ("middle_name", "name"), ("addr1", "address"), ("addr2", "address"),
        ("city", "city"), ("zip_code", "zip"))}
    replaced |= {"ssn": F.coalesce("masked", "ssn"), "birth_date": masked_date("birth_date", secret, plain)}
    return rows.select(*[replaced[c].alias(c) if c in replaced else F.col(c) for c in master.columns])
