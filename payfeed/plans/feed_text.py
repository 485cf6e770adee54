"""The weekly feed as text lines and as per-record encrypted lines.

Lines are built with Spark string functions, so formatting runs on the
executors next to the data: NULL prints empty, measures print with two
decimals, integers without decimals, and text containing a comma, a double
quote, CR or LF is quoted with inner quotes doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payfeed.functions.calendar import ReportCalendar
from payfeed.functions.scalars import csv_field
from payfeed.operators.layout import WEEKLY_COLUMNS, WEEKLY_LAYOUT
from payfeed.plans.weekly_feed import feed_weekly
from payfeed.settings import FeedSettings

HEADER_LINE = ",".join(WEEKLY_COLUMNS)


def feed_lines(feed: DataFrame, layout=WEEKLY_LAYOUT) -> DataFrame:
    """One text line per feed row, fields in layout order."""
    fields = [csv_field(name, isinstance(t, T.StringType)) for name, t in layout]
    return feed.select(F.concat_ws(",", *fields).alias("line"))


def feed_csv_text(master: DataFrame, history: DataFrame, deductions: DataFrame, settings: FeedSettings,
                  run_date) -> DataFrame:
    """The feed file as lines: the header line first, then one line per row."""
    data = feed_lines(feed_weekly(master, history, deductions, settings, run_date)).select(
        F.lit(False).alias("is_header"), "line")
    header = master.sparkSession.range(1).select(F.lit(True).alias("is_header"), F.lit(HEADER_LINE).alias("line"))
    return header.unionByName(data)


def encrypt_lines(lines: DataFrame, key: bytes, period_end: int) -> DataFrame:
    """AES-256-GCM per line: 12-byte random IV, ciphertext, 16-byte tag, no AAD."""
    if len(key) != 32:
        raise ValueError("the record key must be 32 bytes (AES-256)")
    return lines.select(F.lit(period_end).cast("int").alias("period_end"),
                        F.aes_encrypt(F.encode("line", "UTF-8"), F.lit(key), F.lit("GCM")).alias("record"))


def decrypt_records(records: DataFrame, key: bytes) -> DataFrame:
    """The plaintext lines of encrypted records (for checks by the key holder)."""
    return records.select("period_end", F.decode(F.aes_decrypt("record", F.lit(key), F.lit("GCM")), "UTF-8")
                          .alias("line"))


def feed_encrypted_records(master: DataFrame, history: DataFrame, deductions: DataFrame, settings: FeedSettings,
                           run_date, key: bytes) -> DataFrame:
    cal = ReportCalendar.for_run(run_date, settings)
    lines = feed_lines(feed_weekly(master, history, deductions, settings, run_date))
    return encrypt_lines(lines, key, cal.end_key)
