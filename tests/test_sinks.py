"""Feed outputs: CSV bytes, dated folders, resumable backfills and encrypted
records."""

import glob
import os

from pyspark.sql import functions as F

from payfeed import jobs
from payfeed.functions.calendar import ReportCalendar
from payfeed.operators.layout import WEEKLY_COLUMNS, WEEKLY_SCHEMA
from payfeed.plans import feed_text, weekly_feed
from payfeed.settings import default_settings
from payfeed.sinks import feed_files
from payfeed.sources.readers import read_payroll

RUN = "2021-08-16"
# A made-up 32-byte key for the tests.
KEY = bytes(range(100, 132))


def _file_lines(folder):
    lines = []
    for path in sorted(glob.glob(f"{folder}/part-*")):
        with open(path, "rb") as f:
            lines.append(f.read().decode("utf-8").split("\n"))
    return lines


def test_written_csv_equals_text_lines(spark, data_dir, work_dir):
    source = f"{data_dir}/odd"
    feed = jobs.feed_weekly(spark, source)
    out = feed_files.write_period_feed(feed, f"{work_dir}/feed", RUN)
    assert out.endswith("period_end=20210814")
    (lines,) = _file_lines(out)
    assert lines[-1] == ""
    text = jobs.feed_csv_text(spark, source).collect()
    header = [r.line for r in text if r.is_header]
    assert header == [",".join(WEEKLY_COLUMNS)] == lines[:1]
    assert sorted(lines[1:-1]) == sorted(r.line for r in text if not r.is_header)


def test_csv_field_rules(spark, work_dir):
    """Made-up values that need quoting, blanks and measures."""
    from decimal import Decimal
    row = {n: None for n in WEEKLY_COLUMNS}
    row.update(LastName="a,b", FirstName='q"r', Addr2="", City=" lead", YTDHours=Decimal("5"),
               ContAmount1=Decimal("-1.5"), EmployeeNo=42, Addr1="Line\nTwo")
    df = spark.createDataFrame([tuple(row[n] for n in WEEKLY_COLUMNS)], WEEKLY_SCHEMA)
    line = feed_text.feed_lines(df).collect()[0].line
    assert '"a,b","q""r"' in line and ',5.00,' in line and ',-1.50,' in line and line.endswith(",42")
    assert ', lead,' in line and '"Line\nTwo"' in line
    feed_files.write_feed_csv(df, f"{work_dir}/one", single_file=True)
    (lines,) = _file_lines(f"{work_dir}/one")
    assert "\n".join(lines[1:-1]) == line


def test_empty_week_writes_header_only(spark, data_dir, work_dir):
    p = read_payroll(spark, f"{data_dir}/sf0.01")
    feed = weekly_feed.feed_weekly(p.master, p.history, p.deductions, default_settings(), "2023-01-02")
    out = feed_files.write_period_feed(feed, f"{work_dir}/feed", "2023-01-02")
    assert _file_lines(out) == [[",".join(WEEKLY_COLUMNS), ""]]


def test_rerun_replaces_only_its_period(spark, data_dir, work_dir):
    source = f"{data_dir}/sf0.01"
    root = f"{work_dir}/feed"
    feed_files.write_period_feed(jobs.feed_weekly(spark, source, run_date="2021-08-09"), root, "2021-08-09")
    other = sorted(os.listdir(f"{root}/period_end=20210807"))
    feed_files.write_period_feed(jobs.feed_weekly(spark, source), root, RUN)
    feed_files.write_period_feed(jobs.feed_weekly(spark, source), root, RUN)
    assert sorted(os.listdir(f"{root}/period_end=20210807")) == other
    back = spark.read.option("header", True).csv(f"{root}/period_end=20210814")
    assert back.count() == jobs.feed_weekly(spark, source).count()


def test_backfill_writer_resumes(spark, data_dir, work_dir):
    p = read_payroll(spark, f"{data_dir}/sf0.01")
    s = default_settings()
    calls = []

    def rows(first, last, runs):
        calls.append(list(runs))
        return weekly_feed.feed_backfill(p.master, p.history, p.deductions, s, first, last)

    root = f"{work_dir}/backfill"
    first = feed_files.write_backfill(spark, rows, root, "2021-01-04", "2021-01-11")
    stamp = {f: os.path.getmtime(f) for f in glob.glob(f"{root}/period_end=20210102/*")}
    later = feed_files.write_backfill(spark, rows, root, "2021-01-04", "2021-01-25")
    assert first == [20210102, 20210109] and later == [20210116, 20210123]
    assert {f: os.path.getmtime(f) for f in glob.glob(f"{root}/period_end=20210102/*")} == stamp
    assert feed_files.write_backfill(spark, rows, root, "2021-01-04", "2021-01-25") == []
    for run in ("2021-01-04", "2021-01-11", "2021-01-18", "2021-01-25"):
        key = ReportCalendar.for_run(run).end_key
        back = spark.read.option("header", True).csv(f"{root}/period_end={key}")
        assert back.count() == weekly_feed.feed_weekly(p.master, p.history, p.deductions, s, run).count()
    assert len(calls) == 2


def test_encrypted_records_round_trip(spark, data_dir, work_dir):
    source = f"{data_dir}/odd"
    records = jobs.feed_encrypted_records(spark, source, key=KEY)
    out = feed_files.write_encrypted_records(records, f"{work_dir}/sealed")
    written = spark.read.parquet(out)
    assert written.columns == ["record", "period_end"]
    plain = feed_text.decrypt_records(written, KEY)
    text = jobs.feed_csv_text(spark, source).where(~F.col("is_header")).select("line")
    assert plain.select("line").exceptAll(text).count() == 0 and text.exceptAll(plain.select("line")).count() == 0
    assert {r.period_end for r in written.select("period_end").distinct().collect()} == {20210814}
    first = records.select(F.length("record").alias("n")).collect()
    lines = feed_text.feed_lines(jobs.feed_weekly(spark, source)).select(F.octet_length("line").alias("n")).collect()
    assert sorted(r.n for r in first) == sorted(r.n + 28 for r in lines)
    # Collected one run at a time: within one plan Spark may reuse an identical exchange.
    once = {bytes(r.record) for r in records.collect()}
    twice = {bytes(r.record) for r in jobs.feed_encrypted_records(spark, source, key=KEY).collect()}
    assert not once & twice
