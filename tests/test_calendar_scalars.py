"""Reporting calendar and the feed's scalar rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from payfeed.functions import calendar, scalars
from payfeed.functions.calendar import ReportCalendar

D = dt.date


@pytest.mark.parametrize("run,start,end,ystart,tstart,weeks", [
    (D(2021, 8, 16), D(2021, 8, 10), D(2021, 8, 14), D(2021, 1, 1), D(2020, 8, 14), 32),
    (D(2022, 1, 3), D(2021, 12, 28), D(2022, 1, 1), D(2022, 1, 1), D(2021, 1, 1), 0),
    (D(2023, 1, 2), D(2022, 12, 27), D(2022, 12, 31), D(2023, 1, 1), D(2021, 12, 31), 0),
])
def test_calendar(spark, run, start, end, ystart, tstart, weeks):
    cal = ReportCalendar.for_run(run)
    assert (cal.window_start, cal.window_end, cal.year_start, cal.trailing_start, cal.weeks) == (
        start, end, ystart, tstart, weeks)
    r = F.lit(run)
    row = spark.range(1).select(calendar.window_start(r), calendar.window_end(r), calendar.year_start(r),
                                calendar.trailing_start(r), calendar.weeks_elapsed(r)).collect()[0]
    assert tuple(row) == (start, end, ystart, tstart, weeks)


def test_reporting_run_and_week_end(spark):
    days = [D(2021, 8, 8) + dt.timedelta(days=i) for i in range(8)] + [D(2021, 12, 28), D(2022, 1, 1)]
    rows = (spark.createDataFrame([(d,) for d in days], "d date")
            .select("d", calendar.reporting_run(F.col("d")).alias("run"),
                    calendar.week_ending(F.col("d")).alias("end")).collect())
    got = {r.d: (r.run, r.end) for r in rows}
    monday = D(2021, 8, 16)
    assert got[D(2021, 8, 8)] == (None, D(2021, 8, 14))      # Sunday
    assert got[D(2021, 8, 9)] == (None, D(2021, 8, 14))      # Monday
    for day in range(10, 15):                                  # Tuesday..Saturday
        assert got[D(2021, 8, day)] == (monday, D(2021, 8, 14))
    assert got[D(2021, 8, 15)] == (None, D(2021, 8, 21))
    assert got[D(2021, 12, 28)][0] is None                     # next Monday is in the next year
    assert got[D(2022, 1, 1)][0] == D(2022, 1, 3)


def test_date_and_time_helpers(spark):
    row = spark.sql("SELECT DATE'2021-08-14' AS d, TIMESTAMP'2021-08-16 03:00:00' AS ts").select(
        calendar.date_key(F.col("d")).alias("key"), calendar.utc_midnight(F.col("d")).alias("mid"),
        calendar.utc_date(F.col("ts")).alias("day"),
        calendar.hours_after_midnight(F.col("ts"), F.col("d")).alias("lag")).collect()[0]
    assert row.key == 20210814 and row.day == D(2021, 8, 16) and row.lag == 51.0
    assert row.mid == dt.datetime(2021, 8, 14)


def test_mondays():
    assert calendar.mondays("2021-01-04", "2021-01-18") == [D(2021, 1, 4), D(2021, 1, 11), D(2021, 1, 18)]
    with pytest.raises(ValueError):
        calendar.mondays("2021-01-05", "2021-01-18")


def test_scalar_rules(spark):
    # Made-up master values covering the header rules.
    rows = [(" Lee", "I", 47, "RF  ", "000000042"), ("  ", "A", 10, "RP  ", " 123456789 "),
            (None, "L", None, None, None), ("x", "R", 10, "TP", "12-34")]
    df = spark.createDataFrame(rows, "middle string, status string, dept int, etype string, ssn string")
    out = df.select(scalars.str_initial("middle").alias("mi"),
                    scalars.code_map("status", (("I", "T"), ("A", "A"))).alias("st"),
                    scalars.eligibility("dept", "etype").alias("elig"),
                    scalars.ssn_number("ssn").alias("ssn")).collect()
    assert [tuple(r) for r in out] == [("L", "T", "N", 42), ("", "A", "N", 123456789), (None, None, "Y", None),
                                       ("x", None, "N", None)]


def test_line_hours_and_blank_aggregates(spark):
    df = spark.createDataFrame([(1, 40.0, 2.0, None), (1, 0.0, 0.0, 0.0), (2, 8.0, 0.0, 0.0)],
                               "k int, reg_hours double, ovt_hours double, oth_hours double")
    out = {r.k: (r.s, r.m) for r in df.groupBy("k").agg(
        scalars.sum_or_blank(scalars.line_hours()).alias("s"), scalars.max_or_blank(scalars.line_hours()).alias("m")
    ).collect()}
    assert out == {1: (None, None), 2: (8.0, 8.0)}
