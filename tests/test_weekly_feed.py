"""The weekly feed on hand-worked cases, both fidelity modes, the step-by-step
plan, and the year-to-date detail feed."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from payfeed.operators.layout import WEEKLY_COLUMNS
from payfeed.plans import weekly_feed, ytd_detail
from payfeed.settings import default_settings

from payroll_cases import AS_WRITTEN, CORRECTED, tables

RUN = "2021-08-16"


def _measures(df):
    out = {}
    for r in df.collect():
        vals = tuple(None if v is None else str(Decimal(v).normalize() if v != 0 else 0)
                     for v in (r.YTDHours, r.PeriodHours, r.ContAmount1, r.LoanPmt1))
        out[(r.master_id, r.Period)] = tuple(None if v is None else str(Decimal(v).quantize(Decimal(1)))
                                             if Decimal(v) == Decimal(v).to_integral() else v for v in vals)
    return out


@pytest.mark.parametrize("corrected,expected", [(False, AS_WRITTEN), (True, CORRECTED)])
def test_golden_cases(spark, corrected, expected):
    master, history, deductions = tables(spark)
    df = weekly_feed.feed_weekly_keyed(master, history, deductions, default_settings(), RUN, corrected)
    assert _measures(df) == expected


def test_feed_layout_and_header_rules(spark):
    master, history, deductions = tables(spark)
    df = weekly_feed.feed_weekly(master, history, deductions, default_settings(), RUN)
    assert df.columns == WEEKLY_COLUMNS
    suspense = df.where(F.col("EmployeeNo") == 0).collect()[0]
    assert (suspense.RecordType, suspense.EmployerID, suspense.PayrollCycle) == (None, None, None)
    other = df.where(F.col("EmployeeNo") == 100).collect()[0]
    assert (other.RecordType, other.EmployerID, other.PayrollCycle) == ("FEED1", 100001, 7)
    assert (other.SSN, other.LastName, other.FirstName, other.MI, other.Zip) == (1, "Last1", "First", "L", "75001")
    assert other.SourceCode1 == "A" and other.Zip2 is None and other.Reserved is None


def test_a_run_moved_to_another_day_reports_the_five_days_before_its_window_end(spark):
    """Made-up checks, one a day: a Wednesday run holds Thursday to Monday, and the year so far."""
    master, history, deductions = tables(spark)
    days = spark.sql("SELECT explode(sequence(date'2021-08-09', date'2021-08-18')) AS check_date")
    one = lambda lines: lines.where("employee_no = 100").limit(1).drop("check_date").crossJoin(days).select(*lines.columns)
    hist = one(history).withColumns({c: F.lit(Decimal(n)).cast("decimal(9,2)")
                                     for c, n in (("reg_hours", "8"), ("ovt_hours", "0"), ("oth_hours", "0"))})
    ded = one(deductions).withColumn("ded_no", F.lit(401))
    rows = weekly_feed.feed_weekly(master, hist, ded, default_settings(), "2021-08-18").select("Period", "YTDHours").distinct()
    assert {r.Period: r.YTDHours for r in rows.collect()} == {20210812 + n: Decimal("64.00") for n in range(5)}
    new_year = weekly_feed.feed_weekly(master, hist, ded, default_settings(), "2022-01-01")
    assert new_year.count() == 0


def test_backfills_run_on_one_weekday(spark):
    master, history, deductions = tables(spark)
    with pytest.raises(ValueError, match="weekday"):
        weekly_feed.feed_backfill(master, history, deductions, default_settings(), "2021-08-09", "2021-08-17")


def test_ytd_detail_case(spark):
    master, history, deductions = tables(spark)
    rows = ytd_detail.feed_ytd_detail(master, history, deductions, default_settings(), RUN).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.MASTER_ID, r.YTDHOURS, r.PERIODHOURS, r.ANNUALHOURS, r.CONTAMOUNT1, r.LOANPMT1) == (
        2, Decimal("40.00"), Decimal("40.00"), Decimal("40.00"), Decimal("60.00"), Decimal("25.00"))
    assert r.SSN == "000000002" and r.ZIP2 == "" and r.SOURCECODE1 == "A"


@pytest.mark.parametrize("run,rows", [("2022-01-03", {20220101}), ("2023-01-02", set())])
def test_year_start_rule(spark, run, rows):
    """Early-January runs only see dates from 1 January of the run year."""
    import datetime as dt
    master, history, deductions = tables(spark)
    extra = spark.createDataFrame(
        [(1, 100, dt.date(2021, 12, 28), None, None, None, None), (1, 100, dt.date(2022, 1, 1), None, None, None, None),
         (1, 100, dt.date(2022, 12, 27), None, None, None, None), (1, 100, dt.date(2022, 12, 31), None, None, None, None)],
        history.schema)
    ded = spark.createDataFrame([(r[0], r[1], r[2], 401, Decimal("1.00"), None) for r in extra.collect()],
                                deductions.schema)
    df = weekly_feed.feed_weekly(master, history.unionByName(extra), deductions.unionByName(ded),
                                 default_settings(), run)
    assert {r.Period for r in df.collect()} == rows


def test_backfill_equals_each_week(spark, data_dir):
    from payfeed.sources.readers import read_payroll
    p = read_payroll(spark, f"{data_dir}/sf0.01")
    s = default_settings()
    runs = ["2021-01-04", "2021-01-11", "2021-01-18"]
    both = weekly_feed.feed_backfill(p.master, p.history, p.deductions, s, runs[0], runs[-1])
    for run in runs:
        one = weekly_feed.feed_weekly(p.master, p.history, p.deductions, s, run)
        week = both.where(F.col("RunDate") == F.lit(run).cast("date")).drop("RunDate")
        assert week.exceptAll(one).count() == 0 and one.exceptAll(week).count() == 0
