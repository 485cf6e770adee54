"""Reports built on the weekly feed: the run calendar, weekly totals, the
as-written versus corrected comparison, point-in-time feeds and restatements,
and the audit sample."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payfeed.functions.calendar import ReportCalendar, date_key
from payfeed.operators.filters import filter_posted_before
from payfeed.operators.layout import WEEKLY_COLUMNS
from payfeed.plans.weekly_feed import (MEASURES, compare_versions, feed_rows, feed_weekly, sent_and_current_checks,
                                      written_and_corrected_checks)
from payfeed.settings import FeedSettings


def report_calendar(history: DataFrame, settings: FeedSettings) -> DataFrame:
    """The calendar of every Monday run over the span of the pay history."""
    lag, length = settings.lag_days, settings.window_days
    span = history.agg(F.min("check_date").alias("lo"), F.max("check_date").alias("hi"))
    # First Monday R with R - lag >= lo, last Monday with R - (lag + length - 1) <= hi.
    first = F.next_day(F.date_add("lo", lag - 1), "Mon")
    last = F.next_day(F.date_add("hi", lag + length - 1 - 7), "Mon")
    runs = span.select(first.alias("first"), last.alias("last")).where("first <= last").select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 7 DAYS"))).alias("run_date"))
    end = F.date_sub("run_date", lag)
    ystart = F.trunc("run_date", "year")
    return runs.select(
        "run_date", F.date_sub(end, length - 1).alias("window_start"), end.alias("window_end"),
        ystart.alias("year_start"), F.date_sub(end, settings.trailing_days).alias("trailing_start"),
        F.floor(F.abs(F.datediff(end, ystart)) / 7).cast("int").alias("weeks"), date_key(end).alias("end_key"))


def weekly_feed_totals(master: DataFrame, history: DataFrame, deductions: DataFrame, settings: FeedSettings,
                       first_run, last_run) -> DataFrame:
    rows = feed_rows(master, history, deductions, settings, first_run, last_run)
    return (rows.groupBy(F.col("RunDate").alias("run_date"), "LocationCode")
            .agg(F.count(F.lit(1)).alias("feed_rows"), F.countDistinct("master_id").alias("employees"),
                 F.sum("ContAmount1").cast("decimal(28,2)").alias("cont_amount"),
                 F.sum("LoanPmt1").cast("decimal(28,2)").alias("loan_pmt"),
                 F.coalesce(F.sum("PeriodHours"), F.lit(0)).cast("decimal(28,2)").alias("period_hours"),
                 F.count(F.when(F.col("pay_type") == settings.salaried_pay_type, F.lit(1))).alias("salaried_rows")))


def _any_differs(left: str, right: str) -> Column:
    """Whether any measure of two versions differs, blanks being equal."""
    return reduce(or_, [~F.col(f"{left}_{m}").eqNullSafe(F.col(f"{right}_{m}")) for m in MEASURES])


def feed_inflation_report(master: DataFrame, history: DataFrame, deductions: DataFrame, settings: FeedSettings,
                          run_date) -> DataFrame:
    """As-written and corrected feed values side by side per (master, Period)."""
    cal = ReportCalendar.for_run(run_date, settings)
    checks = written_and_corrected_checks(history, deductions, settings, cal.year_start, cal.window_end)
    both = compare_versions(master, checks, settings, run_date, ("written", "corrected"))
    return both.select(
        "master_id", "Period", *[f"{v}_{m}" for v in ("written", "corrected") for m in MEASURES],
        "history_lines", "matched_lines", "foreign_lines",
        (F.col("written_exists") & F.col("corrected_exists") & _any_differs("written", "corrected")).alias("inflated"))


def default_cutoff(run_date) -> dt.datetime:
    return ReportCalendar.for_run(run_date).cutoff


def feed_weekly_as_of(master: DataFrame, history: DataFrame, deductions: DataFrame, settings: FeedSettings,
                      run_date, cutoff: dt.datetime | None = None) -> DataFrame:
    """The weekly feed from lines posted strictly before `cutoff` (default: 00:00
    UTC on the run date)."""
    cutoff = cutoff or default_cutoff(run_date)
    return feed_weekly(master, filter_posted_before(history, cutoff), filter_posted_before(deductions, cutoff),
                       settings, run_date)


def feed_restatements(master: DataFrame, history: DataFrame, deductions: DataFrame, settings: FeedSettings,
                      run_date, cutoff: dt.datetime | None = None) -> DataFrame:
    """Feed rows whose delivered (as of `cutoff`) and current values differ."""
    cal = ReportCalendar.for_run(run_date, settings)
    checks = sent_and_current_checks(history, deductions, settings, cal.year_start, cal.window_end,
                                     cutoff or default_cutoff(run_date))
    both = compare_versions(master, checks, settings, run_date, ("sent", "current"))
    change = (F.when(~F.col("sent_exists"), "added").when(~F.col("current_exists"), "removed")
              .when(_any_differs("sent", "current"), "changed"))
    return (both.withColumn("change", change).where("change is not null")
            .select("master_id", "Period", "change", *[f"{v}_{m}" for m in MEASURES for v in ("sent", "current")]))


def sampled_feed_audit(master: DataFrame, history: DataFrame, deductions: DataFrame, settings: FeedSettings,
                       run_date, fraction: float = 0.05, seed: int | None = None) -> DataFrame:
    """An independent Bernoulli sample of the weekly feed's rows (each row kept
    with probability `fraction`)."""
    return feed_weekly(master, history, deductions, settings, run_date).sample(
        withReplacement=False, fraction=fraction, seed=seed).select(*WEEKLY_COLUMNS)
