"""Hour measures over pay history: per check, year-to-date, trailing year,
monthly by department, and the robust checks built on them.

Every job aggregates lines to one row per (company, employee, check date)
before any window or join, so windows see at most one row per employee and
date, including for hot keys such as the payroll suspense account.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payfeed.functions.calendar import ReportCalendar, week_ending
from payfeed.functions.scalars import from_cents, line_hours, to_cents
from payfeed.operators.aggregates import agg_hours
from payfeed.settings import FeedSettings

KEY = ["company_no", "employee_no"]


def check_hours(history: DataFrame) -> DataFrame:
    """Hours per (company, employee, check date), with the lines whose hours are
    lost to a missing bucket."""
    hours = line_hours()
    return (history.groupBy(*KEY, "check_date")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(hours.isNull(), F.lit(1))).alias("null_lines"),
                 F.coalesce(F.sum(hours), F.lit(0)).cast("decimal(18,2)").alias("total_hours")))


def ytd_hours(history: DataFrame, settings: FeedSettings, run_date) -> DataFrame:
    cal = ReportCalendar.for_run(run_date, settings)
    return (agg_hours(history, settings.companies, cal.year_start, cal.window_end)
            .select(*KEY, F.col("hours").cast("decimal(18,2)").alias("hours"), "lines"))


def trailing_year_hours(history: DataFrame, settings: FeedSettings, run_date) -> DataFrame:
    cal = ReportCalendar.for_run(run_date, settings)
    return (agg_hours(history, settings.companies, cal.trailing_start, cal.window_end)
            .select(*KEY, F.col("hours").cast("decimal(18,2)").alias("hours"), "lines"))


def ytd_hours_by_check(history: DataFrame, settings: FeedSettings) -> DataFrame:
    """Running calendar-year hours at every check date (lines with a missing
    bucket count as 0)."""
    per_check = (history.where(F.col("company_no").isin(list(settings.companies)))
                 .groupBy(*KEY, "check_date")
                 .agg(F.sum(F.coalesce(line_hours(), F.lit(0))).alias("check_hours")))
    w = (Window.partitionBy(*KEY, F.year("check_date")).orderBy("check_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_check.select(*KEY, "check_date",
                            F.col("check_hours").cast("decimal(18,2)").alias("check_hours"),
                            F.sum("check_hours").over(w).cast("decimal(20,2)").alias("ytd_hours"))


def first_master_dept(master: DataFrame) -> DataFrame:
    """dept_no of the master row with the smallest master_id per (company, employee)."""
    return master.groupBy(*KEY).agg(F.min_by("dept_no", "master_id").alias("dept_no"))


def monthly_department_hours(master: DataFrame, history: DataFrame) -> DataFrame:
    """Hours per department and month. Lines are added up per employee and month
    before they meet the master, so an employee with many lines is one row."""
    buckets = ("reg", "ovt", "oth")
    months = history.groupBy(*KEY, F.trunc("check_date", "month").alias("month")).agg(
        *[F.sum(to_cents(f"{b}_hours")).alias(b) for b in buckets])
    out = months.join(first_master_dept(master), KEY, "inner").groupBy("company_no", "dept_no", "month").agg(
        F.count("employee_no").alias("employees"),
        *[F.coalesce(from_cents(F.sum(b), 20), F.lit(0)).cast("decimal(20,2)").alias(b) for b in buckets])
    total = F.col("reg") + F.col("ovt") + F.col("oth")
    return out.withColumn("overtime_share",
                          F.when(total != 0, F.col("ovt").cast("double") / total.cast("double")))


def salaried_hours_gap(master: DataFrame, history: DataFrame, settings: FeedSettings, run_date) -> DataFrame:
    cal = ReportCalendar.for_run(run_date, settings)
    paid = agg_hours(history, settings.companies, cal.year_start, cal.window_end, "paid").drop("lines")
    credited = F.lit(cal.weeks * settings.weekly_hours).cast("decimal(18,2)")
    paid_hours = F.coalesce(F.col("paid"), F.lit(0)).cast("decimal(18,2)")
    return (master.where(F.col("company_no").isin(list(settings.companies))
                         & (F.col("pay_type") == settings.salaried_pay_type))
            .join(paid, KEY, "left")
            .select("master_id", *KEY, "hire_date", "term_date",
                    credited.alias("credited_hours"), paid_hours.alias("paid_hours"),
                    (credited - paid_hours).cast("decimal(18,2)").alias("gap")))


def inactive_active_employees(master: DataFrame, history: DataFrame, settings: FeedSettings, run_date,
                              weeks: int = 8) -> DataFrame:
    """Active plan masters with no pay history in the `weeks` weeks ending at the
    window end."""
    cal = ReportCalendar.for_run(run_date, settings)
    recent_lo = cal.window_end - dt.timedelta(days=7 * weeks - 1)
    activity = (history.where(F.col("company_no").isin(list(settings.companies))
                              & (F.col("check_date") <= F.lit(cal.window_end)))
                .groupBy(*KEY)
                .agg(F.max("check_date").alias("last_check"),
                     F.count(F.when(F.col("check_date") >= F.lit(recent_lo), F.lit(1))).alias("recent")))
    return (master.where(F.col("company_no").isin(list(settings.companies)) & (F.col("status_code") == "A"))
            .join(activity, KEY, "left")
            .where(F.coalesce(F.col("recent"), F.lit(0)) == 0)
            .select("master_id", *KEY, "hire_date", "last_check"))


def unusual_hours_checks(history: DataFrame, factor: float = 5.0) -> DataFrame:
    """Checks whose hours are more than `factor` median absolute deviations from
    the employee's median check."""
    x = check_hours(history).select(*KEY, "check_date", F.col("total_hours").cast("double").alias("hours"))
    w = Window.partitionBy(*KEY)
    with_median = x.withColumn("median", F.median("hours").over(w))
    with_mad = with_median.withColumn("mad", F.median(F.abs(F.col("hours") - F.col("median"))).over(w))
    return (with_mad.where((F.col("mad") > 0) & (F.abs(F.col("hours") - F.col("median")) > factor * F.col("mad")))
            .select(*KEY, "check_date", "hours", "median", "mad"))


def approx_hours_quantiles(master: DataFrame, history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of per-check hours per company
    and department (rank error about 1/accuracy)."""
    x = check_hours(history).join(first_master_dept(master), KEY, "inner")
    q = F.percentile_approx(F.col("total_hours").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (x.groupBy("company_no", "dept_no")
            .agg(F.count(F.lit(1)).alias("checks"), q.alias("q"))
            .select("company_no", "dept_no", "checks", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def trailing_year_hours_by_week(history: DataFrame, settings: FeedSettings, first_run, last_run) -> DataFrame:
    """Trailing-year hours of every plan employee at every Monday run in range.

    Lines are summed per employee and week (keyed by its window end s, plus the
    Friday and Saturday of that week separately, because a trailing year of 366
    dates ends on a Saturday E and starts on the Friday E - 365). Each week then
    feeds the 52 runs whose trailing year holds it whole and the one run whose
    range starts on its Friday. The weekly rows are hash-partitioned by
    employee once, so the expansion and the final sum run inside one task per
    employee group and the shuffle carries only weekly rows.
    """
    first = ReportCalendar.for_run(first_run, settings)
    last = ReportCalendar.for_run(last_run, settings)
    hours = to_cents(line_hours())
    end = week_ending(F.col("check_date"), settings.lag_days)
    full_weeks = settings.trailing_days // 7  # whole weeks end at E, E-7, ..., E-7*(full_weeks-1)
    tail = F.datediff(end, F.col("check_date")) <= settings.trailing_days - 7 * full_weeks
    weekly = (history.where(F.col("company_no").isin(list(settings.companies))
                            & F.col("check_date").between(F.lit(first.trailing_start), F.lit(last.window_end)))
              .groupBy(*KEY, end.alias("week_end"))
              .agg(F.sum(hours).alias("full_hours"), F.count(hours).alias("full_valid"),
                   F.count(F.lit(1)).alias("full_lines"),
                   F.sum(F.when(tail, hours)).alias("tail_hours"), F.count(F.when(tail, hours)).alias("tail_valid"),
                   F.count(F.when(tail, F.lit(1))).alias("tail_lines")))
    offsets = F.array(*[F.struct(F.lit(7 * k).alias("offset"), F.lit(False).alias("is_tail"))
                        for k in range(full_weeks)],
                      F.struct(F.lit(7 * full_weeks).alias("offset"), F.lit(True).alias("is_tail")))
    expanded = (weekly.repartition(*KEY)
                .select(*KEY, "week_end", "full_hours", "full_valid", "full_lines", "tail_hours", "tail_valid",
                        "tail_lines", F.inline(offsets))
                .withColumn("run_date", F.date_add(F.date_add("week_end", "offset"), settings.lag_days))
                .where(F.col("run_date").between(F.lit(first.run_date), F.lit(last.run_date))))
    return (expanded.groupBy("run_date", *KEY)
            .agg(F.sum(_pick("full_hours", "tail_hours")).alias("hours"),
                 F.sum(_pick("full_valid", "tail_valid")).alias("valid"),
                 F.sum(_pick("full_lines", "tail_lines")).alias("lines"))
            .where(F.col("lines") > 0)
            .select("run_date", *KEY,
                    F.when(F.col("valid") > 0, from_cents("hours")).alias("hours")))


def _pick(full: str, part: str):
    return F.when(F.col("is_tail"), F.col(part)).otherwise(F.col(full))


def eligibility_crossings(history: DataFrame, settings: FeedSettings, first_run, last_run,
                          threshold: float = 1000) -> DataFrame:
    """First run in range at which trailing-year hours reach `threshold`."""
    series = trailing_year_hours_by_week(history, settings, first_run, last_run)
    w = Window.partitionBy(*KEY).orderBy("run_date")
    crossed = (series
               .withColumn("prev_run", F.lag("run_date").over(w))
               .withColumn("prev_hours", F.lag("hours").over(w))
               .where(F.col("hours") >= F.lit(threshold)))
    first_w = Window.partitionBy(*KEY).orderBy("run_date")
    return (crossed.withColumn("n", F.row_number().over(first_w)).where(F.col("n") == 1)
            .select(*KEY, F.col("run_date").alias("crossed_run"), "hours",
                    F.when(F.col("prev_run") == F.date_sub("run_date", 7), F.col("prev_hours"))
                    .cast("decimal(18,2)").alias("prior_hours")))

