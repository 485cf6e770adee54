"""Deduction measures: window totals, the contribution/loan pivot, election
changes, loan gaps, enrollment and participation, catalogue roll-ups and
reversal audits.

Lines are aggregated per check (company, employee, date[, code]) first; every
aggregate is decomposable, so Spark combines map-side and a hot key such as the
payroll suspense account crosses the shuffle as one row per group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payfeed.functions.calendar import ReportCalendar, reporting_run
from payfeed.functions.scalars import line_hours
from payfeed.operators.aggregates import agg_contribution_totals, agg_loan_totals, code_sum, deal
from payfeed.functions.scalars import eligibility, sum_cents
from payfeed.plans.catalogue import with_category
from payfeed.settings import FeedSettings

KEY = ["company_no", "employee_no"]
AMOUNT = "decimal(20,2)"


def contribution_totals(deductions: DataFrame, settings: FeedSettings, run_date) -> DataFrame:
    cal = ReportCalendar.for_run(run_date, settings)
    return agg_contribution_totals(deductions, cal, settings).select(
        *KEY, "check_date", "ded_no", F.col("amount").cast(AMOUNT).alias("amount"), "lines")


def loan_totals(deductions: DataFrame, settings: FeedSettings, run_date) -> DataFrame:
    cal = ReportCalendar.for_run(run_date, settings)
    return agg_loan_totals(deductions, cal, settings).select(
        *KEY, "check_date", "ded_no", F.col("amount").cast(AMOUNT).alias("amount"), "lines")


def deduction_pivot(deductions: DataFrame, settings: FeedSettings, run_date) -> DataFrame:
    """Contribution and loan amounts side by side per check in the window."""
    cal = ReportCalendar.for_run(run_date, settings)
    code = F.col("ded_no")
    return (deductions
            .where(F.col("company_no").isin(list(settings.companies)) & code.isin(list(settings.feed_codes))
                   & F.col("check_date").between(F.lit(cal.window_start), F.lit(cal.window_end)))
            .groupBy(*KEY, "check_date")
            .agg(code_sum(code, settings.contribution_codes, F.col("ded_amount")).cast(AMOUNT).alias("cont_amount"),
                 code_sum(code, settings.loan_codes, F.col("ded_amount")).cast(AMOUNT).alias("loan_pmt")))


def _check_amounts(deductions: DataFrame, settings: FeedSettings, codes, by_code: bool) -> DataFrame:
    keys = [*KEY, "check_date"] + (["ded_no"] if by_code else [])
    return (deductions
            .where(F.col("company_no").isin(list(settings.companies)) & F.col("ded_no").isin(list(codes)))
            .groupBy(*keys).agg(F.sum("ded_amount").alias("amount")))


def contribution_changes(deductions: DataFrame, settings: FeedSettings) -> DataFrame:
    """Each change of an employee's per-check contribution for a code."""
    checks = (_check_amounts(deductions, settings, settings.contribution_codes, by_code=True)
              .where(F.col("amount").isNotNull() & (F.col("amount") != 0)))
    w = Window.partitionBy(*KEY, "ded_no").orderBy("check_date")
    return (checks
            .withColumn("prev_date", F.lag("check_date").over(w))
            .withColumn("prev_amount", F.lag("amount").over(w))
            .where(F.col("prev_amount").isNotNull() & (F.col("amount") != F.col("prev_amount")))
            .select(*KEY, "ded_no", "check_date", F.col("amount").cast(AMOUNT).alias("amount"), "prev_date",
                    F.col("prev_amount").cast(AMOUNT).alias("prev_amount"),
                    (F.col("amount") - F.col("prev_amount")).cast(AMOUNT).alias("change")))


def loan_payment_gaps(deductions: DataFrame, settings: FeedSettings, max_gap_days: int = 21) -> DataFrame:
    """Gaps longer than `max_gap_days` between consecutive loan repayment dates."""
    paid = (_check_amounts(deductions, settings, settings.loan_codes, by_code=False)
            .where(F.col("amount") > 0))
    w = Window.partitionBy(*KEY).orderBy("check_date")
    return (paid.withColumn("gap_start", F.lag("check_date").over(w))
            .withColumn("days", F.datediff("check_date", "gap_start"))
            .where(F.col("days") > max_gap_days)
            .select(*KEY, "gap_start", F.col("check_date").alias("gap_end"), F.col("days").cast("int").alias("days"),
                    F.col("amount").cast(AMOUNT).alias("amount_after")))


def top_contributors(deductions: DataFrame, settings: FeedSettings, year: int = 2021, k: int = 10) -> DataFrame:
    """The k largest contributors of a year per plan company (ties to the smaller
    employee number). Spark applies the rank limit per partition before the
    shuffle (WindowGroupLimit), so a large company never moves whole to one task."""
    totals = (deductions
              .where(F.col("company_no").isin(list(settings.companies))
                     & F.col("ded_no").isin(list(settings.contribution_codes))
                     & F.col("check_date").between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31))))
              .groupBy(*KEY).agg(F.sum("ded_amount").alias("total")))
    w = Window.partitionBy("company_no").orderBy(F.col("total").desc_nulls_last(), F.col("employee_no").asc())
    return (totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("company_no", F.col("rank").cast("int").alias("rank"), "employee_no",
                    F.col("total").cast(AMOUNT).alias("total")))


def deduction_rollup(deductions: DataFrame, codes: DataFrame) -> DataFrame:
    """Totals by year, company and category with subtotals and a grand total."""
    lines = with_category(deductions, codes).withColumn("year", F.year("check_date"))
    level = (F.grouping("year") + F.grouping("company_no") + F.grouping("category")).cast("int")
    return (lines.rollup("year", "company_no", "category")
            .agg(level.alias("level"), F.count(F.lit(1)).alias("lines"),
                 F.coalesce(sum_cents("ded_amount", 28), F.lit(0)).cast("decimal(28,2)").alias("amount")))


def approx_distinct_contributors(deductions: DataFrame, settings: FeedSettings, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct contributing employees per company and month
    (HyperLogLog++, relative standard deviation `rsd`)."""
    return (deductions.where(F.col("ded_no").isin(list(settings.contribution_codes)) & (F.col("ded_amount") > 0))
            .groupBy("company_no", F.trunc("check_date", "month").alias("month"))
            .agg(F.approx_count_distinct("employee_no", rsd).cast("double").alias("contributors"),
                 F.count(F.lit(1)).alias("lines")))


def reversal_deductions(deductions: DataFrame) -> DataFrame:
    """Checks with a reversed deduction: gross, reversed and net per code.

    Most groups are single lines, so combining them before the shuffle would
    save no rows and hold a whole file's groups in memory."""
    amount, group = F.col("ded_amount"), [*KEY, "check_date", "ded_no"]
    return (deal(deductions, deductions.count(), *group).groupBy(*group)
            .agg(F.coalesce(sum_cents(F.when(amount > 0, amount)), F.lit(0)).alias("gross"),
                 F.coalesce(sum_cents(F.when(amount < 0, amount)), F.lit(0)).alias("reversed"),
                 F.count(F.lit(1)).alias("lines"), F.count(F.when(amount < 0, F.lit(1))).alias("negatives"),
                 F.max("entered_at").alias("last_entered"))
            .where(F.col("negatives") > 0)
            .select(*KEY, "check_date", "ded_no", F.col("gross").cast(AMOUNT).alias("gross"),
                    F.col("reversed").cast(AMOUNT).alias("reversed"),
                    (F.col("gross") + F.col("reversed")).cast(AMOUNT).alias("net"), "lines", "last_entered"))


def deduction_code_summary(deductions: DataFrame, codes: DataFrame, settings: FeedSettings) -> DataFrame:
    amount = F.col("ded_amount")
    summary = (deductions.groupBy("company_no", "ded_no")
               .agg(F.count(F.lit(1)).alias("lines"),
                    F.count(F.when(amount.isNull(), F.lit(1))).alias("null_amount_lines"),
                    F.count(F.when(amount < 0, F.lit(1))).alias("negative_lines"),
                    F.coalesce(F.sum(amount), F.lit(0)).cast(AMOUNT).alias("amount")))
    catalogue = codes.select("ded_no", "category", F.lit(True).alias("in_catalogue"))
    return (summary.join(catalogue, "ded_no", "left")
            .select("company_no", "ded_no", "lines", "null_amount_lines", "negative_lines", "amount", "category",
                    F.coalesce(F.col("in_catalogue"), F.lit(False)).alias("in_catalogue"),
                    F.col("ded_no").isin(list(settings.feed_codes)).alias("in_feed")))


CATEGORY_COLUMNS = [("CONTRIBUTION", "contribution"), ("LOAN", "loan"), ("BENEFIT", "benefit"),
                    ("GARNISHMENT", "garnishment"), ("OTHER", "other"), ("UNKNOWN", "unknown")]


def check_deduction_summary(deductions: DataFrame, codes: DataFrame) -> DataFrame:
    """Every deduction of a check summed by catalogue category."""
    lines = with_category(deductions, codes)
    amount = F.col("ded_amount")
    return (lines.groupBy(*KEY, "check_date")
            .agg(*[F.coalesce(sum_cents(F.when(F.col("category") == cat, amount)), F.lit(0)).cast(AMOUNT).alias(name)
                   for cat, name in CATEGORY_COLUMNS],
                 F.count(F.lit(1)).alias("lines"), F.count(F.when(amount.isNull(), F.lit(1))).alias("null_lines")))


def annual_employee_summary(history: DataFrame, deductions: DataFrame, settings: FeedSettings) -> DataFrame:
    """Per plan employee and calendar year: checks, hours and deductions by code."""
    comps = list(settings.companies)
    hist = (history.where(F.col("company_no").isin(comps))
            .select(*KEY, F.year("check_date").alias("year"), F.col("check_date").alias("paid_date"),
                    line_hours().alias("hours")))
    ded = (deductions.where(F.col("company_no").isin(comps))
           .select(*KEY, F.year("check_date").alias("year"), "ded_no", "ded_amount"))
    code, amount = F.col("ded_no"), F.col("ded_amount")
    named = [401, 402, 403]
    listed = named + list(settings.loan_codes)
    return (hist.unionByName(ded, allowMissingColumns=True)
            .groupBy(*KEY, "year")
            .agg(F.countDistinct("paid_date").alias("checks"),
                 F.coalesce(sum_cents("hours"), F.lit(0)).cast(AMOUNT).alias("hours"),
                 *[F.coalesce(sum_cents(F.when(code == c, amount)), F.lit(0)).cast(AMOUNT).alias(f"c{c}")
                   for c in named],
                 F.coalesce(sum_cents(F.when(code.isin(list(settings.loan_codes)), amount)), F.lit(0))
                 .cast(AMOUNT).alias("loans"),
                 F.coalesce(sum_cents(F.when(code.isNotNull() & ~code.isin(listed), amount)), F.lit(0))
                 .cast(AMOUNT).alias("other")))


def new_contributors(master: DataFrame, deductions: DataFrame, settings: FeedSettings, run_date) -> DataFrame:
    """Plan masters whose first contribution date falls in the run's window."""
    cal = ReportCalendar.for_run(run_date, settings)
    first = (_check_amounts(deductions, settings, settings.contribution_codes, by_code=False)
             .where(F.col("amount") > 0)
             .groupBy(*KEY)
             .agg(F.min("check_date").alias("first_date"), F.min_by("amount", "check_date").alias("first_amount"))
             .where(F.col("first_date").between(F.lit(cal.window_start), F.lit(cal.window_end))))
    return (master.where(F.col("company_no").isin(list(settings.companies)))
            .join(first, KEY, "inner")
            .select("master_id", *KEY, "first_date", F.col("first_amount").cast(AMOUNT).alias("first_amount"),
                    "hire_date"))


def stopped_contributors(master: DataFrame, history: DataFrame, deductions: DataFrame, settings: FeedSettings,
                         run_date) -> DataFrame:
    """Paid plan masters who contributed last window but not this one."""
    cal = ReportCalendar.for_run(run_date, settings)
    prev_lo, prev_hi = cal.window_start - dt.timedelta(days=7), cal.window_end - dt.timedelta(days=7)
    date = F.col("check_date")
    cont = (deductions
            .where(F.col("company_no").isin(list(settings.companies))
                   & F.col("ded_no").isin(list(settings.contribution_codes))
                   & date.between(F.lit(prev_lo), F.lit(cal.window_end)))
            .groupBy(*KEY)
            .agg(F.coalesce(F.sum(F.when(date.between(F.lit(prev_lo), F.lit(prev_hi)), F.col("ded_amount"))),
                            F.lit(0)).alias("prev_amount"),
                 F.coalesce(F.sum(F.when(date.between(F.lit(cal.window_start), F.lit(cal.window_end)),
                                         F.col("ded_amount"))), F.lit(0)).alias("amount"))
            .where((F.col("prev_amount") > 0) & (F.col("amount") <= 0)))
    paid = (history
            .where(F.col("company_no").isin(list(settings.companies))
                   & date.between(F.lit(cal.window_start), F.lit(cal.window_end)))
            .groupBy(*KEY).agg(F.coalesce(F.sum(line_hours()), F.lit(0)).alias("hours")))
    return (master.where(F.col("company_no").isin(list(settings.companies)))
            .join(cont, KEY, "inner").join(paid, KEY, "inner")
            .select("master_id", *KEY, F.col("prev_amount").cast(AMOUNT).alias("prev_amount"),
                    F.col("hours").cast("decimal(18,2)").alias("hours")))


def participation_rate(master: DataFrame, history: DataFrame, deductions: DataFrame, settings: FeedSettings,
                       first_run, last_run) -> DataFrame:
    """Per run week and plan company, the share of eligible paid masters with a
    positive contribution in the window."""
    first = ReportCalendar.for_run(first_run, settings)
    last = ReportCalendar.for_run(last_run, settings)
    comps = list(settings.companies)
    run = reporting_run(F.col("check_date"), settings.lag_days, settings.window_days, same_year=False)
    in_range = F.col("check_date").between(F.lit(first.window_start), F.lit(last.window_end))
    paid = (history.where(F.col("company_no").isin(comps) & in_range)
            .select(*KEY, run.alias("run_date")).where(F.col("run_date").isNotNull())
            .groupBy(*KEY, "run_date").agg(F.lit(1).alias("paid")).drop("paid"))
    contributed = (deductions
                   .where(F.col("company_no").isin(comps) & F.col("ded_no").isin(list(settings.contribution_codes))
                          & in_range)
                   .select(*KEY, run.alias("run_date"), "ded_amount").where(F.col("run_date").isNotNull())
                   .groupBy(*KEY, "run_date").agg(F.sum("ded_amount").alias("amount")))
    eligible = (master.where(F.col("company_no").isin(comps))
                .select(*KEY, "master_id",
                        eligibility("dept_no", "empl_type", settings.ineligible_dept,
                                    settings.ineligible_type_suffix).alias("EmpEligibility"))
                .where(F.col("EmpEligibility") == "Y"))
    rows = (eligible.join(paid, KEY, "inner").join(contributed, [*KEY, "run_date"], "left")
            .where(F.col("run_date").between(F.lit(first.run_date), F.lit(last.run_date))))
    return (rows.groupBy("run_date", "company_no")
            .agg(F.count(F.lit(1)).alias("eligible"),
                 F.count(F.when(F.col("amount") > 0, F.lit(1))).alias("participants"))
            .withColumn("rate", F.col("participants") / F.col("eligible")))
