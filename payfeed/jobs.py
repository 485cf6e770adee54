"""Runnable jobs: each reads the extracts under `source_dir` with their declared
schemas and returns the job's result as a lazy DataFrame.

Every job takes (spark, source_dir) plus keyword parameters with the defaults
below; `python -m payfeed <job> <source_dir> <out_dir>` runs one and writes it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from payfeed.plans import (deductions as ded_plans, feed_text, header, hours, identity, masking, models, quality, reporting,
                           weekly_feed, ytd_detail)
from payfeed.session import scratch_path
from payfeed.sources.schemas import DEDUCTIONS
from payfeed.settings import FeedSettings, default_settings
from payfeed.sources.readers import read_payroll, read_table
from payfeed.streaming import pipelines
from payfeed.streaming.core import drain, stream_table

RUN_DATE = "2021-08-16"
MOVED_RUN_DATE = "2021-08-18"
FIRST_RUN = "2021-01-04"
LAST_RUN = "2021-12-27"
# A made-up key for demonstrations and tests only; pass your own 32-byte key.
DEMO_RECORD_KEY = bytes(range(32))
DEMO_MASKING_SECRET = "made-up secret for demonstrations"


def feed_settings(record_type: str | None, employer_id: int | None) -> FeedSettings:
    base = default_settings()
    return base.with_(record_type=record_type or base.record_type, employer_id=employer_id or base.employer_id)


# ---- feeds --------------------------------------------------------------------------

def feed_weekly(spark: SparkSession, source_dir: str, run_date=RUN_DATE, record_type=None,
                employer_id=None) -> DataFrame:
    p = read_payroll(spark, source_dir)
    return weekly_feed.feed_weekly(p.master, p.history, p.deductions, feed_settings(record_type, employer_id), run_date)


def feed_any_weekday(spark: SparkSession, source_dir: str, run_date=MOVED_RUN_DATE, record_type=None,
                     employer_id=None) -> DataFrame:
    """The weekly feed of a run that a holiday or a failure moved to another day."""
    return feed_weekly(spark, source_dir, run_date, record_type, employer_id)


def feed_weekly_corrected(spark: SparkSession, source_dir: str, run_date=RUN_DATE, record_type=None,
                          employer_id=None) -> DataFrame:
    p = read_payroll(spark, source_dir)
    return weekly_feed.feed_weekly(p.master, p.history, p.deductions, feed_settings(record_type, employer_id), run_date,
                                   corrected=True)


def feed_ytd_detail(spark: SparkSession, source_dir: str, run_date=RUN_DATE, record_type=None,
                    employer_id=None) -> DataFrame:
    p = read_payroll(spark, source_dir)
    return ytd_detail.feed_ytd_detail(p.master, p.history, p.deductions, feed_settings(record_type, employer_id),
                                      run_date)


def feed_weekly_backfill(spark: SparkSession, source_dir: str, first_run=FIRST_RUN, last_run=LAST_RUN,
                         record_type=None, employer_id=None, corrected: bool = False) -> DataFrame:
    p = read_payroll(spark, source_dir)
    return weekly_feed.feed_backfill(p.master, p.history, p.deductions, feed_settings(record_type, employer_id),
                                     first_run, last_run, corrected)


def feed_weekly_corrected_backfill(spark: SparkSession, source_dir: str, first_run=FIRST_RUN, last_run=LAST_RUN,
                                   record_type=None, employer_id=None) -> DataFrame:
    """Corrected feeds for every week of a range, without the join inflation."""
    return feed_weekly_backfill(spark, source_dir, first_run, last_run, record_type, employer_id, corrected=True)


def feed_weekly_as_of(spark: SparkSession, source_dir: str, run_date=RUN_DATE, cutoff: dt.datetime | None = None,
                      record_type=None, employer_id=None) -> DataFrame:
    p = read_payroll(spark, source_dir)
    return reporting.feed_weekly_as_of(p.master, p.history, p.deductions, feed_settings(record_type, employer_id),
                                       run_date, cutoff)


def feed_restatements(spark: SparkSession, source_dir: str, run_date=RUN_DATE,
                      cutoff: dt.datetime | None = None) -> DataFrame:
    p = read_payroll(spark, source_dir)
    return reporting.feed_restatements(p.master, p.history, p.deductions, default_settings(), run_date, cutoff)


def feed_inflation_report(spark: SparkSession, source_dir: str, run_date=RUN_DATE) -> DataFrame:
    p = read_payroll(spark, source_dir)
    return reporting.feed_inflation_report(p.master, p.history, p.deductions, default_settings(), run_date)


def feed_csv_text(spark: SparkSession, source_dir: str, run_date=RUN_DATE, record_type=None,
                  employer_id=None) -> DataFrame:
    p = read_payroll(spark, source_dir)
    return feed_text.feed_csv_text(p.master, p.history, p.deductions, feed_settings(record_type, employer_id), run_date)


def feed_encrypted_records(spark: SparkSession, source_dir: str, run_date=RUN_DATE, key: bytes = DEMO_RECORD_KEY,
                           record_type=None, employer_id=None) -> DataFrame:
    p = read_payroll(spark, source_dir)
    return feed_text.feed_encrypted_records(p.master, p.history, p.deductions, feed_settings(record_type, employer_id),
                                            run_date, key)


def sampled_feed_audit(spark: SparkSession, source_dir: str, run_date=RUN_DATE, fraction: float = 0.05,
                       seed: int | None = None, record_type=None, employer_id=None) -> DataFrame:
    p = read_payroll(spark, source_dir)
    return reporting.sampled_feed_audit(p.master, p.history, p.deductions, feed_settings(record_type, employer_id),
                                        run_date, fraction, seed)


def weekly_feed_totals(spark: SparkSession, source_dir: str, first_run=FIRST_RUN, last_run=LAST_RUN) -> DataFrame:
    p = read_payroll(spark, source_dir)
    return reporting.weekly_feed_totals(p.master, p.history, p.deductions, default_settings(), first_run, last_run)


def employee_header(spark: SparkSession, source_dir: str, record_type=None, employer_id=None) -> DataFrame:
    return header.employee_header(read_table(spark, source_dir, "employee_master"),
                                  feed_settings(record_type, employer_id))


def masked_employee_master(spark: SparkSession, source_dir: str, secret: str = DEMO_MASKING_SECRET) -> DataFrame:
    return masking.masked_employee_master(read_table(spark, source_dir, "employee_master"), secret)


def report_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return reporting.report_calendar(read_table(spark, source_dir, "pay_history"), default_settings())


# ---- hours --------------------------------------------------------------------------

def check_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    return hours.check_hours(read_table(spark, source_dir, "pay_history"))


def ytd_hours(spark: SparkSession, source_dir: str, run_date=RUN_DATE) -> DataFrame:
    return hours.ytd_hours(read_table(spark, source_dir, "pay_history"), default_settings(), run_date)


def trailing_year_hours(spark: SparkSession, source_dir: str, run_date=RUN_DATE) -> DataFrame:
    return hours.trailing_year_hours(read_table(spark, source_dir, "pay_history"), default_settings(), run_date)


def ytd_hours_by_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return hours.ytd_hours_by_check(read_table(spark, source_dir, "pay_history"), default_settings())


def monthly_department_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    return hours.monthly_department_hours(read_table(spark, source_dir, "employee_master"),
                                          read_table(spark, source_dir, "pay_history"))


def salaried_hours_gap(spark: SparkSession, source_dir: str, run_date=RUN_DATE) -> DataFrame:
    return hours.salaried_hours_gap(read_table(spark, source_dir, "employee_master"),
                                    read_table(spark, source_dir, "pay_history"), default_settings(), run_date)


def inactive_active_employees(spark: SparkSession, source_dir: str, run_date=RUN_DATE, weeks: int = 8) -> DataFrame:
    return hours.inactive_active_employees(read_table(spark, source_dir, "employee_master"),
                                           read_table(spark, source_dir, "pay_history"), default_settings(),
                                           run_date, weeks)


def unusual_hours_checks(spark: SparkSession, source_dir: str, factor: float = 5.0) -> DataFrame:
    return hours.unusual_hours_checks(read_table(spark, source_dir, "pay_history"), factor)


def approx_hours_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return hours.approx_hours_quantiles(read_table(spark, source_dir, "employee_master"),
                                        read_table(spark, source_dir, "pay_history"))


def trailing_year_hours_by_week(spark: SparkSession, source_dir: str, first_run=FIRST_RUN,
                                last_run=LAST_RUN) -> DataFrame:
    return hours.trailing_year_hours_by_week(read_table(spark, source_dir, "pay_history"), default_settings(),
                                             first_run, last_run)


def eligibility_crossings(spark: SparkSession, source_dir: str, first_run=FIRST_RUN, last_run=LAST_RUN,
                          threshold: float = 1000) -> DataFrame:
    return hours.eligibility_crossings(read_table(spark, source_dir, "pay_history"), default_settings(),
                                       first_run, last_run, threshold)


# ---- deductions ---------------------------------------------------------------------

def contribution_totals(spark: SparkSession, source_dir: str, run_date=RUN_DATE) -> DataFrame:
    return ded_plans.contribution_totals(read_table(spark, source_dir, "deductions"), default_settings(), run_date)


def loan_totals(spark: SparkSession, source_dir: str, run_date=RUN_DATE) -> DataFrame:
    return ded_plans.loan_totals(read_table(spark, source_dir, "deductions"), default_settings(), run_date)


def deduction_pivot(spark: SparkSession, source_dir: str, run_date=RUN_DATE) -> DataFrame:
    return ded_plans.deduction_pivot(read_table(spark, source_dir, "deductions"), default_settings(), run_date)


def contribution_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return ded_plans.contribution_changes(read_table(spark, source_dir, "deductions"), default_settings())


def loan_payment_gaps(spark: SparkSession, source_dir: str, max_gap_days: int = 21) -> DataFrame:
    return ded_plans.loan_payment_gaps(read_table(spark, source_dir, "deductions"), default_settings(), max_gap_days)


def top_contributors(spark: SparkSession, source_dir: str, year: int = 2021, k: int = 10) -> DataFrame:
    return ded_plans.top_contributors(read_table(spark, source_dir, "deductions"), default_settings(), year, k)


def deduction_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return ded_plans.deduction_rollup(read_table(spark, source_dir, "deductions"),
                                      read_table(spark, source_dir, "deduction_codes"))


def approx_distinct_contributors(spark: SparkSession, source_dir: str) -> DataFrame:
    return ded_plans.approx_distinct_contributors(read_table(spark, source_dir, "deductions"), default_settings())


def reversal_deductions(spark: SparkSession, source_dir: str) -> DataFrame:
    return ded_plans.reversal_deductions(read_table(spark, source_dir, "deductions"))


def deduction_code_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return ded_plans.deduction_code_summary(read_table(spark, source_dir, "deductions"),
                                            read_table(spark, source_dir, "deduction_codes"), default_settings())


def check_deduction_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return ded_plans.check_deduction_summary(read_table(spark, source_dir, "deductions"),
                                             read_table(spark, source_dir, "deduction_codes"))


def annual_employee_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return ded_plans.annual_employee_summary(read_table(spark, source_dir, "pay_history"),
                                             read_table(spark, source_dir, "deductions"), default_settings())


def new_contributors(spark: SparkSession, source_dir: str, run_date=RUN_DATE) -> DataFrame:
    return ded_plans.new_contributors(read_table(spark, source_dir, "employee_master"),
                                      read_table(spark, source_dir, "deductions"), default_settings(), run_date)


def stopped_contributors(spark: SparkSession, source_dir: str, run_date=RUN_DATE) -> DataFrame:
    p = read_payroll(spark, source_dir)
    return ded_plans.stopped_contributors(p.master, p.history, p.deductions, default_settings(), run_date)


def participation_rate(spark: SparkSession, source_dir: str, first_run=FIRST_RUN, last_run=LAST_RUN) -> DataFrame:
    p = read_payroll(spark, source_dir)
    return ded_plans.participation_rate(p.master, p.history, p.deductions, default_settings(), first_run, last_run)


# ---- quality and audit --------------------------------------------------------------

def source_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    p = read_payroll(spark, source_dir)
    return quality.source_validation(p.master, p.history, p.deductions,
                                     read_table(spark, source_dir, "deduction_codes"))


def duplicate_payroll_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_payroll_lines(read_table(spark, source_dir, "pay_history"),
                                           read_table(spark, source_dir, "deductions"))


def unmatched_master_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    p = read_payroll(spark, source_dir)
    return quality.unmatched_master_rows(p.master, p.history, p.deductions)


def orphan_deductions(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.orphan_deductions(read_table(spark, source_dir, "pay_history"),
                                     read_table(spark, source_dir, "deductions"), default_settings())


def cross_company_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    p = read_payroll(spark, source_dir)
    return quality.cross_company_matches(p.master, p.history, p.deductions, default_settings())


def never_reported_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.never_reported_checks(read_table(spark, source_dir, "pay_history"),
                                         read_table(spark, source_dir, "deductions"), default_settings())


def duplicate_employee_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_employee_keys(read_table(spark, source_dir, "employee_master"))


def master_date_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.master_date_anomalies(read_table(spark, source_dir, "employee_master"))


def suspense_account_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.suspense_account_activity(read_table(spark, source_dir, "pay_history"),
                                             read_table(spark, source_dir, "deductions"), default_settings())


def late_payroll_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.late_payroll_rows(read_table(spark, source_dir, "pay_history"),
                                     read_table(spark, source_dir, "deductions"), default_settings())


def entry_lag_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.entry_lag_profile(read_table(spark, source_dir, "pay_history"),
                                     read_table(spark, source_dir, "deductions"))


def terminated_with_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    p = read_payroll(spark, source_dir)
    return quality.terminated_with_activity(p.master, p.history, p.deductions, default_settings())


def plan_money_reconciliation(spark: SparkSession, source_dir: str, unsent_dir: str | None = None) -> DataFrame:
    """Accounts for every plan deduction by outcome. The lines that were not sent
    are written to `unsent_dir`, by default a fresh folder in the shared checkpoint folder."""
    p, settings = read_payroll(spark, source_dir), default_settings()
    unsent = quality.unsent_deductions(p.master, p.history, p.deductions, settings)
    unsent.write.parquet(unsent_dir or scratch_path(spark, "unsent-deductions"))
    return quality.plan_money_reconciliation(p.master, p.history, p.deductions, settings)


# ---- identity -----------------------------------------------------------------------

def identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return identity.identity_clusters(read_table(spark, source_dir, "employee_master"))


def person_ytd_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    p = read_payroll(spark, source_dir)
    return identity.person_ytd_totals(p.master, p.history, p.deductions)


def excess_deferrals(spark: SparkSession, source_dir: str, annual_limit=19500) -> DataFrame:
    return identity.excess_deferrals(read_table(spark, source_dir, "employee_master"),
                                     read_table(spark, source_dir, "deductions"), annual_limit)


# ---- streaming ------------------------------------------------------------------------
# Each job streams the extracts under `source_dir` until the available input is
# consumed, keeping its checkpoint and tables in a fresh folder under the shared
# checkpoint folder (or `work_dir`), and returns the job's result table.

def _stream_dirs(spark: SparkSession, name: str, work_dir: str | None) -> tuple[str, str]:
    base = work_dir or scratch_path(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def stream_deduction_totals(spark: SparkSession, source_dir: str, work_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    out, ck = _stream_dirs(spark, "stream_deduction_totals", work_dir)
    drain(pipelines.start_deduction_totals(stream_table(spark, source_dir, "deductions", max_files_per_trigger),
                                           out, ck))
    return pipelines.read_deduction_totals(spark, out)


def stream_ytd_hours(spark: SparkSession, source_dir: str, work_dir: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    out, ck = _stream_dirs(spark, "stream_ytd_hours", work_dir)
    drain(pipelines.start_ytd_hours(stream_table(spark, source_dir, "pay_history", max_files_per_trigger), out, ck))
    return pipelines.read_ytd_hours(spark, out)


def stream_dedup_deductions(spark: SparkSession, source_dir: str, work_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    out, ck = _stream_dirs(spark, "stream_dedup_deductions", work_dir)
    drain(pipelines.start_dedup_deductions(stream_table(spark, source_dir, "deductions", max_files_per_trigger),
                                           out, ck))
    return spark.read.schema(DEDUCTIONS).parquet(out)


def stream_late_rows(spark: SparkSession, source_dir: str, work_dir: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    out, ck = _stream_dirs(spark, "stream_late_rows", work_dir)
    drain(pipelines.start_late_rows(stream_table(spark, source_dir, "pay_history", max_files_per_trigger),
                                    stream_table(spark, source_dir, "deductions", max_files_per_trigger),
                                    default_settings(), out, ck))
    return spark.read.parquet(out).select(*quality.LATE_COLUMNS)


def stream_source_validation(spark: SparkSession, source_dir: str, work_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    out, ck = _stream_dirs(spark, "stream_source_validation", work_dir)
    for query in pipelines.start_source_validation(
            stream_table(spark, source_dir, "pay_history", max_files_per_trigger),
            stream_table(spark, source_dir, "deductions", max_files_per_trigger),
            read_table(spark, source_dir, "employee_master"), read_table(spark, source_dir, "deduction_codes"),
            out, ck):
        drain(query)
    return pipelines.read_source_validation(spark, out)


def stream_feed_weekly(spark: SparkSession, source_dir: str, run_date=RUN_DATE, work_dir: str | None = None,
                       max_files_per_trigger: int | None = None, record_type=None, employer_id=None) -> DataFrame:
    out, ck = _stream_dirs(spark, "stream_feed_weekly", work_dir)
    drain(pipelines.start_feed_weekly(stream_table(spark, source_dir, "pay_history", max_files_per_trigger),
                                      stream_table(spark, source_dir, "deductions", max_files_per_trigger),
                                      read_table(spark, source_dir, "employee_master"),
                                      feed_settings(record_type, employer_id), run_date, out, ck))
    return pipelines.read_feed_weekly(spark, out)


def stream_weekly_hours_watermarked(spark: SparkSession, source_dir: str, lateness: str = "14 days",
                                    work_dir: str | None = None, max_files_per_trigger: int | None = None
                                    ) -> DataFrame:
    out, ck = _stream_dirs(spark, "stream_weekly_hours_watermarked", work_dir)
    drain(pipelines.start_weekly_hours_watermarked(
        stream_table(spark, source_dir, "pay_history", max_files_per_trigger), out, ck, lateness))
    return spark.read.parquet(out)


# ---- models ---------------------------------------------------------------------------

def contribution_outlier_model(spark: SparkSession, source_dir: str, train_until=None,
                               threshold: float = 6.0) -> DataFrame:
    return models.contribution_outlier_model(read_table(spark, source_dir, "pay_history"),
                                             read_table(spark, source_dir, "deductions"), default_settings(),
                                             train_until, threshold)


def hours_forecast(spark: SparkSession, source_dir: str, horizon: int = 4,
                   history_weeks: int | None = None, train_until=None) -> DataFrame:
    return models.hours_forecast(read_table(spark, source_dir, "employee_master"),
                                 read_table(spark, source_dir, "pay_history"), default_settings(), horizon,
                                 history_weeks, train_until)
