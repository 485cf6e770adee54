"""The weekly retirement-plan feed: one row per master record and check date in
the reporting window, with period and year-to-date hours, contributions and
loan repayments, in the 50-column record layout.

Two fidelity modes:

* as written (default) computes the feed as it has always been delivered. History
  lines are paired with deduction lines by employee number and date *without*
  the company, so for master m and date d with h history lines of total hours
  H and n[c] in-scope deduction lines of code c totalling D[c] (any company):
  ContAmount1 = h (D401 + D402), LoanPmt1 = h (D410 + D411),
  PeriodHours = max over present codes of n[c] H (blank when 0), and
  YTDHours = sum over year-to-date dates of H * sum(n).
* corrected counts each check once per company: amounts are the company's own
  deduction totals, period hours are H, and year-to-date hours sum history alone.

Plan shape (both modes). Pay history and deduction lines are projected to
per-code and per-company measures, unioned and aggregated per check in one
`groupBy`, so Spark combines map-side and only aggregates cross the shuffle;
a hot key such as the suspense account arrives as one row per date. The
per-check rows are then hash-partitioned once by (company, employee): that
partitioning satisfies both the year-to-date window (partitioned by company,
employee and year) and the join with the master header, so neither adds an
exchange. The master side is left to the planner (broadcast when AQE measures
it small, sort-merge otherwise). Year-to-date totals use a RANGE window keyed by
the window end each date first counts toward, which makes one pass serve any
number of run dates (see `feed_rows`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payfeed.functions.calendar import (ReportCalendar, as_date, date_key, reporting_run,
                                        week_ending, weeks_elapsed)
from payfeed.functions.scalars import from_cents, line_hours, salaried_override, to_cents
from payfeed.operators.layout import WEEKLY_LAYOUT, project_constants, weekly_constants
from payfeed.plans.header import header_with_keys
from payfeed.settings import FeedSettings

KEY = ["company_no", "employee_no"]
MEASURES = ["ytd_hours", "period_hours", "cont_amount", "loan_pmt"]
# Columns `feed_rows` carries after the layout, for reports built on the feed.
INTERNAL_COLUMNS = ["history_lines", "matched_lines", "foreign_lines", "pay_type"]


def _range(first_run, last_run, settings: FeedSettings):
    first = ReportCalendar.for_run(first_run, settings)
    last = ReportCalendar.for_run(last_run, settings)
    if first.run_date > last.run_date:
        raise ValueError("first_run is after last_run")
    if first.run_date.weekday() != last.run_date.weekday():
        raise ValueError("first_run and last_run must fall on the same weekday, for instance a Monday")
    return first, last


def _ytd_window(settings: FeedSettings, weekday: int, by: list[str]) -> Window:
    """Year-to-date frame: same company, employee and calendar year, every date
    whose first window end is on or before this row's."""
    order = F.unix_date(week_ending(F.col("check_date"), settings.lag_days, weekday))
    return (Window.partitionBy("company_no", "employee_no", F.year("check_date"), *by)
            .orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow))


def _with_run(df: DataFrame, settings: FeedSettings, weekday: int) -> DataFrame:
    return df.withColumn("run_date", reporting_run(F.col("check_date"), settings.lag_days,
                                                    settings.window_days, weekday=weekday))


def as_written_lines(history: DataFrame, deductions: DataFrame, settings: FeedSettings,
                     lo=None, hi=None, posted_before=None, company_amounts: bool = False) -> DataFrame:
    """History and in-scope deduction lines projected to per-company and per-code
    measure columns and unioned, keyed by (employee_no, check_date). Works on
    batch and streaming inputs; lo..hi optionally bounds the check dates.

    With `posted_before`, every measure column gets a twin suffixed `_sent` that
    counts only lines posted before that instant, so one scan serves both the
    feed as delivered and the feed on current data. With `company_amounts`,
    deductions are also counted and summed per plan company and code
    (`n_<code>_<company>`, `d_<code>_<company>`), which the corrected feed needs."""
    comps, codes = settings.companies, settings.feed_codes
    hist_scope = F.col("company_no").isin(list(comps))
    ded_scope = F.col("ded_no").isin(list(codes))
    if lo is not None:
        in_range = F.col("check_date").between(F.lit(lo), F.lit(hi))
        hist_scope, ded_scope = hist_scope & in_range, ded_scope & in_range
    keep = ["entered_at"] if posted_before is not None else []
    company, code = F.col("company_no"), F.col("ded_no")
    hist = (history.where(hist_scope)
            .select("employee_no", "check_date", *keep,
                    *[F.when(company == c, F.lit(1)).alias(f"h_{c}") for c in comps],
                    *[F.when(company == c, to_cents(line_hours())).alias(f"hh_{c}") for c in comps]))
    ded_measures = [*[F.when(code == k, F.lit(1)).alias(f"n_{k}") for k in codes],
                    *[F.when(code == k, to_cents("ded_amount")).alias(f"d_{k}") for k in codes],
                    *[F.when(company == c, F.lit(1)).alias(f"own_{c}") for c in comps]]
    if company_amounts:
        ded_measures += [F.when((code == k) & (company == c), F.lit(1)).alias(f"n_{k}_{c}")
                         for k in codes for c in comps]
        ded_measures += [F.when((code == k) & (company == c), to_cents("ded_amount")).alias(f"d_{k}_{c}")
                         for k in codes for c in comps]
    ded = deductions.where(ded_scope).select("employee_no", "check_date", *keep, *ded_measures)
    if posted_before is not None:
        sent = F.col("entered_at") < F.lit(posted_before)

        def twins(df: DataFrame) -> DataFrame:
            measures = [c for c in df.columns if c not in ("employee_no", "check_date", "entered_at")]
            return df.withColumns({f"{c}_sent": F.when(sent, F.col(c)) for c in measures}).drop("entered_at")
        hist, ded = twins(hist), twins(ded)
    return hist.unionByName(ded, allowMissingColumns=True)


def aggregate_as_written(lines: DataFrame, settings: FeedSettings) -> DataFrame:
    """One row per (employee_no, check_date): line counts (h_, n_, own_ columns)
    and sums of hours and amounts in hundredths (hh_, d_ columns, 0 when none).
    Counts and sums are decomposable, so batch plans combine map-side and
    streams keep them as state."""
    aggs = []
    for c in lines.columns:
        if c in ("employee_no", "check_date"):
            continue
        if c.startswith(("hh_", "d_")):
            aggs.append(F.coalesce(F.sum(c), F.lit(0)).alias(c))
        else:
            aggs.append(F.count(c).alias(c))
    return lines.groupBy("employee_no", "check_date").agg(*aggs)


def per_company_checks(per_date: DataFrame, settings: FeedSettings) -> DataFrame:
    """Spread per-(employee, date) measures to one row per plan company with
    history lines that date and at least one in-scope deduction line."""
    comps, codes = settings.companies, settings.feed_codes
    per_company = F.inline(F.array(*[
        F.struct(F.lit(c).alias("company_no"), F.col(f"h_{c}").alias("history_lines"),
                 F.col(f"hh_{c}").alias("check_hours"), F.col(f"own_{c}").alias("own_lines"))
        for c in comps]))
    matched = sum((F.col(f"n_{k}") for k in codes), F.lit(0)).cast("long")
    return (per_date
            .select("employee_no", "check_date", *[f"n_{k}" for k in codes], *[f"d_{k}" for k in codes],
                    per_company)
            .withColumn("matched_lines", matched)
            .where((F.col("history_lines") > 0) & (F.col("matched_lines") > 0)))


def checks_in_versions(per_date: DataFrame, settings: FeedSettings, measure_names: dict) -> DataFrame:
    """Per-check measures in several versions, told apart by `version`, from one aggregate.

    `measure_names` maps each version to a function from a measure and a company
    to the column of `per_date` that holds it. A version named "corrected" keeps
    checks without deductions, as its year-to-date hours need them."""
    codes = settings.feed_codes
    rows = F.inline(F.array(*[
        F.struct(F.lit(version).alias("version"), F.lit(c).alias("company_no"),
                 *[F.col(name(f"{source}_{c}", c)).alias(alias) for source, alias in
                   (("h", "history_lines"), ("hh", "check_hours"), ("own", "own_lines"))],
                 *[F.col(name(f"{m}_{k}", c)).alias(f"{m}_{k}") for m in ("n", "d") for k in codes])
        for version, name in measure_names.items() for c in settings.companies]))
    return (per_date.select("employee_no", "check_date", rows)
            .withColumn("matched_lines", _sum_codes("n", codes).cast("long"))
            .where((F.col("history_lines") > 0) & ((F.col("matched_lines") > 0) | (F.col("version") == "corrected"))))


def sent_and_current_checks(history: DataFrame, deductions: DataFrame, settings: FeedSettings,
                            lo, hi, posted_before) -> DataFrame:
    """As-written checks in the versions `sent`, of lines posted before an instant, and `current`."""
    per_date = aggregate_as_written(as_written_lines(history, deductions, settings, lo, hi, posted_before), settings)
    return checks_in_versions(per_date, settings, {"sent": lambda m, c: f"{m}_sent", "current": lambda m, c: m})


def written_and_corrected_checks(history: DataFrame, deductions: DataFrame, settings: FeedSettings,
                                 lo, hi) -> DataFrame:
    """Checks in the versions `written` and `corrected`; the latter counts a company's own deductions only."""
    per_date = aggregate_as_written(as_written_lines(history, deductions, settings, lo, hi, company_amounts=True), settings)
    return checks_in_versions(per_date, settings, {
        "written": lambda m, c: m, "corrected": lambda m, c: f"{m}_{c}" if m[:2] in ("n_", "d_") else m})


def compare_versions(master: DataFrame, checks: DataFrame, settings: FeedSettings, run_date,
                     versions: tuple[str, str]) -> DataFrame:
    """One row per (master_id, Period) that either version of `checks` reports:
    each version's four measures and whether it has the row, and the first
    version's line counts. Both versions share one partitioning and one master join."""
    measures = feed_measures(None, None, settings, run_date, run_date, F.col("version") == "corrected", checks, ["version"])
    of = lambda version, value: F.max(F.when(F.col("version") == version, value))
    wide = measures.groupBy(*KEY, "check_date", "run_date").agg(
        *[of(v, F.col(c)).alias(f"{v}_{c}") for v in versions for c in MEASURES],
        *[F.coalesce(of(v, F.lit(True)), F.lit(False)).alias(f"{v}_exists") for v in versions],
        *[of(versions[0], F.col(c)).alias(c) for c in ("history_lines", "matched_lines", "foreign_lines")])
    weeks = weeks_elapsed(F.col("run_date"), settings.lag_days)
    ytd = lambda v: F.when(F.col(f"{v}_exists"), salaried_override(
        "pay_type", f"{v}_ytd_hours", weeks, settings.salaried_pay_type, settings.weekly_hours)).cast("decimal(18,2)")
    people = header_with_keys(master, settings).select(*KEY, "master_id", "pay_type")
    return wide.join(people, KEY).withColumns({f"{v}_ytd_hours": ytd(v) for v in versions}).withColumn(
        "Period", date_key(F.col("check_date"))).drop(*KEY, "check_date", "run_date", "pay_type")


def checks_as_written(history: DataFrame, deductions: DataFrame, settings: FeedSettings,
                      lo, hi) -> DataFrame:
    """Per (company, employee, check date) for lo..hi, the as-written join measures:
    history_lines (h), check_hours (H), n_<code> and d_<code> for each feed code,
    own_lines (deduction lines of the same company) and matched_lines (sum of n).
    Rows exist where h >= 1 and matched_lines >= 1."""
    lines = as_written_lines(history, deductions, settings, lo, hi)
    return per_company_checks(aggregate_as_written(lines, settings), settings)


def checks_corrected(history: DataFrame, deductions: DataFrame, settings: FeedSettings,
                     lo, hi, window_lo) -> DataFrame:
    """Per (company, employee, check date) with history in lo..hi: history_lines,
    check_hours, and the company's own n_<code>/d_<code> for dates from window_lo
    (hours and amounts in hundredths)."""
    comps, codes = settings.companies, settings.feed_codes
    hist = (history
            .where(F.col("company_no").isin(list(comps)) & F.col("check_date").between(F.lit(lo), F.lit(hi)))
            .select(*KEY, "check_date", F.lit(1).alias("h"), to_cents(line_hours()).alias("hh")))
    ded = (deductions
           .where(F.col("company_no").isin(list(comps)) & F.col("ded_no").isin(list(codes))
                  & F.col("check_date").between(F.lit(window_lo), F.lit(hi)))
           .select(*KEY, "check_date",
                   *[F.when(F.col("ded_no") == k, F.lit(1)).alias(f"n_{k}") for k in codes],
                   *[F.when(F.col("ded_no") == k, to_cents("ded_amount")).alias(f"d_{k}") for k in codes]))
    matched = sum((F.col(f"n_{k}") for k in codes), F.lit(0)).cast("long")
    return (hist.unionByName(ded, allowMissingColumns=True)
            .groupBy(*KEY, "check_date")
            .agg(F.count("h").alias("history_lines"),
                 F.coalesce(F.sum("hh"), F.lit(0)).alias("check_hours"),
                 *[F.count(f"n_{k}").alias(f"n_{k}") for k in codes],
                 *[F.coalesce(F.sum(f"d_{k}"), F.lit(0)).alias(f"d_{k}") for k in codes])
            .withColumn("matched_lines", matched)
            .where(F.col("history_lines") > 0))


def _sum_codes(prefix: str, codes) -> Column:
    return sum((F.col(f"{prefix}_{k}") for k in codes), F.lit(0))


def feed_measures(history: DataFrame, deductions: DataFrame, settings: FeedSettings,
                  first_run, last_run, corrected: bool | Column = False, checks: DataFrame | None = None,
                  by: list[str] | None = None) -> DataFrame:
    """Per (company, employee, check date) reported by a run in first_run..last_run:
    run_date, history_lines, matched_lines, foreign_lines, period_hours,
    ytd_hours (before the salaried override), cont_amount and loan_pmt.

    `checks` may carry precomputed per-check measures of the chosen mode (for
    instance kept current by a stream); the date range is then applied to them.
    Checks in several versions are told apart by the columns `by`, and `corrected`
    may then be a condition on them."""
    first, last = _range(first_run, last_run, settings)
    lo, hi, weekday = first.year_start, last.window_end, first.run_date.weekday()
    cont, loan = settings.contribution_codes, settings.loan_codes
    if checks is not None:
        checks = checks.where(F.col("check_date").between(F.lit(lo), F.lit(hi)))
    elif corrected:
        checks = checks_corrected(history, deductions, settings, lo, hi, first.window_start)
    else:
        checks = checks_as_written(history, deductions, settings, lo, hi)

    def choose(fixed: Column, written: Column) -> Column:
        if isinstance(corrected, bool):
            return fixed if corrected else written
        return F.when(corrected, fixed).otherwise(written)

    hours, matched = F.col("check_hours"), F.col("matched_lines")
    ytd_term = choose(hours, hours * matched)
    most = F.greatest(*[F.when(F.col(f"n_{k}") > 0, F.col(f"n_{k}") * hours) for k in settings.feed_codes])
    period = F.nullif(choose(hours, most), F.lit(0))
    money = choose(F.lit(1), F.col("history_lines"))
    keep = choose(matched > 0, F.lit(True))
    own = matched if corrected is True else F.col("own_lines")
    rows = (_with_run(checks, settings, weekday)
            .repartition(*KEY)
            .withColumn("ytd_hours", F.sum(ytd_term).over(_ytd_window(settings, weekday, by or [])))
            .where(F.col("run_date").between(F.lit(first.run_date), F.lit(last.run_date)) & keep))
    return rows.select(
        *KEY, *(by or []), "check_date", "run_date", "history_lines", "matched_lines",
        (F.col("matched_lines") - own).alias("foreign_lines"),
        from_cents(period).alias("period_hours"), from_cents("ytd_hours").alias("ytd_hours"),
        from_cents(money * _sum_codes("d", cont)).alias("cont_amount"),
        from_cents(money * _sum_codes("d", loan)).alias("loan_pmt"))


def feed_rows(master: DataFrame, history: DataFrame | None, deductions: DataFrame | None,
              settings: FeedSettings, first_run, last_run, corrected: bool = False,
              checks: DataFrame | None = None) -> DataFrame:
    """Feed rows for every weekly run from first_run to last_run, with `RunDate` and
    the internal `master_id` ahead of the 50 layout columns.

    Each check date is reported by at most one run (the windows of consecutive
    weeks do not overlap), so the rows of all runs come from one pass; a row's
    values never depend on the other runs of the range.
    """
    measures = feed_measures(history, deductions, settings, first_run, last_run, corrected, checks)
    header = header_with_keys(master, settings, ssn="text" if corrected else "number")
    joined = measures.join(header, KEY, "inner")
    ytd = salaried_override("pay_type", "ytd_hours", weeks_elapsed(F.col("run_date"), settings.lag_days),
                            settings.salaried_pay_type, settings.weekly_hours)
    out = joined.select(
        F.col("run_date").alias("RunDate"), "master_id",
        *[c for c in header.columns if c not in ("company_no", "employee_no", "pay_type", "master_id")],
        date_key(F.col("check_date")).alias("Period"),
        ytd.alias("YTDHours"), F.col("period_hours").alias("PeriodHours"),
        F.col("cont_amount").alias("ContAmount1"), F.col("loan_pmt").alias("LoanPmt1"),
        *INTERNAL_COLUMNS)
    out = project_constants(out, weekly_constants(settings.source_code))
    layout = corrected_layout() if corrected else WEEKLY_LAYOUT
    return out.select(F.col("RunDate"), F.col("master_id"),
                      *[F.col(n).cast(t).alias(n) for n, t in layout],
                      *INTERNAL_COLUMNS)


def corrected_layout():
    """The weekly layout with SSN kept as trimmed text."""
    return [(n, T.StringType() if n == "SSN" else t) for n, t in WEEKLY_LAYOUT]


def feed_weekly(master: DataFrame, history: DataFrame, deductions: DataFrame, settings: FeedSettings,
                run_date, corrected: bool = False) -> DataFrame:
    """The 50-column weekly feed for one run date, usually a Monday."""
    run = as_date(run_date)
    rows = feed_rows(master, history, deductions, settings, run, run, corrected)
    return rows.select(*[n for n, _ in WEEKLY_LAYOUT])


def feed_weekly_keyed(master: DataFrame, history: DataFrame, deductions: DataFrame,
                      settings: FeedSettings, run_date, corrected: bool = False) -> DataFrame:
    """The weekly feed with its internal master_id kept (for comparisons)."""
    run = as_date(run_date)
    rows = feed_rows(master, history, deductions, settings, run, run, corrected)
    return rows.drop("RunDate", *INTERNAL_COLUMNS)


def feed_backfill(master: DataFrame, history: DataFrame, deductions: DataFrame, settings: FeedSettings,
                  first_run, last_run, corrected: bool = False) -> DataFrame:
    """`RunDate` plus the 50 columns for every week from first_run to last_run."""
    rows = feed_rows(master, history, deductions, settings, first_run, last_run, corrected)
    return rows.select("RunDate", *[n for n, _ in WEEKLY_LAYOUT])

