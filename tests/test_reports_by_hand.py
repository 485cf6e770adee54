"""Reports on small tables with results worked out by hand. All people,
numbers and amounts are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from payfeed.plans import deductions as plans, hours, identity, quality
from payfeed.settings import default_settings
from payfeed.sources.readers import conform

RUN, THIS, LAST = dt.date(2021, 8, 16), dt.date(2021, 8, 13), dt.date(2021, 8, 6)
SETTINGS = default_settings()


@pytest.fixture(scope="module")
def master(spark):
    # 2 and 5 share an employee number over companies, and an SSN apart from spaces; 4 is of the ineligible department.
    rows = [(1, 1, 100, "111", 10), (2, 1, 200, "222 ", 10), (3, 1, 300, None, 10), (4, 1, 400, "444", 47), (5, 30, 200, "222", 10)]
    return conform(spark.createDataFrame(rows, "master_id long, company_no int, employee_no long, ssn string, dept_no int"),
                   "employee_master")


def history(spark, rows):
    form = "company_no int, employee_no long, check_date date, reg_hours int, entered_at timestamp"
    full = [(*r, dt.datetime(2021, 8, 14))[:5] for r in rows]
    return conform(spark.createDataFrame(full, form).selectExpr("*", "0 as ovt_hours", "0 as oth_hours"), "pay_history")


def deductions(spark, rows):
    form = "company_no int, employee_no long, check_date date, ded_no int, ded_amount int, entered_at timestamp"
    return conform(spark.createDataFrame([(*r, dt.datetime(2021, 8, 14))[:6] for r in rows], form), "deductions")


def values(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


def test_participation_counts_eligible_paid_masters(spark, master):
    paid = history(spark, [(1, 100, THIS, 40), (1, 200, THIS, 40), (1, 300, THIS, 40), (1, 400, THIS, 40)])
    given = deductions(spark, [(1, 100, THIS, 401, 50), (1, 200, THIS, 401, 20), (1, 200, THIS, 402, -20), (1, 400, THIS, 401, 9),
                               (1, 300, THIS, 410, 5), (30, 200, THIS, 401, 7)])
    rows = plans.participation_rate(master, paid, given, SETTINGS, RUN, RUN)
    assert values(rows, "company_no", "eligible", "participants", "rate") == [(1, 3, 1, 1 / 3)]


def test_stopped_contributors_are_still_paid(spark, master):
    paid = history(spark, [(1, 100, THIS, 40), (1, 200, THIS, 30), (1, 200, THIS, 5), (1, 400, LAST, 40)])
    given = deductions(spark, [(1, 100, LAST, 401, 50), (1, 100, THIS, 401, 50), (1, 200, LAST, 402, 60), (1, 400, LAST, 401, 9)])
    rows = plans.stopped_contributors(master, paid, given, SETTINGS, RUN)
    assert values(rows, "master_id", "prev_amount", "hours") == [(2, 60, 35)]


def test_loan_gaps_skip_reversed_payments(spark):
    day = lambda n: dt.date(2021, 1, 1) + dt.timedelta(n)
    given = deductions(spark, [(1, 100, day(0), 410, 25), (1, 100, day(21), 411, 25), (1, 100, day(30), 410, 25), (1, 100, day(30), 410, -25),
                               (1, 100, day(43), 410, 30), (1, 100, day(43), 411, 1), (99, 100, day(0), 410, 1), (99, 100, day(90), 410, 1)])
    rows = plans.loan_payment_gaps(given, SETTINGS)
    assert values(rows, "employee_no", "gap_start", "gap_end", "days", "amount_after") == [(100, day(21), day(43), 22, 31)]


def test_cross_company_lines_with_and_without_the_same_ssn(spark, master):
    paid = history(spark, [(1, 200, THIS, 40), (1, 200, THIS, 2), (1, 100, THIS, 40)])
    given = deductions(spark, [(30, 200, THIS, 401, 10), (30, 200, THIS, 410, None), (99, 100, THIS, 401, None), (1, 100, THIS, 401, 5),
                               (30, 200, LAST, 401, 3), (99, 100, THIS, 500, 3)])
    rows = quality.cross_company_matches(master, paid, given, SETTINGS)
    assert values(rows, "master_id", "ded_company_no", "lines", "amount", "same_ssn") == [(1, 99, 1, None, False), (2, 30, 2, 10, True)]


def test_eligibility_is_crossed_once(spark):
    paid = history(spark, [(1, 100, LAST, 600), (1, 100, THIS, 400), (1, 200, THIS, 999), (1, 300, LAST, 1000)])
    rows = hours.eligibility_crossings(paid, SETTINGS, dt.date(2021, 8, 9), dt.date(2021, 8, 23))
    assert values(rows, "employee_no", "crossed_run", "hours", "prior_hours") == [
        (100, RUN, 1000, 600), (300, dt.date(2021, 8, 9), 1000, None)]


def test_deferrals_of_one_person_add_up_over_companies(spark, master):
    given = deductions(spark, [(1, 200, LAST, 401, 12000), (30, 200, THIS, 402, 8000), (30, 200, THIS, 403, 5000), (1, 100, THIS, 401, 19500),
                               (1, 200, dt.date(2022, 1, 7), 401, 100), (1, 999, THIS, 401, 50000)])
    rows = identity.excess_deferrals(master, given)
    assert values(rows, "cluster_id", "year", "deferrals", "excess", "reached_on", "companies") == [
        (2, 2021, Decimal(20000), Decimal(500), THIS, [1, 30])]


def test_every_plan_deduction_has_one_outcome(spark, master):
    late = dt.datetime(2021, 8, 17)
    paid = history(spark, [(1, 100, THIS, 40), (1, 100, THIS, 2), (1, 200, THIS, 40, late)])
    given = deductions(spark, [(1, 100, THIS, 401, 50), (1, 100, THIS, 410, None), (1, 100, THIS, 401, 7, late), (1, 200, THIS, 402, 5),
                               (1, 100, dt.date(2021, 8, 15), 401, 3), (1, 999, THIS, 411, 4), (1, 100, THIS, 500, 1)])
    rows = quality.plan_money_reconciliation(master, paid, given, SETTINGS)
    assert values(rows, "outcome", "lines", "contributions", "loans") == [
        ("late", 1, 7, 0), ("no_hours", 1, 5, 0), ("no_master", 1, 0, 4), ("no_run", 1, 3, 0), ("sent", 2, 50, 0)]
    unsent = quality.unsent_deductions(master, paid, given, SETTINGS)
    assert values(unsent, "outcome", "ded_amount") == [("late", 7), ("no_hours", 5), ("no_master", 4), ("no_run", 3)]


def test_activity_after_termination(spark, master):
    gone = conform(master.where("master_id = 1").drop("term_date").selectExpr("*", "date'2021-08-06' as term_date"), "employee_master")
    paid = history(spark, [(1, 100, LAST, 40), (1, 100, THIS, 40), (1, 200, THIS, 40)])
    given = deductions(spark, [(1, 100, THIS, 401, 5), (1, 100, dt.date(2021, 8, 20), 410, None), (1, 100, THIS, 500, 5)])
    rows = quality.terminated_with_activity(gone, paid, given, SETTINGS)
    assert values(rows, "master_id", "history_lines", "deduction_lines", "amount", "last_date") == [(1, 1, 2, 5, dt.date(2021, 8, 20))]
