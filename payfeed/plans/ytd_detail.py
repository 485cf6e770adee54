"""The year-to-date detail feed: every year-to-date pay history line of plan
employees that have both a contribution and a loan repayment in the window,
repeated once per (contribution group, loan group) pair, with year-to-date and
trailing-year hour totals.

Groups are per (date, code) inside the five-day window, so an employee has at
most window_days x codes of each and the fan-out per line is bounded by the
calendar, not by the data. The groups are joined to each other first (small,
per employee) and then to the history lines, all on (company, employee).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payfeed.functions.calendar import ReportCalendar, date_key
from payfeed.functions.scalars import from_cents, line_hours, to_cents
from payfeed.operators.aggregates import agg_deduction_totals
from payfeed.plans.header import header_with_keys
from payfeed.settings import FeedSettings

EMPLOYEE_KEY = ["company_no", "employee_no"]
MONEY = T.DecimalType(18, 2)
AMOUNT = T.DecimalType(10, 2)

YTD_DETAIL_LAYOUT: list[tuple[str, T.DataType]] = [
    ("MASTER_ID", T.LongType()), ("RECORD_TYPE", T.StringType()), ("EMPLOYERID", T.IntegerType()),
    ("CYCLE", T.IntegerType()), ("PERIOD", T.IntegerType()), ("SSN", T.StringType()),
    ("LOCATION_CODE", T.IntegerType()), ("LAST_NAME", T.StringType()), ("FIRST_NAME", T.StringType()),
    ("MI", T.StringType()), ("ADDR1", T.StringType()), ("ADDR2", T.StringType()), ("CITY", T.StringType()),
    ("STATE", T.StringType()), ("ZIP", T.StringType()), ("ZIP2", T.StringType()),
    ("EMPLOYEE_STATUS_CODE", T.StringType()), ("BIRTHDATE", T.IntegerType()), ("HIREDATE", T.IntegerType()),
    ("TERMDATE", T.IntegerType()), ("ADJHIREDATE", T.IntegerType()),
    ("YTDHOURS", MONEY), ("PERIODHOURS", MONEY), ("ANNUALHOURS", MONEY),
    ("SOURCECODE1", T.StringType()), ("CONTAMOUNT1", AMOUNT),
    ("SOURCECODE2", T.StringType()), ("CONTAMOUNT2", T.StringType()),
    ("SOURCECODE3", T.StringType()), ("CONTAMOUNT3", T.StringType()),
    ("SOURCECODE4", T.StringType()), ("CONTAMOUNT4", T.StringType()),
    ("SOURCECODE5", T.StringType()), ("CONTAMOUNT5", T.StringType()),
    ("SOURCECODE6", T.StringType()), ("CONTAMOUNT6", T.StringType()),
    ("LOANNUMBER1", T.StringType()), ("LOANPMT1", AMOUNT),
    ("LOANNUMBER2", T.StringType()), ("LOANPMT2", T.StringType()),
    ("LOANNUMBER3", T.StringType()), ("LOANPMT3", T.StringType()),
    ("LOANNUMBER4", T.StringType()), ("LOANPMT4", T.StringType()),
    ("LOANNUMBER5", T.StringType()), ("LOANPMT5", T.StringType()),
    ("LOANNUMBER6", T.StringType()), ("LOANPMT6", T.StringType()),
    ("EMPLOYEENO", T.LongType()),
]

_HEADER_RENAMES = {
    "master_id": "MASTER_ID", "RecordType": "RECORD_TYPE", "EmployerID": "EMPLOYERID",
    "PayrollCycle": "CYCLE", "SSN": "SSN", "LocationCode": "LOCATION_CODE", "LastName": "LAST_NAME",
    "FirstName": "FIRST_NAME", "MI": "MI", "Addr1": "ADDR1", "Addr2": "ADDR2", "City": "CITY",
    "State": "STATE", "Zip": "ZIP", "EmployeeStatusCode": "EMPLOYEE_STATUS_CODE", "BirthDate": "BIRTHDATE",
    "HireDate": "HIREDATE", "TermDate": "TERMDATE", "AdjHireDate": "ADJHIREDATE", "EmployeeNo": "EMPLOYEENO",
}


def group_pairs(deductions: DataFrame, cal: ReportCalendar, settings: FeedSettings) -> DataFrame:
    """Every contribution total of an employee in the window with every loan total, at most window_days x codes of each."""
    totals = agg_deduction_totals(deductions, settings.companies, settings.feed_codes, cal.window_start, cal.window_end)
    amounts = lambda codes: F.collect_list(F.when(F.col("ded_no").isin(list(codes)), F.struct("amount")))
    return (totals.groupBy(*EMPLOYEE_KEY)
            .agg(amounts(settings.contribution_codes).alias("cont"), amounts(settings.loan_codes).alias("loan"))
            .select(*EMPLOYEE_KEY, "loan", F.inline("cont").alias("cont_amount"))
            .select(*EMPLOYEE_KEY, "cont_amount", F.inline("loan").alias("loan_pmt")))


def feed_ytd_detail(master: DataFrame, history: DataFrame, deductions: DataFrame, settings: FeedSettings,
                    run_date) -> DataFrame:
    cal = ReportCalendar.for_run(run_date, settings)
    comps = settings.companies
    # The year-to-date range lies inside the trailing year, so one aggregate gives both totals.
    hours, in_ytd = to_cents(line_hours()), F.col("check_date") >= F.lit(cal.year_start)
    totals = (history
              .where(F.col("company_no").isin(list(comps))
                     & F.col("check_date").between(F.lit(cal.trailing_start), F.lit(cal.window_end)))
              .groupBy(*EMPLOYEE_KEY)
              .agg(from_cents(F.sum(F.when(in_ytd, hours))).alias("ytd_hours"), from_cents(F.sum(hours)).alias("annual_hours")))
    lines = (history
             .where(F.col("company_no").isin(list(comps))
                    & F.col("check_date").between(F.lit(cal.year_start), F.lit(cal.window_end)))
             .select(*EMPLOYEE_KEY, "check_date", line_hours().alias("period_hours")))
    # The selective side first: only employees with both a contribution and a
    # loan group in the window, with their totals and header. The year-to-date
    # lines then meet one small side, which AQE can broadcast when it measures
    # it small.
    per_employee = (group_pairs(deductions, cal, settings).join(totals, EMPLOYEE_KEY)
                    .join(header_with_keys(master, settings, ssn="raw"), EMPLOYEE_KEY))
    rows = lines.join(per_employee, EMPLOYEE_KEY, "inner")
    values = {_HEADER_RENAMES[c]: F.col(c) for c in _HEADER_RENAMES}
    values.update({
        "PERIOD": date_key(F.col("check_date")),
        "YTDHOURS": F.col("ytd_hours"), "PERIODHOURS": F.col("period_hours"),
        "ANNUALHOURS": F.col("annual_hours"), "SOURCECODE1": F.lit(settings.source_code),
        "CONTAMOUNT1": F.col("cont_amount"), "LOANPMT1": F.col("loan_pmt"),
    })
    return rows.select([(values[n] if n in values else F.lit("")).cast(t).alias(n)
                        for n, t in YTD_DETAIL_LAYOUT])
