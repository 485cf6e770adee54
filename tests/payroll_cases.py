"""Hand-worked payroll cases for the weekly feed, run on Monday 2021-08-16
(window 2021-08-10 to 2021-08-14). All people, numbers and amounts are made up
for the tests."""

import datetime as dt
from decimal import Decimal

from payfeed.sources.readers import conform

D = dt.date
CHECK = D(2021, 8, 13)

# master_id: (company_no, employee_no, pay_type)
MASTERS = {
    1: (1, 100, "H"), 2: (1, 200, "H"), 3: (30, 300, "S"), 4: (1, 400, "H"), 5: (1, 500, "H"), 6: (1, 600, "H"),
    7: (30, 600, "H"), 8: (1, 700, "H"), 9: (99, 800, "H"), 10: (1, 900, "H"), 11: (1, 0, "H"), 12: (1, 1000, "H"),
}

# (company_no, employee_no, check_date, reg, ovt, oth)
HISTORY = [
    (1, 100, D(2021, 8, 6), "40", "0", "0"), (1, 100, CHECK, "40", "2", "0"),
    (1, 200, CHECK, "40", "0", "0"),
    (30, 300, CHECK, "0", "0", "0"),
    (1, 400, CHECK, "30", "0", "0"), (1, 400, CHECK, "10", "0", "0"),
    (1, 500, CHECK, "40", "0", "0"),
    (1, 600, CHECK, "40", "0", "0"),
    (30, 600, CHECK, "20", "0", "0"),
    (1, 700, CHECK, "40", "0", "0"),
    (99, 800, CHECK, "40", "0", "0"),
    *[(1, 900, d, "8", "0", "0") for d in (D(2020, 12, 31), D(2021, 8, 9), D(2021, 8, 10), D(2021, 8, 14),
                                           D(2021, 8, 15))],
    (1, 0, CHECK, "40", "0", None),
    (1, 1000, D(2021, 8, 6), "40", "0", "0"), (1, 1000, CHECK, "40", "0", "0"),
]

# (company_no, employee_no, check_date, ded_no, amount)
DEDUCTIONS = [
    (1, 100, D(2021, 8, 6), 401, "50"), (1, 100, CHECK, 401, "50"),
    (1, 200, CHECK, 401, "60"), (1, 200, CHECK, 410, "25"),
    (30, 300, CHECK, 402, "100"),
    (1, 400, CHECK, 401, "20"),
    (1, 500, CHECK, 401, "10"), (1, 500, CHECK, 401, "15"),
    (1, 600, CHECK, 401, "11"),
    (30, 600, CHECK, 401, "22"),
    (1, 700, CHECK, 500, "9"),
    (99, 800, CHECK, 401, "9"),
    *[(1, 900, d, 411, "5") for d in (D(2020, 12, 31), D(2021, 8, 9), D(2021, 8, 10), D(2021, 8, 14),
                                      D(2021, 8, 15))],
    (1, 0, CHECK, 401, "5"),
    (1, 1000, CHECK, 401, "30"),
]

# (master_id, Period) -> (YTDHours, PeriodHours, ContAmount1, LoanPmt1); None is a blank field.
AS_WRITTEN = {
    (1, 20210813): ("82", "42", "50", "0"), (2, 20210813): ("80", "40", "60", "25"),
    (3, 20210813): ("1280", None, "100", "0"), (4, 20210813): ("40", "40", "40", "0"),
    (5, 20210813): ("80", "80", "25", "0"), (6, 20210813): ("80", "80", "33", "0"),
    (7, 20210813): ("40", "40", "33", "0"), (10, 20210810): ("24", "8", "0", "5"),
    (10, 20210814): ("24", "8", "0", "5"), (11, 20210813): ("0", None, "5", "0"),
    (12, 20210813): ("40", "40", "30", "0"),
}
CORRECTED = {
    **AS_WRITTEN,
    (2, 20210813): ("40", "40", "60", "25"), (4, 20210813): ("40", "40", "20", "0"),
    (5, 20210813): ("40", "40", "25", "0"), (6, 20210813): ("40", "40", "11", "0"),
    (7, 20210813): ("20", "20", "22", "0"), (12, 20210813): ("80", "40", "30", "0"),
}


def _dec(v):
    return None if v is None else Decimal(v)


def tables(spark):
    master = spark.createDataFrame(
        [(mid, c, e, f"{mid:09d}", f"Last{mid} ", " First", " Lee", "1 Main St", "", "Town ", "TX", "75001 ", "A",
          D(1980, 1, 1), D(2015, 1, 1), None, None, 10, "RF  ", pay)
         for mid, (c, e, pay) in MASTERS.items()],
        "master_id long, company_no int, employee_no long, ssn string, last_name string, first_name string, "
        "middle_name string, addr1 string, addr2 string, city string, state_code string, zip_code string, "
        "status_code string, birth_date date, hire_date date, term_date date, adj_hire_date date, dept_no int, "
        "empl_type string, pay_type string")
    history = conform(spark.createDataFrame(
        [(c, e, d, _dec(r), _dec(o), _dec(x)) for c, e, d, r, o, x in HISTORY],
        "company_no int, employee_no long, check_date date, reg_hours decimal(9,2), ovt_hours decimal(9,2), "
        "oth_hours decimal(9,2)"), "pay_history")
    deductions = conform(spark.createDataFrame(
        [(c, e, d, k, _dec(a)) for c, e, d, k, a in DEDUCTIONS],
        "company_no int, employee_no long, check_date date, ded_no int, ded_amount decimal(10,2)"), "deductions")
    return conform(master, "employee_master"), history, deductions
