"""The feed's per-employee header: identifiers, cleaned names and address, mapped
status, dates as yyyyMMdd integers and plan eligibility."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payfeed.functions.calendar import date_key
from payfeed.functions.scalars import (code_map, eligibility, guarded_constant, ssn_number,
                                       str_initial, str_trim)
from payfeed.settings import FeedSettings

HEADER_COLUMNS = [
    "master_id", "RecordType", "EmployerID", "PayrollCycle", "SSN", "LocationCode", "LastName", "FirstName",
    "MI", "Addr1", "Addr2", "City", "State", "Zip", "EmployeeStatusCode", "BirthDate", "HireDate",
    "TermDate", "AdjHireDate", "EmpEligibility", "EmployeeNo",
]


def plan_masters(master: DataFrame, settings: FeedSettings) -> DataFrame:
    """Master rows of the plan companies."""
    return master.where(F.col("company_no").isin(list(settings.companies)))


def header_columns(settings: FeedSettings, ssn: str = "number") -> list:
    """Header expressions over an employee_master row, in header order.

    `ssn` is "number" (integer, leading zeros lost), "text" (outer spaces
    removed) or "raw" (as stored)."""
    emp = F.col("employee_no")
    return [
        F.col("master_id"),
        guarded_constant(emp, settings.record_type).cast("string").alias("RecordType"),
        guarded_constant(emp, settings.employer_id).cast("int").alias("EmployerID"),
        guarded_constant(emp, settings.payroll_cycle).cast("int").alias("PayrollCycle"),
        {"number": ssn_number("ssn"), "text": str_trim("ssn"), "raw": F.col("ssn")}[ssn].alias("SSN"),
        code_map("company_no", settings.locations).cast("int").alias("LocationCode"),
        str_trim("last_name").alias("LastName"),
        str_trim("first_name").alias("FirstName"),
        str_initial("middle_name").alias("MI"),
        str_trim("addr1").alias("Addr1"),
        str_trim("addr2").alias("Addr2"),
        str_trim("city").alias("City"),
        F.col("state_code").alias("State"),
        str_trim("zip_code").alias("Zip"),
        code_map("status_code", settings.status_map).cast("string").alias("EmployeeStatusCode"),
        date_key(F.col("birth_date")).alias("BirthDate"),
        date_key(F.col("hire_date")).alias("HireDate"),
        date_key(F.col("term_date")).alias("TermDate"),
        date_key(F.col("adj_hire_date")).alias("AdjHireDate"),
        eligibility("dept_no", "empl_type", settings.ineligible_dept,
                    settings.ineligible_type_suffix).alias("EmpEligibility"),
        emp.alias("EmployeeNo"),
    ]


def employee_header(master: DataFrame, settings: FeedSettings) -> DataFrame:
    """One header row per master record of a plan company."""
    return plan_masters(master, settings).select(*header_columns(settings))


def header_with_keys(master: DataFrame, settings: FeedSettings, ssn: str = "number") -> DataFrame:
    """Header columns plus the join keys and pay type the feeds need."""
    return plan_masters(master, settings).select(
        F.col("company_no"), F.col("employee_no"), F.col("pay_type"),
        *header_columns(settings, ssn))
