"""Grouped aggregates. Every one is a `groupBy().agg()` of decomposable
functions, so Spark combines map-side before the shuffle and a hot key (such as
the payroll suspense account) collapses to one row per group before it moves."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payfeed.functions.scalars import line_hours

ROWS_PER_TASK = 1_000_000


def deal(table: DataFrame, rows: int, *keys: str) -> DataFrame:
    """`table` partitioned by `keys`, for work on about `rows` rows.

    With more rows come more partitions, so the memory of one task stays the
    same. What fits one task is left to Spark, which merges small partitions."""
    if rows <= ROWS_PER_TASK:
        return table.repartition(*keys)
    usual = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return table.repartition(max(usual, -(-rows // ROWS_PER_TASK)), *keys)


def agg_hours(history: DataFrame, companies: Iterable[int], lo, hi,
              name: str = "hours") -> DataFrame:
    """Hours per company and employee over check dates lo..hi: the sum of line
    hours skipping lines with a NULL bucket (NULL when all are skipped), and the
    number of lines."""
    return (history
            .where(F.col("company_no").isin(list(companies)) & F.col("check_date").between(F.lit(lo), F.lit(hi)))
            .groupBy("company_no", "employee_no")
            .agg(F.sum(line_hours()).alias(name), F.count(F.lit(1)).alias("lines")))


def agg_deduction_totals(deductions: DataFrame, companies: Iterable[int], codes: Iterable[int],
                         lo, hi) -> DataFrame:
    """Deduction totals per company, employee, check date and code over lo..hi:
    the non-NULL amount sum (NULL when all amounts are NULL) and the line count."""
    return (deductions
            .where(F.col("company_no").isin(list(companies)) & F.col("ded_no").isin(list(codes))
                   & F.col("check_date").between(F.lit(lo), F.lit(hi)))
            .groupBy("company_no", "employee_no", "check_date", "ded_no")
            .agg(F.sum("ded_amount").alias("amount"), F.count(F.lit(1)).alias("lines")))


def agg_ytd_hours(history: DataFrame, calendar, companies: Iterable[int]) -> DataFrame:
    return agg_hours(history, companies, calendar.year_start, calendar.window_end, "ytd_hours")


def agg_trailing_hours(history: DataFrame, calendar, companies: Iterable[int]) -> DataFrame:
    return agg_hours(history, companies, calendar.trailing_start, calendar.window_end, "annual_hours")


def agg_contribution_totals(deductions: DataFrame, calendar, settings) -> DataFrame:
    return agg_deduction_totals(deductions, settings.companies, settings.contribution_codes,
                                calendar.window_start, calendar.window_end)


def agg_loan_totals(deductions: DataFrame, calendar, settings) -> DataFrame:
    return agg_deduction_totals(deductions, settings.companies, settings.loan_codes,
                                calendar.window_start, calendar.window_end)


def code_sum(code_col: Column, codes: Iterable[int], amount: Column) -> Column:
    """Sum of non-NULL amounts of lines whose code is in `codes`, 0 when none."""
    return F.coalesce(F.sum(F.when(code_col.isin(list(codes)), amount)), F.lit(0))
