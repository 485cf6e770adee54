"""Column helpers for the feed's scalar rules.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---- text ---------------------------------------------------------------------

def str_trim(c) -> Column:
    """Leading and trailing spaces removed (other characters are kept)."""
    return F.trim(col(c))


def str_initial(c) -> Column:
    """First character of the trimmed text; '' for blank text, NULL for NULL."""
    return F.substring(F.trim(col(c)), 1, 1)


def str_suffix(c, width: int = 4) -> Column:
    """Last character of the trimmed first `width` characters."""
    trimmed = F.trim(F.substring(col(c), 1, width))
    return F.when(F.length(trimmed) > 0, F.substring(trimmed, -1, 1)).otherwise(F.lit(""))


def ssn_number(c) -> Column:
    """SSN text as an integer: outer spaces ignored, leading zeros lost, NULL when
    the text is not all digits or does not fit an int."""
    t = F.trim(col(c))
    return F.when(t.rlike("^[0-9]+$"), t.try_cast("int"))


# ---- numbers -------------------------------------------------------------------

def line_hours(reg="reg_hours", ovt="ovt_hours", oth="oth_hours") -> Column:
    """Regular + overtime + other hours of one line; NULL if any bucket is NULL."""
    return col(reg) + col(ovt) + col(oth)


def to_cents(c) -> Column:
    """A two-decimal amount or hour value as an exact whole number of hundredths.

    Sums of decimal(10,2) values are decimal(20,2), wider than 18 digits, so
    Spark would add them with BigDecimal; summing longs stays on the fast path."""
    return (col(c) * 100).cast("long")


def from_cents(c, precision: int = 18) -> Column:
    """Hundredths back to a two-decimal value."""
    return (col(c).cast("decimal(38,0)") / F.lit(100)).cast(f"decimal({precision},2)")


def sum_cents(c, precision: int = 20) -> Column:
    """Sum of a two-decimal column computed in exact hundredths (long arithmetic);
    NULL when nothing contributes, like `sum`."""
    return from_cents(F.sum(to_cents(c)), precision)


def sum_or_blank(c, window=None) -> Column:
    """Sum that is NULL (printed blank) when it is zero or nothing contributes;
    over `window` when given, else as a grouped aggregate."""
    total = F.sum(col(c)) if window is None else F.sum(col(c)).over(window)
    return F.nullif(total, F.lit(0))


def max_or_blank(c, window=None) -> Column:
    """Maximum that is NULL (printed blank) when it is zero; over `window` when
    given, else as a grouped aggregate."""
    top = F.max(col(c)) if window is None else F.max(col(c)).over(window)
    return F.nullif(top, F.lit(0))


# ---- CASE rules ------------------------------------------------------------------

def guarded_constant(employee_no, value) -> Column:
    """A constant sent only for real employees (number > 0); NULL otherwise."""
    return F.when(col(employee_no) > 0, F.lit(value))


def code_map(c, mapping: Iterable[tuple]) -> Column:
    """Chained equality mapping; unmapped values give NULL."""
    expr = None
    for key, value in mapping:
        expr = (F.when(col(c) == F.lit(key), F.lit(value)) if expr is None
                else expr.when(col(c) == F.lit(key), F.lit(value)))
    return expr


def eligibility(dept, empl_type, ineligible_dept: int = 47, suffix: str = "P") -> Column:
    """'N' for the ineligible department or a part-time employee type, else 'Y'
    (NULL inputs included)."""
    return (F.when(col(dept) == ineligible_dept, F.lit("N"))
            .when(str_suffix(empl_type) == suffix, F.lit("N"))
            .otherwise(F.lit("Y")))


def salaried_override(pay_type, hours, weeks, salaried: str = "S", weekly_hours: int = 40) -> Column:
    """Flat weeks x weekly hours for salaried employees, otherwise the hours."""
    return F.when(col(pay_type) == salaried, col(weeks) * weekly_hours).otherwise(col(hours))


# ---- CSV text --------------------------------------------------------------------

def csv_field(c, text: bool) -> Column:
    """One CSV field: NULL prints empty; text containing a comma, a quote, CR or LF
    is quoted with inner quotes doubled; other values print as they are."""
    s = col(c).cast("string")
    if text:
        s = F.when(s.rlike('[,"\r\n]'), F.concat(F.lit('"'), F.replace(s, F.lit('"'), F.lit('""')), F.lit('"'))
                   ).otherwise(s)
    return F.coalesce(s, F.lit(""))
