"""Record layouts of the feeds and the projections that produce them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

# The weekly feed's 50 columns, in file order, with their types.
WEEKLY_LAYOUT: list[tuple[str, T.DataType]] = [
    ("RecordType", T.StringType()), ("EmployerID", T.IntegerType()), ("PayrollCycle", T.IntegerType()),
    ("Period", T.IntegerType()), ("SSN", T.IntegerType()), ("LocationCode", T.IntegerType()),
    ("LastName", T.StringType()), ("FirstName", T.StringType()), ("MI", T.StringType()),
    ("Addr1", T.StringType()), ("Addr2", T.StringType()), ("City", T.StringType()),
    ("State", T.StringType()), ("Zip", T.StringType()), ("Zip2", T.StringType()),
    ("EmployeeStatusCode", T.StringType()), ("BirthDate", T.IntegerType()), ("HireDate", T.IntegerType()),
    ("TermDate", T.IntegerType()), ("AdjHireDate", T.IntegerType()),
    ("YTDHours", MONEY), ("PeriodHours", MONEY), ("AnnHours", T.StringType()),
    ("SourceCode1", T.StringType()), ("ContAmount1", MONEY),
    ("SourceCode2", T.StringType()), ("ContAmount2", T.StringType()),
    ("SourceCode3", T.StringType()), ("ContAmount3", T.StringType()),
    ("SourceCode4", T.StringType()), ("ContAmount4", T.StringType()),
    ("SourceCode5", T.StringType()), ("ContAmount5", T.StringType()),
    ("SourceCode6", T.StringType()), ("ContAmount6", T.StringType()),
    ("LoanNumber1", T.StringType()), ("LoanPmt1", MONEY),
    ("LoanNumber2", T.StringType()), ("LoanPmt2", T.StringType()),
    ("LoanNumber3", T.StringType()), ("LoanPmt3", T.StringType()),
    ("LoanNumber4", T.StringType()), ("LoanPmt4", T.StringType()),
    ("LoanNumber5", T.StringType()), ("LoanPmt5", T.StringType()),
    ("LoanNumber6", T.StringType()), ("LoanPmt6", T.StringType()),
    ("Reserved", T.StringType()), ("EmpEligibility", T.StringType()), ("EmployeeNo", T.LongType()),
]
WEEKLY_COLUMNS = [name for name, _ in WEEKLY_LAYOUT]
# Feed columns that are always blank in the weekly layout.
WEEKLY_BLANKS = [name for name, t in WEEKLY_LAYOUT
                 if isinstance(t, T.StringType) and (
                     name in ("Zip2", "AnnHours", "Reserved") or name.startswith(("SourceCode", "ContAmount",
                                                                                  "LoanNumber", "LoanPmt")))
                 and name != "SourceCode1"]

WEEKLY_SCHEMA = T.StructType([T.StructField(n, t) for n, t in WEEKLY_LAYOUT])


def project_constants(df: DataFrame, constants: dict[str, object], types: dict[str, T.DataType] | None = None
                      ) -> DataFrame:
    """Add literal columns in one projection; a None value becomes a typed NULL."""
    types = types or {}
    return df.withColumns({
        name: F.lit(value).cast(types.get(name, T.StringType())) for name, value in constants.items()
    })


def project_drop(df: DataFrame, names) -> DataFrame:
    return df.drop(*names)


def weekly_constants(source_code: str) -> dict[str, object]:
    """The literal columns of the weekly layout: SourceCode1 and the blank slots."""
    out: dict[str, object] = {name: None for name in WEEKLY_BLANKS}
    out["SourceCode1"] = source_code
    return out
