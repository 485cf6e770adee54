"""Declared schemas of the payroll extracts.

Reading with a declared schema keeps types fixed from run to run instead of
inferring them from whatever the extract happens to hold.
"""

from pyspark.sql import types as T

EMPLOYEE_MASTER = T.StructType([
    T.StructField("master_id", T.LongType(), False),
    T.StructField("company_no", T.IntegerType(), False),
    T.StructField("employee_no", T.LongType(), False),
    T.StructField("ssn", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("middle_name", T.StringType()),
    T.StructField("addr1", T.StringType()),
    T.StructField("addr2", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state_code", T.StringType()),
    T.StructField("zip_code", T.StringType()),
    T.StructField("status_code", T.StringType()),
    T.StructField("birth_date", T.DateType()),
    T.StructField("hire_date", T.DateType()),
    T.StructField("term_date", T.DateType()),
    T.StructField("adj_hire_date", T.DateType()),
    T.StructField("dept_no", T.IntegerType()),
    T.StructField("empl_type", T.StringType()),
    T.StructField("pay_type", T.StringType()),
])

PAY_HISTORY = T.StructType([
    T.StructField("company_no", T.IntegerType(), False),
    T.StructField("employee_no", T.LongType(), False),
    T.StructField("check_date", T.DateType(), False),
    T.StructField("reg_hours", T.DecimalType(9, 2)),
    T.StructField("ovt_hours", T.DecimalType(9, 2)),
    T.StructField("oth_hours", T.DecimalType(9, 2)),
    T.StructField("entered_at", T.TimestampType(), False),
])

DEDUCTIONS = T.StructType([
    T.StructField("company_no", T.IntegerType(), False),
    T.StructField("employee_no", T.LongType(), False),
    T.StructField("check_date", T.DateType(), False),
    T.StructField("ded_no", T.IntegerType(), False),
    T.StructField("ded_amount", T.DecimalType(10, 2)),
    T.StructField("entered_at", T.TimestampType(), False),
])

DEDUCTION_CODES = T.StructType([
    T.StructField("ded_no", T.IntegerType(), False),
    T.StructField("description", T.StringType(), False),
    T.StructField("category", T.StringType(), False),
    T.StructField("pre_tax", T.BooleanType()),
])

SCHEMAS = {
    "employee_master": EMPLOYEE_MASTER,
    "pay_history": PAY_HISTORY,
    "deductions": DEDUCTIONS,
    "deduction_codes": DEDUCTION_CODES,
}
