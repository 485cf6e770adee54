"""Readers for the payroll extracts: Parquet files and JDBC tables.

Every reader applies the declared schema of `payfeed.sources.schemas`, so a
job sees the same column types whatever the source. Filters and column
selections applied later reach the Parquet scan (PushedFilters, ReadSchema).
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payfeed.sources.schemas import SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    """`<dir>/<name>.parquet` (a file or a folder of part files), else `<dir>/<name>`."""
    base = source_dir.rstrip("/")
    candidate = f"{base}/{name}.parquet"
    if "://" in base or os.path.exists(candidate) or not os.path.exists(f"{base}/{name}"):
        return candidate
    return f"{base}/{name}"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one extract with its declared schema (unknown names are read as stored)."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(source_dir, name))


@dataclass(frozen=True)
class Payroll:
    """The three payroll extracts a feed reads."""

    master: DataFrame
    history: DataFrame
    deductions: DataFrame


def read_payroll(spark: SparkSession, source_dir: str) -> Payroll:
    return Payroll(
        master=read_table(spark, source_dir, "employee_master"),
        history=read_table(spark, source_dir, "pay_history"),
        deductions=read_table(spark, source_dir, "deductions"),
    )


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast and order the columns of `df` to the declared schema of `name`.

    Columns the schema declares but the input lacks are added as typed NULLs
    (for instance posting times of an extract that has none)."""
    schema = SCHEMAS[name]
    present = set(df.columns)
    return df.select([
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def read_jdbc_table(spark: SparkSession, url: str, dbtable: str, name: str,
                    columns: dict[str, str] | None = None,
                    partition_column: str | None = None,
                    lower_bound=None, upper_bound=None, num_partitions: int | None = None,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Read a payroll table over JDBC and conform it to the declared schema.

    `columns` maps our column names to the database's (for example
    {"employee_no": "EMPLOYEENO"}). With a numeric or date `partition_column`
    and bounds, Spark issues `num_partitions` parallel range queries instead of
    one; filters on the result are pushed into each query's WHERE clause.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", dbtable)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 8)))
    df = reader.load()
    if columns:
        df = df.select([F.col(src).alias(ours) for ours, src in columns.items()])
    return conform(df, name)
