"""Deduction-code catalogue lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def with_category(deductions: DataFrame, codes: DataFrame) -> DataFrame:
    """Deduction lines with their catalogue category, 'UNKNOWN' when the code is
    missing from the catalogue."""
    catalogue = codes.select("ded_no", F.col("category").alias("catalogue_category"))
    return (deductions.join(catalogue, "ded_no", "left")
            .withColumn("category", F.coalesce(F.col("catalogue_category"), F.lit("UNKNOWN")))
            .drop("catalogue_category"))
