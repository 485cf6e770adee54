"""Row filters on raw columns, which Catalyst can push into the Parquet scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_posted_before(df: DataFrame, cutoff, column: str = "entered_at") -> DataFrame:
    """Lines posted strictly before `cutoff` (a timezone-aware datetime)."""
    return df.where(F.col(column) < F.lit(cutoff))
