"""Streaming jobs over pay history and deduction lines as they are posted.

Each `start_*` function starts the streaming queries of one job on streaming
DataFrames (see `payfeed.streaming.core.stream_table`) and returns them; each
`read_*` function reads the job's current result table. Results do not depend
on arrival order or batching: aggregates are decomposable and keep every key in
state (no watermark eviction, because late postings must still count), and
per-line outputs are appended once through file sinks. State lives in the
checkpoint folder (RocksDB state store recommended, see `payfeed.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from payfeed.functions.calendar import ReportCalendar, as_date, utc_date, utc_midnight
from payfeed.functions.scalars import line_hours
from payfeed.operators.layout import WEEKLY_COLUMNS
from payfeed.plans import quality
from payfeed.plans.weekly_feed import aggregate_as_written, as_written_lines, feed_rows, per_company_checks
from payfeed.settings import FeedSettings
from payfeed.streaming.core import changelog_writer, read_changelog, start

KEY = ["company_no", "employee_no"]


# ---- deduction totals ------------------------------------------------------------

DEDUCTION_TOTAL_KEYS = ["company_no", "employee_no", "check_date", "ded_no"]


def start_deduction_totals(deductions: DataFrame, out: str, checkpoint: str, available_now: bool = True
                           ) -> StreamingQuery:
    totals = (deductions.groupBy(*DEDUCTION_TOTAL_KEYS)
              .agg(F.count(F.lit(1)).alias("lines"), F.sum("ded_amount").cast("decimal(20,2)").alias("amount"),
                   F.max("entered_at").alias("last_entered")))
    return start(totals, checkpoint, foreach_batch=changelog_writer(out, DEDUCTION_TOTAL_KEYS),
                 output_mode="update", available_now=available_now)


def read_deduction_totals(spark: SparkSession, out: str) -> DataFrame:
    return read_changelog(spark, out, DEDUCTION_TOTAL_KEYS).select(*DEDUCTION_TOTAL_KEYS, "lines", "amount",
                                                                   "last_entered")


# ---- year-to-date hours -----------------------------------------------------------

YTD_KEYS = ["company_no", "employee_no", "year"]


def start_ytd_hours(history: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    hours = line_hours()
    totals = (history.withColumn("year", F.year("check_date"))
              .groupBy(*YTD_KEYS)
              .agg(F.coalesce(F.sum(hours), F.lit(0)).cast("decimal(20,2)").alias("hours"),
                   F.count(F.lit(1)).alias("lines"), F.count(F.when(hours.isNull(), F.lit(1))).alias("null_lines")))
    return start(totals, checkpoint, foreach_batch=changelog_writer(out, YTD_KEYS), output_mode="update",
                 available_now=available_now)


def read_ytd_hours(spark: SparkSession, out: str) -> DataFrame:
    return read_changelog(spark, out, YTD_KEYS).select(*YTD_KEYS, "hours", "lines", "null_lines")


# ---- exact-repeat removal -----------------------------------------------------------

def start_dedup_deductions(deductions: DataFrame, out: str, checkpoint: str, available_now: bool = True
                           ) -> StreamingQuery:
    """Append each distinct deduction line once; repeats arriving at any later
    time are dropped (the seen rows stay in state)."""
    return start(deductions.dropDuplicates(deductions.columns), checkpoint, path=out, available_now=available_now)


# ---- late postings -------------------------------------------------------------------

def start_late_rows(history: DataFrame, deductions: DataFrame, settings: FeedSettings, out: str,
                    checkpoint: str, available_now: bool = True) -> StreamingQuery:
    alerts = quality.late_rows(history, "pay_history", settings).unionByName(
        quality.late_rows(deductions, "deductions", settings))
    return start(alerts, checkpoint, path=out, available_now=available_now)


# ---- validation ----------------------------------------------------------------------

def start_source_validation(history: DataFrame, deductions: DataFrame, master: DataFrame, codes: DataFrame,
                            out: str, checkpoint: str, available_now: bool = True) -> list[StreamingQuery]:
    """Quarantine each offending line as it arrives (`<out>/quarantine`) and pass
    clean lines on (`<out>/validated/<table>`). The master and the code
    catalogue are read whole for each micro-batch."""
    queries = []
    for name, lines, flag in (("pay_history", history, lambda batch: quality.flag_history(batch, master)),
                              ("deductions", deductions, lambda batch: quality.flag_deductions(batch, master, codes))):
        def write(batch: DataFrame, batch_id: int, table=name, flag=flag) -> None:
            flagged = flag(batch).persist()
            try:
                (quality.quarantine_rows(flagged, table).drop("table_name").write.mode("overwrite")
                 .parquet(f"{out}/quarantine/table_name={table}/batch_id={batch_id}"))
                (flagged.where(F.size("rules") == 0).drop("rules").write.mode("overwrite")
                 .parquet(f"{out}/validated/{table}/batch_id={batch_id}"))
            finally:
                flagged.unpersist()
        queries.append(start(lines, f"{checkpoint}/{name}", foreach_batch=write, available_now=available_now))
    return queries


def read_source_validation(spark: SparkSession, out: str) -> DataFrame:
    schema = "record string, rule string, table_name string, batch_id int"
    quarantine = spark.read.schema(schema).parquet(f"{out}/quarantine")
    return quality.rule_counts(quarantine, quality.LINE_RULES)


# ---- weekly feed ---------------------------------------------------------------------

AGG_KEYS = ["employee_no", "check_date"]


def start_feed_weekly(history: DataFrame, deductions: DataFrame, master: DataFrame, settings: FeedSettings,
                      run_date, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the weekly feed for `run_date` current while lines arrive.

    The stream keeps per-(employee, date) feed measures as state (update mode);
    each micro-batch appends the changed measures to a changelog and rebuilds
    the feed table (`<out>/feed`) from the current measures with the batch plan,
    so the table always equals the batch feed over the lines seen so far."""
    cal = ReportCalendar.for_run(run_date, settings)
    run = as_date(run_date)
    lines = as_written_lines(history, deductions, settings, cal.year_start, cal.window_end)
    measures = aggregate_as_written(lines, settings)

    def write(batch: DataFrame, batch_id: int) -> None:
        changelog_writer(f"{out}/measures", AGG_KEYS)(batch, batch_id)
        current = read_changelog(batch.sparkSession, f"{out}/measures", AGG_KEYS)
        checks = per_company_checks(current, settings)
        feed = feed_rows(master, None, None, settings, run, run, checks=checks).select(*WEEKLY_COLUMNS)
        feed.write.mode("overwrite").parquet(f"{out}/feed")

    return start(measures, checkpoint, foreach_batch=write, output_mode="update", available_now=available_now)


def read_feed_weekly(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/feed")


# ---- watermarked weekly hours ----------------------------------------------------------

def start_weekly_hours_watermarked(history: DataFrame, out: str, checkpoint: str, lateness: str = "14 days",
                                   available_now: bool = True) -> StreamingQuery:
    """Hours per company and Sunday-to-Saturday week of check date. A week is
    emitted once the watermark (latest check date seen minus `lateness`) passes
    its end, and lines dated before the watermark are then dropped (Spark filters
    late lines against the watermark of the previous micro-batch)."""
    event = utc_midnight(F.col("check_date"))
    hours = line_hours()
    weekly = (history.withColumn("event_time", event)
              .withWatermark("event_time", lateness)
              .groupBy(F.window("event_time", "7 days", startTime="3 days").alias("week"), "company_no")
              .agg(F.coalesce(F.sum(hours), F.lit(0)).cast("decimal(20,2)").alias("hours"),
                   F.count(F.lit(1)).alias("lines"))
              .select("company_no", utc_date(F.col("week.start")).alias("week_start"),
                      F.date_sub(utc_date(F.col("week.end")), 1).alias("week_end"), "hours", "lines"))
    return start(weekly, checkpoint, path=out, available_now=available_now)
