"""Writers for the feed: dated CSV outputs, multi-week backfills and encrypted
records.

Outputs live under a root folder, one sub-folder per window end:
`<root>/period_end=<yyyyMMdd>/`. Spark writes every folder in parallel part
files with a header each (the usual Spark CSV layout); `single_file=True`
coalesces the final weekly rows, which are bounded by the number of employees
paid in one week, into one part. A rerun overwrites only the folders of its own
periods.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payfeed.functions.calendar import ReportCalendar, date_key, mondays
from payfeed.operators.layout import WEEKLY_COLUMNS

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def period_path(root: str, end_key: int) -> str:
    return f"{root.rstrip('/')}/period_end={end_key}"


def write_feed_csv(feed: DataFrame, path: str, single_file: bool = False, line_sep: str = "\n") -> str:
    """Write the feed as UTF-8 CSV with a header row. NULL prints as an empty
    field, measures keep their two decimals and only fields holding a comma,
    quote, CR or LF are quoted (inner quotes doubled). An empty feed still gets
    a header-only file. Only the finished rows meet in a single file's task."""
    out = feed.repartition(1) if single_file else feed
    out.write.mode("overwrite").options(**CSV_OPTIONS).option("lineSep", line_sep).csv(path)
    return path


def write_period_feed(feed: DataFrame, root: str, run_date, settings=None, single_file: bool = True) -> str:
    """Write one run's feed to `<root>/period_end=<window end>`, replacing only
    that period's folder."""
    cal = ReportCalendar.for_run(run_date, settings)
    return write_feed_csv(feed.select(*WEEKLY_COLUMNS), period_path(root, cal.end_key), single_file)


def finished_periods(spark: SparkSession, root: str) -> set[int]:
    """Window ends whose folder holds a completed write (a _SUCCESS marker)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(conf)
    if not fs.exists(base):
        return set()
    done = set()
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("period_end="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                done.add(int(name.split("=", 1)[1]))
    return done


def write_backfill(spark: SparkSession, backfill_rows, root: str, first_run, last_run, settings=None,
                   restart: bool = True) -> list[int]:
    """Write one CSV output per Monday run in first_run..last_run.

    `backfill_rows(first_run, last_run, run_dates)` returns the feed rows with a
    `RunDate` column for the given runs (for example a partial of
    `payfeed.plans.weekly_feed.feed_backfill`). All pending weeks are computed in
    one job and written with `partitionBy`; Spark's dynamic partition overwrite
    replaces only those weeks' folders. Weeks without rows then get a
    header-only output. With `restart=True`, weeks whose folder already holds a
    completed write are left unchanged, so a stopped backfill resumes where it
    stopped. Returns the window ends written.
    """
    runs = mondays(first_run, last_run)
    cals = {r: ReportCalendar.for_run(r, settings) for r in runs}
    done = finished_periods(spark, root) if restart else set()
    pending = [r for r in runs if cals[r].end_key not in done]
    if not pending:
        return []
    lag = settings.lag_days if settings is not None else 2
    rows = backfill_rows(pending[0], pending[-1], pending).where(F.col("RunDate").isin(pending))
    keyed = (rows.withColumn("period_end", date_key(F.date_sub("RunDate", lag)))
             .select("period_end", *WEEKLY_COLUMNS)
             .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        # One small row per week of the range: which weeks have feed rows.
        with_rows = {r["period_end"] for r in keyed.groupBy("period_end").count().collect()}
        previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            # REBALANCE lets AQE split a large week over several writers and merge small ones.
            (keyed.hint("rebalance", "period_end")
             .write.mode("overwrite").options(**CSV_OPTIONS).partitionBy("period_end").csv(root))
        finally:
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    finally:
        keyed.unpersist()
    empty = spark.createDataFrame([], rows.select(*WEEKLY_COLUMNS).schema)
    written = []
    for r in pending:
        key = cals[r].end_key
        path = period_path(root, key)
        if key in with_rows:
            _mark_done(spark, path)
        else:
            write_feed_csv(empty, path, single_file=True)
        written.append(key)
    return written


def _mark_done(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    marker = jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    fs = marker.getFileSystem(conf)
    fs.create(marker, True).close()


def write_encrypted_records(records: DataFrame, root: str) -> str:
    """Write encrypted feed records (period_end, record) as Parquet under
    `<root>/period_end=<yyyyMMdd>/`, replacing only the periods present. No
    plaintext column is written."""
    spark = records.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        records.select("period_end", "record").hint("rebalance", "period_end").write.mode("overwrite").partitionBy("period_end").parquet(root)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    return root
