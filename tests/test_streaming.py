"""Streaming jobs equal their batch counterparts whatever the arrival order and
batching, and resume from their checkpoint without losing or double-counting
lines."""

import os

import pytest
from pyspark.sql import functions as F

from payfeed import jobs
from payfeed.plans import quality
from payfeed.sources.readers import read_table


def _same_rows(left, right):
    assert left.columns == right.columns
    assert left.exceptAll(right).count() == 0
    assert right.exceptAll(left).count() == 0


@pytest.fixture(scope="module")
def split_source(spark, data_dir, tmp_path_factory):
    """The sf0.01 extracts with history and deductions shuffled into six files
    each (`parts/`), and the master and code catalogue as folders (`static/`)."""
    src = os.path.join(data_dir, "sf0.01")
    root = str(tmp_path_factory.mktemp("stream-source"))
    for name in ("employee_master", "deduction_codes"):
        read_table(spark, src, name).write.parquet(f"{root}/static/{name}")
    for name in ("pay_history", "deductions"):
        df = read_table(spark, src, name)
        parts = df.withColumn("part", (F.rand(7) * 6).cast("int")).repartition(6, "part")
        parts.drop("part").write.parquet(f"{root}/parts/{name}")
    return root


def _stage(split_source, live, count):
    """Link the first `count` part files of each stream table (all when None)
    into the live folder that the stream reads."""
    for name in ("employee_master", "deduction_codes"):
        if not os.path.exists(f"{live}/{name}"):
            os.symlink(f"{split_source}/static/{name}", f"{live}/{name}")
    for name in ("pay_history", "deductions"):
        files = sorted(f for f in os.listdir(f"{split_source}/parts/{name}") if f.endswith(".parquet"))
        os.makedirs(f"{live}/{name}", exist_ok=True)
        for f in files[:count]:
            if not os.path.exists(f"{live}/{name}/{f}"):
                os.link(f"{split_source}/parts/{name}/{f}", f"{live}/{name}/{f}")


def _restart_run(job, spark, split_source, work_dir, **kw):
    """Run on the first files, add the rest to the same folder, then run again
    from the same checkpoint: the second run must count only the new files."""
    live = os.path.join(work_dir, "live")
    os.makedirs(live)
    _stage(split_source, live, 2)
    job(spark, live, work_dir=f"{work_dir}/job", max_files_per_trigger=1, **kw).count()
    _stage(split_source, live, None)
    return job(spark, live, work_dir=f"{work_dir}/job", max_files_per_trigger=2, **kw), live


def test_stream_deduction_totals(spark, split_source, work_dir):
    got, live = _restart_run(jobs.stream_deduction_totals, spark, split_source, work_dir)
    ded = read_table(spark, live, "deductions")
    want = (ded.groupBy("company_no", "employee_no", "check_date", "ded_no")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("ded_amount").cast("decimal(20,2)").alias("amount"),
                 F.max("entered_at").alias("last_entered")))
    _same_rows(got, want)


def test_stream_ytd_hours(spark, split_source, work_dir):
    got, live = _restart_run(jobs.stream_ytd_hours, spark, split_source, work_dir)
    hist = read_table(spark, live, "pay_history")
    hours = F.col("reg_hours") + F.col("ovt_hours") + F.col("oth_hours")
    want = (hist.groupBy("company_no", "employee_no", F.year("check_date").alias("year"))
            .agg(F.coalesce(F.sum(hours), F.lit(0)).cast("decimal(20,2)").alias("hours"),
                 F.count(F.lit(1)).alias("lines"), F.count(F.when(hours.isNull(), 1)).alias("null_lines")))
    _same_rows(got, want)


def test_stream_dedup_deductions(spark, split_source, work_dir):
    got, live = _restart_run(jobs.stream_dedup_deductions, spark, split_source, work_dir)
    _same_rows(got, read_table(spark, live, "deductions").distinct())


def test_stream_late_rows(spark, split_source, work_dir):
    got, live = _restart_run(jobs.stream_late_rows, spark, split_source, work_dir)
    _same_rows(got, jobs.late_payroll_rows(spark, live))


def test_stream_source_validation(spark, split_source, work_dir):
    got, live = _restart_run(jobs.stream_source_validation, spark, split_source, work_dir)
    batch = jobs.source_validation(spark, live)
    want = batch.join(spark.createDataFrame(quality.LINE_RULES, "table_name string, rule string"),
                      ["table_name", "rule"])
    _same_rows(got.select("table_name", "rule", "bad_rows"), want.select("table_name", "rule", "bad_rows"))


def test_stream_feed_weekly(spark, split_source, work_dir):
    got, live = _restart_run(jobs.stream_feed_weekly, spark, split_source, work_dir)
    _same_rows(got, jobs.feed_weekly(spark, live))


def test_stream_weekly_hours_watermarked(spark, work_dir):
    """Made-up lines arriving in four files: weeks close once the latest check
    date seen is 14 days past their end, and a line for a closed week is dropped."""
    import datetime as dt
    from decimal import Decimal
    from payfeed.sources.schemas import PAY_HISTORY

    def line(day, hours):
        return (1, 7, day, Decimal(hours), Decimal(0), Decimal(0), dt.datetime(2021, 9, 1))

    batches = [
        [line(dt.date(2021, 8, 2), "8"), line(dt.date(2021, 8, 6), "8"), line(dt.date(2021, 8, 10), "5")],
        [line(dt.date(2021, 8, 30), "1"), line(dt.date(2021, 8, 11), "2")],
        [line(dt.date(2021, 9, 20), "1")],
        [line(dt.date(2021, 8, 3), "100")],
    ]
    live = os.path.join(work_dir, "live")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, PAY_HISTORY).coalesce(1).write.parquet(f"{live}/pay_history/batch={i}")
    got = jobs.stream_weekly_hours_watermarked(spark, live, work_dir=f"{work_dir}/job", max_files_per_trigger=1)
    weeks = {(r.week_start, r.week_end): (float(r.hours), r.lines) for r in got.collect()}
    # The 30 Aug line moves the watermark to 16 Aug, closing the week of 1-7 Aug;
    # the 3 Aug line arriving two files later is dropped. The week of 8-14 Aug
    # takes both of its lines.
    assert weeks[(dt.date(2021, 8, 1), dt.date(2021, 8, 7))] == (16.0, 2)
    assert weeks[(dt.date(2021, 8, 8), dt.date(2021, 8, 14))] == (7.0, 2)
    assert (dt.date(2021, 9, 19), dt.date(2021, 9, 25)) not in weeks


def test_changelog_snapshots_keep_the_latest_rows(spark, work_dir):
    """Made-up updates over 7 batches with a snapshot every 3 batches."""
    from payfeed.streaming.core import changelog_writer, read_changelog
    write = changelog_writer(f"{work_dir}/table", ["k"], snapshot_every=3)
    for batch_id in range(7):
        rows = [(k, batch_id * 10 + k) for k in range(3) if (k + batch_id) % 2 == 0]
        write(spark.createDataFrame(rows, "k int, v int"), batch_id)
    got = {r.k: r.v for r in read_changelog(spark, f"{work_dir}/table", ["k"]).collect()}
    assert got == {0: 60, 1: 51, 2: 62}
    assert sorted(os.listdir(f"{work_dir}/table/snapshot")) == ["batch_id=3", "batch_id=6"]
