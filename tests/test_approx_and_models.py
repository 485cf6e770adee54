"""Approximate, sampled and learned jobs, checked by their error bounds and by
held-out accuracy."""

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from payfeed import jobs
from payfeed.plans import models
from payfeed.settings import default_settings


def test_approx_distinct_contributors_within_5_percent(spark, data_dir):
    source = f"{data_dir}/sf0.1"
    got = jobs.approx_distinct_contributors(spark, source)
    ded = spark.read.parquet(f"{source}/deductions.parquet")
    exact = (ded.where(F.col("ded_no").isin(401, 402) & (F.col("ded_amount") > 0))
             .groupBy("company_no", F.trunc("check_date", "month").alias("month"))
             .agg(F.countDistinct("employee_no").alias("exact"), F.count(F.lit(1)).alias("n")))
    rows = got.join(exact, ["company_no", "month"], "full").collect()
    assert rows and all(abs(r.contributors - r.exact) <= 0.05 * r.exact and r.lines == r.n for r in rows)


def test_approx_quantiles_rank_error(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    got = {(r.company_no, r.dept_no): r for r in jobs.approx_hours_quantiles(spark, source).collect()}
    checks = jobs.check_hours(spark, source)
    from payfeed.plans.hours import first_master_dept
    master = spark.read.parquet(f"{source}/employee_master.parquet")
    values = {}
    for r in checks.join(first_master_dept(master), ["company_no", "employee_no"]).collect():
        values.setdefault((r.company_no, r.dept_no), []).append(float(r.total_hours))
    assert set(values) == set(got)
    for key, xs in values.items():
        xs.sort()
        assert got[key].checks == len(xs)
        for q, v in ((0.5, got[key].p50), (0.9, got[key].p90), (0.99, got[key].p99)):
            share = sum(1 for x in xs if x <= v) / len(xs)
            assert v in xs and (abs(share - q) <= 0.01 or sum(1 for x in xs if x < v) / len(xs) <= q)


def test_sample_is_binomial_and_from_the_feed(spark, data_dir):
    source = f"{data_dir}/sf0.1"
    feed = jobs.feed_weekly(spark, source)
    sample = jobs.sampled_feed_audit(spark, source, fraction=0.3)
    n = {r.LocationCode: r["count"] for r in feed.groupBy("LocationCode").count().collect()}
    k = {r.LocationCode: r["count"] for r in sample.groupBy("LocationCode").count().collect()}
    for loc, total in n.items():
        sd = math.sqrt(total * 0.3 * 0.7)
        assert abs(k.get(loc, 0) - 0.3 * total) <= 4 * sd
    assert sample.exceptAll(feed).count() == 0


def test_outlier_model_finds_injected_checks(spark, data_dir):
    """Held out: made-up checks with an inflated contribution must score highest."""
    source = f"{data_dir}/sf0.01"
    hist = spark.read.parquet(f"{source}/pay_history.parquet")
    ded = spark.read.parquet(f"{source}/deductions.parquet")
    regulars = (ded.where((F.col("ded_no") == 401) & (F.col("employee_no") > 0))
                .groupBy("company_no", "employee_no").count()
                .where(F.col("count") >= 30).orderBy("company_no", "employee_no").limit(5).collect())
    day = dt.date(2022, 3, 4)
    injected = spark.createDataFrame(
        [(r.company_no, r.employee_no, day, 401, 9999.0, dt.datetime(2022, 3, 4)) for r in regulars],
        "company_no int, employee_no long, check_date date, ded_no int, ded_amount double, entered_at timestamp")
    all_ded = ded.unionByName(injected.withColumn("ded_amount", F.col("ded_amount").cast("decimal(10,2)")))
    scored = models.contribution_outlier_model(hist, all_ded, default_settings(), train_until="2021-12-31")
    cut = scored.approxQuantile("score", [0.99], 0.0001)[0]
    hits = scored.where(F.col("check_date") == F.lit(day)).collect()
    assert {(r.company_no, r.employee_no) for r in hits} == {(r.company_no, r.employee_no) for r in regulars}
    assert all(r.flagged and r.score > cut for r in hits)


def test_new_employees_are_compared_with_their_company(spark):
    """Made-up checks: 20 usual employees, and a new one whose only check is far off."""
    day = dt.date(2021, 3, 5)
    rows = [(1, n, day - dt.timedelta(7 * k), 401, 50.0 + n) for n in range(20) for k in range(6)] + [(1, 99, day, 401, 9000.0)]
    ded = spark.createDataFrame(rows, "company_no int, employee_no long, check_date date, ded_no int, ded_amount double")
    hist = ded.selectExpr("company_no", "employee_no", "check_date", "cast(40 as decimal(9,2)) as reg_hours",
                          "cast(0 as decimal(9,2)) as ovt_hours", "cast(0 as decimal(9,2)) as oth_hours")
    ded = ded.withColumn("ded_amount", F.col("ded_amount").cast("decimal(10,2)"))
    flagged = models.contribution_outlier_model(hist, ded, default_settings()).where("flagged").collect()
    assert [r.employee_no for r in flagged] == [99]


def test_hours_forecast_beats_zero_on_held_out_weeks(spark, data_dir):
    source = f"{data_dir}/sf0.1"
    master = spark.read.parquet(f"{source}/employee_master.parquet")
    hist = spark.read.parquet(f"{source}/pay_history.parquet")
    s = default_settings()
    fc = models.hours_forecast(master, hist, s, horizon=4, train_until="2021-10-31")
    actual = models.weekly_department_hours(master, hist, s)
    rows = fc.join(actual, ["company_no", "dept_no", "week_end"], "left").fillna(0.0, ["hours"]).collect()
    assert rows and {r.weeks_ahead for r in rows} == {1, 2, 3, 4}
    err = sum(abs(r.forecast_hours - r.hours) for r in rows)
    base = sum(abs(r.hours) for r in rows)
    assert err < 0.5 * base


def test_registered_forecast_is_a_trend_over_all_weeks(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    weekly = models.weekly_department_hours(spark.read.parquet(f"{source}/employee_master.parquet"),
                                            spark.read.parquet(f"{source}/pay_history.parquet"), default_settings()).collect()
    last = max(r.week_end for r in weekly)
    weeks = (last - min(r.week_end for r in weekly)).days // 7 + 1
    hours = {}
    for r in weekly:
        hours.setdefault((r.company_no, r.dept_no), [0.0] * weeks)[(r.week_end - last).days // 7 - 1] += r.hours
    rows = jobs.hours_forecast(spark, source).collect()
    assert len(rows) == 4 * len(hours) and weeks > 100
    for r in rows:
        slope, intercept = np.polyfit(np.arange(1 - weeks, 1), hours[r.company_no, r.dept_no], 1)
        assert abs(r.forecast_hours - max(0.0, intercept + slope * r.weeks_ahead)) < 1e-4
