"""Learned scores and forecasts over the payroll lines.

Both are fitted with Spark aggregates over per-check or per-week rows, so the
fit is distributed: each employee's (or department's) model is a handful of
numbers computed by a grouped aggregate, then joined back to score rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payfeed.functions.calendar import as_date, week_ending
from payfeed.functions.scalars import line_hours, sum_cents
from payfeed.operators.aggregates import deal
from payfeed.plans.hours import first_master_dept
from payfeed.settings import FeedSettings

KEY = ["company_no", "employee_no"]
FEATURES = ["contribution", "loan", "other", "hours"]
# 1.4826 x MAD estimates one standard deviation for normally distributed values.
MAD_SCALE = 1.4826


def check_features(history: DataFrame, deductions: DataFrame, settings: FeedSettings, rows: int) -> DataFrame:
    """Per (company, employee, check date): plan contribution, loan and other
    deduction totals and paid hours.

    The lines, `rows` in all, are dealt by check before they are summed, so no
    task holds the groups of a whole file."""
    code, amount, check = F.col("ded_no"), F.col("ded_amount"), [*KEY, "check_date"]
    ded = (deal(deductions, rows, *check).groupBy(*check)
           .agg(F.coalesce(sum_cents(F.when(code.isin(list(settings.contribution_codes)), amount)), F.lit(0))
                .alias("contribution"),
                F.coalesce(sum_cents(F.when(code.isin(list(settings.loan_codes)), amount)), F.lit(0)).alias("loan"),
                F.coalesce(sum_cents(F.when(~code.isin(list(settings.feed_codes)), amount)), F.lit(0))
                .alias("other")))
    hist = deal(history, rows, *check).groupBy(*check).agg(
        F.coalesce(sum_cents(line_hours()), F.lit(0)).alias("hours"))
    return (ded.join(hist, check, "full")
            .select(*check, *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in FEATURES]))


def score_checks(features: DataFrame, rows: int, train_until=None, min_scale: float = 1.0) -> DataFrame:
    """Fit and score in one pass over each employee's checks.

    The model of an employee is, per feature, the median and the median
    absolute deviation (MAD) of its training checks (those up to `train_until`,
    or all). A check's score is the largest robust z-score over the features:
    its distance from the median in scaled-MAD units, the scale floored at
    `min_scale`. The features are hash-partitioned by employee once, for `rows` rows; both
    medians are window aggregates over that partitioning, so fitting adds no
    shuffle and never joins the model back."""
    w = Window.partitionBy(*KEY)
    in_train = F.lit(True) if train_until is None else F.col("check_date") <= F.lit(as_date(train_until))
    rows = deal(features, rows, *KEY).withColumn("train", in_train)
    rows = rows.withColumns({f"{c}_median": F.median(F.when(F.col("train"), F.col(c))).over(w) for c in FEATURES})
    rows = rows.withColumns({
        f"{c}_mad": F.median(F.when(F.col("train"), F.abs(F.col(c) - F.col(f"{c}_median")))).over(w)
        for c in FEATURES})
    rows = rows.withColumn("train_checks", F.count(F.when(F.col("train"), F.lit(1))).over(w))
    z = [F.abs(F.col(c) - F.col(f"{c}_median")) / F.greatest(F.col(f"{c}_mad") * MAD_SCALE, F.lit(min_scale))
         for c in FEATURES]
    return rows.select(*KEY, "check_date", *FEATURES, F.coalesce(F.greatest(*z), F.lit(0.0)).alias("score"),
                       "train_checks")


def contribution_outlier_model(history: DataFrame, deductions: DataFrame, settings: FeedSettings,
                               train_until=None, threshold: float = 6.0, own_checks: int = 5) -> DataFrame:
    """Every check with its unusualness score and a review flag (score > `threshold`).

    Employees with fewer than `own_checks` training checks are compared with
    their company's checks instead of their own."""
    rows = history.count() + deductions.count()
    features = check_features(history, deductions, settings, rows)
    in_train = F.lit(True) if train_until is None else F.col("check_date") <= F.lit(as_date(train_until))
    company = features.where(in_train).groupBy(F.col("company_no").alias("of_company")).agg(
        *[F.percentile_approx(c, [0.25, 0.5, 0.75]).alias(f"of_{c}") for c in FEATURES])
    scored = score_checks(features, rows, train_until)
    # Companies are few; a shuffle by company would sort all checks of one in a single task.
    scored = scored.join(F.broadcast(company), F.col("company_no") == F.col("of_company"), "left")
    # Half the distance between the quartiles stands for the median deviation.
    z = [F.abs(F.col(c) - F.col(f"of_{c}")[1])
         / F.greatest((F.col(f"of_{c}")[2] - F.col(f"of_{c}")[0]) / 2 * MAD_SCALE, F.lit(1.0)) for c in FEATURES]
    score = F.when(F.col("train_checks") >= own_checks, F.col("score")).otherwise(
        F.coalesce(F.greatest(*z), F.lit(0.0)))
    return scored.select(*KEY, "check_date", *FEATURES, score.alias("score"), "train_checks",
                         (score > threshold).alias("flagged"))


def weekly_department_hours(master: DataFrame, history: DataFrame, settings: FeedSettings) -> DataFrame:
    """Paid hours per company, department and week (ending on the window-end day)."""
    weeks = (history.groupBy(*KEY, week_ending(F.col("check_date"), settings.lag_days).alias("week_end"))
             .agg(F.sum(line_hours()).alias("hours")))
    return (weeks.join(first_master_dept(master), KEY, "inner").groupBy("company_no", "dept_no", "week_end")
            .agg(F.coalesce(F.sum("hours"), F.lit(0)).cast("double").alias("hours")))


def hours_forecast(master: DataFrame, history: DataFrame, settings: FeedSettings, horizon: int = 4,
                   history_weeks: int | None = None, train_until=None) -> DataFrame:
    """Forecast weekly hours per company and department for the `horizon` weeks
    after the last training week: a least-squares trend over all
    weeks, or the last `history_weeks` ones (regr_slope / regr_intercept), with weeks without
    hours counted as 0 and forecasts floored at 0."""
    weekly = weekly_department_hours(master, history, settings)
    if train_until is not None:
        weekly = weekly.where(F.col("week_end") <= F.lit(as_date(train_until)))
    # The last training week: one scalar from a global aggregate.
    first_week, last_week = weekly.agg(F.min("week_end"), F.max("week_end")).collect()[0]
    spark = weekly.sparkSession
    if last_week is None:
        return spark.createDataFrame([], "company_no int, dept_no int, week_end date, weeks_ahead int, "
                                         "forecast_hours double")
    weeks = history_weeks or (last_week - first_week).days // 7 + 1
    # Least squares over t = 1 - weeks .. 0. Weeks without hours add nothing to the sums of hours,
    # and the sums of t are known, so one aggregate over the paid weeks is the whole fit.
    t = F.datediff("week_end", F.lit(last_week)) / 7
    paid = F.when(t > -weeks, F.col("hours"))
    sum_t, sum_tt = -weeks * (weeks - 1) / 2, (weeks - 1) * weeks * (2 * weeks - 1) / 6
    sums = weekly.groupBy("company_no", "dept_no").agg(F.coalesce(F.sum(paid), F.lit(0.0)).alias("sum_h"),
                                                       F.coalesce(F.sum(t * paid), F.lit(0.0)).alias("sum_th"))
    slope = (weeks * F.col("sum_th") - sum_t * F.col("sum_h")) / (weeks * sum_tt - sum_t ** 2) if weeks > 1 else F.lit(0.0)
    fit = sums.select("company_no", "dept_no", F.lit(last_week).alias("last_week"), slope.alias("slope"),
                      ((F.col("sum_h") - slope * sum_t) / weeks).alias("intercept"))
    ahead = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("ahead")
    return (fit.select("company_no", "dept_no", "last_week", "slope", "intercept", ahead)
            .select("company_no", "dept_no", F.date_add("last_week", F.col("ahead") * 7).alias("week_end"),
                    F.col("ahead").cast("int").alias("weeks_ahead"),
                    F.greatest(F.col("intercept") + F.col("slope") * F.col("ahead"), F.lit(0.0)).alias("forecast_hours")))

