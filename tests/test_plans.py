"""Physical plans: no Python evaluation, filters reach the scans, and the feed
shuffles only where it must."""

import inspect
import re

import pytest

from payfeed import jobs
from payfeed.operators import aggregates

BATCH_JOBS = sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                    if fn.__module__ == jobs.__name__ and "spark" in inspect.signature(fn).parameters and not name.startswith(("_", "stream_"))
                    and name not in {"identity_clusters", "person_ytd_totals", "hours_forecast"})


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_in_plan(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|MapInPandas|FlatMapGroupsInPandas", plan)


def _formatted(spark, df) -> str:
    mode = spark.sparkContext._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_feed_plan_shape(spark, data_dir):
    df = jobs.feed_weekly(spark, f"{data_dir}/sf0.01")
    plan = _formatted(spark, df)
    shuffles = re.findall(r"Arguments: (hashpartitioning|SinglePartition|RoundRobinPartitioning|rangepartitioning)",
                          plan)
    assert len(shuffles) <= 3, plan
    assert "SinglePartition" not in plan
    sections = plan.split("\n\n")
    history = next(s for s in sections if "Scan parquet" in s and "pay_history" in s)
    deductions = next(s for s in sections if "Scan parquet" in s and "deductions.parquet" in s)
    for scan in (history, deductions):
        assert "GreaterThanOrEqual(check_date,2021-01-01)" in scan and "LessThanOrEqual(check_date,2021-08-14)" in scan
    assert "In(company_no, [1,30])" in history and "In(ded_no, [401,402,410,411])" in deductions
    assert "entered_at" not in history


def test_top_k_limits_before_shuffle(spark, data_dir):
    plan = jobs.top_contributors(spark, f"{data_dir}/sf0.01")._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def test_large_master_shuffles_only_itself(spark, data_dir):
    """When the master is too large to broadcast, the per-check rows keep the
    (company, employee) partitioning of the year-to-date window for the join:
    three shuffles in all (lines aggregate, rows repartition, master side)."""
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = jobs.feed_weekly(spark, f"{data_dir}/sf0.01")
        df.write.format("noop").mode("overwrite").save()
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    shuffles = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    keys = sorted(re.sub(r"#\d+L?", "", s).rsplit(",", 1)[0] for s in shuffles)
    assert keys == ["company_no, employee_no", "company_no, employee_no", "employee_no, check_date"], plan
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_reversals_are_grouped_by_more_tasks_for_more_rows(spark, data_dir, monkeypatch):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/deductions.parquet").count()
    monkeypatch.setattr(aggregates, "ROWS_PER_TASK", lines // 20)
    shuffles = re.findall(r"hashpartitioning\(.*, (\d+)\)", _plan(jobs.reversal_deductions(spark, f"{data_dir}/sf0.001")))
    assert shuffles and all(int(n) >= 20 for n in shuffles)


def test_outlier_model_never_gathers_a_company_in_one_task(spark, data_dir, monkeypatch):
    monkeypatch.setattr(aggregates, "ROWS_PER_TASK", 100)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(jobs.contribution_outlier_model(spark, f"{data_dir}/sf0.001"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    # The checks meet their company's row without a shuffle, and are dealt by employee over many tasks.
    assert "BroadcastHashJoin [company_no" in plan
    assert all(int(n) > 8 for n in re.findall(r"hashpartitioning\(company_no#\d+, employee_no#\d+L.*, (\d+)\)", plan))
