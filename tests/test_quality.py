"""Validation writes a quarantine and clean copies; identity totals count each
line once."""

import random

import pytest
from pyspark.sql import functions as F

from payfeed import jobs
from payfeed.operators.components import connected_components
from payfeed.plans import quality
from payfeed.sources.readers import read_payroll, read_table


def test_validation_quarantine_and_clean_rows(spark, data_dir, work_dir):
    source = f"{data_dir}/odd"
    p = read_payroll(spark, source)
    codes = read_table(spark, source, "deduction_codes")
    counts = quality.write_validated(p.master, p.history, p.deductions, codes, work_dir)
    assert {(r.table_name, r.rule): r.bad_rows for r in counts.collect()} == {
        (r.table_name, r.rule): r.bad_rows for r in jobs.source_validation(spark, source).collect()}
    quarantined = spark.read.parquet(f"{work_dir}/quarantine")
    bad_history = quarantined.where(F.col("table_name") == "pay_history").select("record").distinct().count()
    clean = spark.read.parquet(f"{work_dir}/clean/pay_history")
    flagged = quality.flag_history(p.history, p.master)
    assert clean.count() == flagged.where(F.size("rules") == 0).count()
    assert clean.exceptAll(p.history).count() == 0
    assert bad_history > 0


def test_lines_without_a_master_are_marked_alike_by_both_joins(spark):
    # Made-up keys: one account with most lines, one repeated master key, and null keys.
    lines = spark.createDataFrame([(1, 0)] * 50 + [(1, 7), (2, 7), (None, 7), (1, None), (None, None)], "company_no int, employee_no long")
    master = spark.createDataFrame([(1, 0), (1, 0), (2, 8), (None, 7)], "company_no int, employee_no long")
    for most in (100, 0):
        marked = quality.mark_no_master(lines, master, most)
        assert marked.count() == 55 and marked.columns == [*lines.columns, "no_master"]
        assert marked.where("no_master").count() == 5 and marked.where("employee_no = 0 and no_master").count() == 0


def test_person_totals_count_each_line_once(spark, data_dir):
    source = f"{data_dir}/odd"
    totals = jobs.person_ytd_totals(spark, source)
    p = read_payroll(spark, source)
    keys = p.master.select("company_no", "employee_no").distinct()
    hours = F.col("reg_hours") + F.col("ovt_hours") + F.col("oth_hours")
    want = p.history.join(keys, ["company_no", "employee_no"], "left_semi").agg(F.sum(hours)).collect()[0][0]
    got = totals.agg(F.sum("hours")).collect()[0][0]
    assert float(got) == float(want or 0)
    clusters = jobs.identity_clusters(spark, source)
    assert clusters.count() == p.master.count()
    assert clusters.where(F.col("cluster_id") > F.col("master_id")).count() == 0


def test_identity_clusters_follow_long_chains(spark):
    """A made-up chain of 12 records, each linked to the next by alternating
    shared SSNs and shared employee keys, forms one cluster."""
    from payfeed.plans.identity import identity_clusters
    from payfeed.sources.readers import conform
    rows = []
    for i in range(12):
        company = 1 if i % 4 < 2 else 30
        employee = 1000 + (i // 2) * 2 if i % 2 == 0 else 1000 + ((i - 1) // 2) * 2
        ssn = f"9{(i + 1) // 2:08d}"
        rows.append((i + 1, company, employee, ssn))
    df = conform(spark.createDataFrame(rows, "master_id long, company_no int, employee_no long, ssn string"),
                 "employee_master")
    out = identity_clusters(df).collect()
    assert {r.cluster_id for r in out} == {1} and {r.cluster_size for r in out} == {12}
    assert out[0].companies == [1, 30]


@pytest.mark.parametrize("order", ["descending", "random"])
def test_components_of_a_long_chain(spark, order):
    ids = list(range(400, 0, -1))
    if order == "random":
        random.Random(4).shuffle(ids)
    edges = spark.createDataFrame(list(zip(ids, ids[1:])), "a long, b long")
    found = connected_components(spark, edges).collect()
    assert len(found) == 399 and {r.component for r in found} == {1}
