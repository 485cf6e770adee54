"""Properties of the weekly feed on the extracts."""

import pytest
from pyspark.sql import functions as F

from payfeed.plans import weekly_feed
from payfeed.settings import default_settings
from payfeed.sources.readers import read_payroll

RUN = "2021-08-16"


@pytest.fixture(scope="module")
def payroll(spark, data_dir):
    return read_payroll(spark, f"{data_dir}/odd")


@pytest.mark.parametrize("corrected", [False, True])
def test_one_row_per_master_and_date(payroll, corrected):
    p = payroll
    rows = weekly_feed.feed_weekly_keyed(p.master, p.history, p.deductions, default_settings(), RUN, corrected)
    assert rows.groupBy("master_id", "Period").count().where(F.col("count") > 1).count() == 0


@pytest.mark.parametrize("corrected", [False, True])
def test_independent_of_input_order_and_partitioning(payroll, corrected):
    p = payroll
    s = default_settings()
    base = weekly_feed.feed_weekly(p.master, p.history, p.deductions, s, RUN, corrected)
    shuffled = weekly_feed.feed_weekly(
        p.master.repartition(3), p.history.orderBy(F.rand(1)).repartition(7),
        p.deductions.orderBy(F.rand(2)).repartition(5, "check_date"), s, RUN, corrected)
    assert base.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(base).count() == 0


def test_corrected_amounts_equal_source_totals(payroll):
    p = payroll
    s = default_settings()
    feed = weekly_feed.feed_weekly_keyed(p.master, p.history, p.deductions, s, RUN, corrected=True)
    masters = p.master.where(F.col("company_no").isin(1, 30)).select("master_id", "company_no", "employee_no")
    paid = p.history.select("company_no", "employee_no", "check_date").distinct()
    source = (p.deductions.where(F.col("ded_no").isin(401, 402) & F.col("check_date").between("2021-08-10", "2021-08-14"))
              .join(paid, ["company_no", "employee_no", "check_date"], "left_semi")
              .join(masters, ["company_no", "employee_no"]))
    want = source.agg(F.coalesce(F.sum("ded_amount"), F.lit(0))).collect()[0][0]
    got = feed.agg(F.sum("ContAmount1")).collect()[0][0]
    assert got == want


def test_as_of_after_every_posting_equals_current_feed(spark, payroll):
    import datetime as dt
    from payfeed.plans import reporting
    p = payroll
    s = default_settings()
    late = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
    as_of = reporting.feed_weekly_as_of(p.master, p.history, p.deductions, s, RUN, late)
    now = weekly_feed.feed_weekly(p.master, p.history, p.deductions, s, RUN)
    assert as_of.exceptAll(now).count() == 0 and now.exceptAll(as_of).count() == 0
    early = dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc)
    assert reporting.feed_weekly_as_of(p.master, p.history, p.deductions, s, RUN, early).count() == 0
