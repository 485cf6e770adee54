"""Every job with reference SQL equals it on the sf0.01 tables and on the
small tables with NULLs, repeated rows and repeated keys."""

import os

import pytest

from payfeed import jobs
from payfeed.oracles import ORACLE_SQL
from payfeed.testing import compare_with_sql

NAMES = sorted(ORACLE_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_dir, name, folder):
    source = os.path.join(data_dir, folder)
    df = getattr(jobs, name)(spark, source)
    assert compare_with_sql(df, ORACLE_SQL[name], source) == []
