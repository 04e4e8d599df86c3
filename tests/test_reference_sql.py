"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from sluice.oracle import reference_jobs
from tests.conftest import data_root, duck, duck_rows, spark_rows

JOBS = reference_jobs()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, name, scale):
    folder = str(data_root() / scale)
    job, sql = JOBS[name]
    got = spark_rows(job(spark, folder))
    want = duck_rows(duck(folder), sql)
    assert len(got) == len(want), f"{name}: {len(got)} rows, reference {len(want)}"
    assert got == want
