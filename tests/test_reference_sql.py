"""Each job equals its reference SQL, run in DuckDB over the same raw tables."""

from __future__ import annotations

import os

import pytest

from cafebooks.plans import jobs
from cafebooks.plans.reference_sql import all_reference_sql
from tests.helpers import assert_same_rows, duck

NAMES = sorted(all_reference_sql())


@pytest.fixture(scope="module")
def folders(data_root):
    out = [f"{data_root}/sf0.001"]
    odd = os.path.join(os.path.dirname(data_root), "odd")
    if os.path.isdir(f"{data_root}/odd"):
        out.append(f"{data_root}/odd")
    elif os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, folders, name):
    sql = all_reference_sql()[name]
    for folder in folders:
        actual = getattr(jobs, name)(spark, folder).toPandas()
        expected = duck(folder).sql(sql).df()
        assert_same_rows(actual, expected, f"{name} @ {folder}")
