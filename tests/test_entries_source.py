"""Jobs that run from a saved entries table, or for one year or month."""

from __future__ import annotations

import pytest
from cafebooks.plans import jobs
from tests.fixtures import write_fixture


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_fixture(str(tmp_path_factory.mktemp("tables")))


def test_dashboard_of_a_chosen_year(spark, tables):
    assert {r.year for r in jobs.dashboard_series(spark, tables).collect()} == {2025}
    got = [(r.ledger, r.month, str(r.total)) for r in jobs.dashboard_series(spark, tables, 2023).collect()]
    assert got == [("purchase", 4, "0.00")]
