"""Posting uploaded workbook files to the ledgers (files made up for the test)."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cafebooks.plans import jobs
from tests.fixtures import F_MAIN, write_fixture
from tests.xlsx_maker import make_xlsx

NEW = "uploads/b002/loja_1/pendente.xlsx"


def _workbook(purchases, costs, receipts) -> bytes:
    return make_xlsx([("compras da semana", [["Data", "tipo", "Itens", "QUANTIDADE", "TOTAL"], *purchases]),
                      ("CUSTOS ", [["DATA", "TIPO", "VALOR"], *costs]), ("Recebimentos", [["Data", "Fonte", "VALOR"], *receipts])])


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    folder = write_fixture(str(tmp_path_factory.mktemp("tables")))
    later, earlier = dt.datetime(2026, 3, 1), dt.datetime(2025, 1, 1)
    new = _workbook([["2025-01-20", "food", "Rice", 1, 1e-05], ["2025-01-21", "food", "Rice", 1, 30.5], ["x", "food", "Rice", 1, 9]],
                    [["2026-02-01", "rent", "R$ 5"]], [["2026-02-02", "card", 70]])
    files = [(NEW, later, new), (NEW, later, new),  # listed twice
             (F_MAIN, earlier, _workbook([["2025-01-06", "food", "Rice", 1, 5]], [], [])),  # older than the load in the ledgers
             ("uploads/b002/nowhere.xlsx", later, new), ("uploads/b002/loja_1/broken.xlsx", later, b"no workbook")]
    path, at, content = zip(*files)
    pq.write_table(pa.table({"path": path, "modified_at": pa.array(at, pa.timestamp("us")), "content": content}),
                   f"{folder}/arquivos.parquet")
    return folder


def test_balances_before_and_after(spark, tables):
    got = jobs.post_pending_workbooks(spark, tables).orderBy("year", "month").collect()
    assert [(r.store_id, r.year, r.month, r.posted_rows, r.balance_before if r.balance_before is None else str(r.balance_before), str(r.balance_after))
            for r in got] == [(1, 2025, 1, 3, "0.00", "-30.50"), (1, 2026, 2, 2, None, "70.00")]
