"""Decoding generated workbooks and checking workbook loads."""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from decimal import Decimal
from cafebooks.sources.workbooks import (decode_workbooks, validate_workbooks,
                                         workbook_problems, workbook_rows)
from tests.xlsx_maker import make_xlsx

D = Decimal
PURCHASE_HEADER = ["Data", "tipo", "Itens", "QUANTIDADE", "TOTAL"]


def _files(spark):
    # Made-up workbooks: one complete (1900 dates), one 1904-based without a
    # sales sheet and with padded headers, one lacking the receipt sheet, one
    # that is not a zip file at all.
    full = make_xlsx([
        ("compras da semana", [
            PURCHASE_HEADER,
            [45678, "bebidas", "Leite", 2, 10.005],
            [45678.5, ("inline", "padaria"), " Pão ", 0.25, "12.345"],
            [None, "mercearia", "Açúcar", None, ("formula", "SUM(A1:A2)", 7)],
            [],
            ["2025-02-30", "limpeza", "Sabão", 1, "R$ 12,50"],
            ["2025-01-31", None, None, None, "-3.5"],
        ]),
        ("Resumo", [["x"], [1]]),
        ("CUSTOS ", [["DATA", "TIPO", "VALOR"], [45679, "aluguel", 1500]]),
        ("Recebimentos", [["Data", "Fonte", "VALOR"], [45680, "pix", "99.999"]]),
        ("VENDAS ", [["Data", "TOTAL"], [45681, 250]]),
    ])
    old = make_xlsx([
        ("Planilha1", [[" Data ", "tipo ", "Itens", "QUANTIDADE", "TOTAL"],
                       [0, "frios", "Queijo", 1.5, 30]]),
        ("CUSTOS ", [["DATA", "TIPO", "VALOR"], [1, "energia", 80]]),
        ("Recebimentos", [["Data", "Fonte", "VALOR"], [2, "dinheiro", 5]]),
    ], date1904=True)
    partial = make_xlsx([
        ("compras da semana", [PURCHASE_HEADER]),
        ("CUSTOS ", [["DATA", "TIPO"], [45000, "água"]]),
    ])
    return spark.createDataFrame(
        [("a/loja_7/full.xlsx", full), ("a/loja_7/old.xlsx", old),
         ("a/loja_8/partial.xlsx", partial), ("a/loja_8/broken.xlsx", b"not a zip")],
        "path string, content binary")


def test_decoded_rows(spark):
    decoded = decode_workbooks(_files(spark)).cache()
    got = {(r["source_file"].split("/")[-1], r["ledger"], r["row_num"]): r.asDict()
           for r in workbook_rows(decoded).collect()}

    def full(n):
        return got[("full.xlsx", "purchase", n)]

    assert full(2)["ts"] == dt.datetime(2025, 1, 21) and full(2)["amount"] == D("10.01")
    assert full(3)["ts"] == dt.datetime(2025, 1, 21, 12, 0)
    assert full(3)["category"] == "padaria" and full(3)["item"] == " Pão "
    assert full(3)["quantity"] == 0.25 and full(3)["amount"] == D("12.35")
    assert full(4)["ts"] is None and full(4)["amount"] == D("7.00")  # cached formula value
    assert ("full.xlsx", "purchase", 5) not in got  # an empty row is no row
    assert full(6)["ts"] is None and full(6)["amount"] is None
    assert full(7)["ts"] == dt.datetime(2025, 1, 31) and full(7)["amount"] == D("-3.50")
    assert got[("full.xlsx", "cost", 2)]["amount"] == D("1500.00")
    assert got[("full.xlsx", "receipt", 2)]["amount"] == D("100.00")
    assert got[("full.xlsx", "sale", 2)]["ts"] == dt.datetime(2025, 1, 24)
    # 1904 date system; the first sheet is the purchase sheet; headers trimmed.
    assert got[("old.xlsx", "purchase", 2)]["ts"] == dt.datetime(1904, 1, 1)
    assert got[("old.xlsx", "cost", 2)]["ts"] == dt.datetime(1904, 1, 2)
    assert not any(k[0] == "full.xlsx" and k[1] == "Resumo" for k in got)
    problems = {(r["source_file"].split("/")[-1], r["ledger"], r["problem"], r["detail"])
                for r in workbook_problems(decoded).collect()}
    assert ("partial.xlsx", "receipt", "missing_sheet", "Recebimentos") in problems
    assert ("partial.xlsx", "cost", "missing_column", "VALOR") in problems
    assert any(p[0] == "broken.xlsx" and p[2] == "unreadable" for p in problems)
    assert not any(p[0] in ("full.xlsx", "old.xlsx") for p in problems)


def test_validate_workbook_loads(spark):
    at = dt.datetime(2025, 4, 1, 10, 0)
    # A made-up sheet listing: a duplicated listing row, a wrong-case header
    # cell, a missing receipt sheet and an unnamed first purchase sheet.
    sheets = spark.createDataFrame([
        ("f1", at, 1, 0, "compras da semana", ["Data", "tipo", "Itens", "QUANTIDADE", "TOTAL"]),
        ("f1", at, 1, 1, "CUSTOS ", ["DATA", " TIPO", "valor"]),
        ("f1", at, 1, 1, "CUSTOS ", ["DATA", " TIPO", "valor"]),
        ("f2", at, 2, 0, "Planilha1", ["Data", "tipo", "Itens", "QUANTIDADE"]),
        ("f2", at, 2, 1, "CUSTOS ", ["DATA", "TIPO", "VALOR"]),
        ("f2", at, 2, 2, "Recebimentos", ["Data", "Fonte", "VALOR", "Obs"]),
    ], "source_file string, loaded_at timestamp_ntz, store_id bigint, sheet_index int, "
       "sheet_name string, header array<string>")
    got = {(r["source_file"], r["ledger"], r["problem"], r["column"])
           for r in validate_workbooks(sheets).collect()}
    assert got == {("f1", "cost", "missing_column", "VALOR"),
                   ("f1", "receipt", "missing_sheet", None),
                   ("f2", "purchase", "missing_column", "TOTAL")}


def _with_part(book: bytes, name: str, change) -> bytes:
    """The workbook with one part changed."""
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(book)) as old, zipfile.ZipFile(out, "w") as new:
        for part in old.namelist():
            data = old.read(part)
            new.writestr(part, change(data) if part == name else data)
    return out.getvalue()


def test_null_header_cell_hides_no_missing_column(spark):
    sheets = spark.createDataFrame(
        [("f", dt.datetime(2025, 1, 1), 1, i, name, header) for i, (name, header) in enumerate([
            ("compras da semana", PURCHASE_HEADER), ("CUSTOS ", ["DATA", None, "TIPO"]),
            ("Recebimentos", ["Data", "Fonte", "VALOR"])])],
        "source_file string, loaded_at timestamp_ntz, store_id bigint, sheet_index int, sheet_name string, "
        "header array<string>")
    assert [(r.ledger, r.column) for r in validate_workbooks(sheets).collect()] == [("cost", "VALOR")]
