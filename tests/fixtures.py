"""A small hand-written set of raw tables covering the tricky rules.

All rows are made up for the tests. Store 1 holds the edge-case ledger
(reloads, an exact copy, padded item names, junk amounts, an undated row,
ties, ISO weeks at the year boundary); store 2 only adds a cash book.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq

T = dt.datetime
LATEST = T(2026, 1, 5, 9, 0)
OLDER = T(2025, 6, 1, 9, 0)
F_MAIN = "uploads/b001/loja_1/livro_2025-T1_main.xlsx"
F_OLD = "uploads/b001/loja_1/livro_2023-T2_old.xlsx"

LEDGER_TYPES = {"source_file": pa.string(), "row_num": pa.int32(), "store_id": pa.int64(),
                "data": pa.timestamp("us"), "tipo": pa.string(), "fonte": pa.string(),
                "itens": pa.string(), "quantidade": pa.float64(), "total": pa.string(),
                "valor": pa.string(), "loaded_at": pa.timestamp("us"), "sheet": pa.string()}


def _table(rows: list[dict], cols: list[str]) -> pa.Table:
    schema = pa.schema([(c, LEDGER_TYPES[c]) for c in cols])
    return pa.Table.from_pylist([{c: r.get(c) for c in cols} for r in rows], schema=schema)


def purchases() -> list[dict]:
    def p(n, d, tipo, item, q, total, f=F_MAIN, at=LATEST):
        return dict(source_file=f, row_num=n, store_id=1, data=d, tipo=tipo, itens=item,
                    quantidade=q, total=total, loaded_at=at)
    rows = [
        p(2, T(2023, 4, 10), "drinks", "Milk", 0, "0.00", F_OLD, T(2023, 7, 1)),
        p(2, T(2025, 1, 6), "drinks", "Milk", 10, "100.00"),
        p(3, T(2025, 1, 12), "drinks", " Milk ", 5, "50.00"),
        p(4, T(2025, 1, 12), "food", "Bread", 15, "150.00"),
        p(4, T(2025, 1, 12), "food", "Bread", 15, "150.00"),  # exact copy
        p(5, T(2025, 1, 13), None, "Napkins", 1, "100.00"),
        p(6, T(2025, 4, 24), "food", "Bread", 2, "\t200.00 "),
        p(7, T(2025, 4, 30, 15, 0), "food", "Pão ↪", 1, "40.00"),
        p(8, T(2025, 12, 1), "drinks", "Milk", 1, "10.00"),
        p(9, T(2025, 12, 30), "food", "Bread", 1, "30.00"),
        p(10, None, "food", "Sugar", 1, "7.00"),
        # An earlier load of the main workbook: superseded, never counted.
        p(2, T(2025, 1, 6), "drinks", "Milk", 10, "999.00", F_MAIN, OLDER),
        p(11, T(2025, 1, 20), "drinks", "Juice", 1, "999.00", F_MAIN, OLDER),
    ]
    return rows


def costs() -> list[dict]:
    def c(n, d, tipo, valor, f=F_MAIN):
        return dict(source_file=f, row_num=n, store_id=1, data=d, tipo=tipo, valor=valor,
                    loaded_at=LATEST if f == F_MAIN else T(2024, 7, 1))
    return [c(2, T(2024, 6, 1), "rent", "500.00", "uploads/b001/loja_1/livro_2024-T2_x.xlsx"),
            c(3, T(2025, 1, 10), "rent", "600.00"), c(4, T(2025, 3, 5), "rent", "500.00"),
            c(5, T(2025, 4, 22), "power", "60.00"), c(6, T(2025, 4, 25), "power", "junk")]


def receipts() -> list[dict]:
    def r(n, d, fonte, valor):
        return dict(source_file=F_MAIN, row_num=n, store_id=1, data=d, fonte=fonte,
                    valor=valor, loaded_at=LATEST)
    return [r(2, T(2025, 1, 15), "card", "1000.00"), r(3, T(2025, 4, 26), "cash", "1534.50"),
            r(4, T(2025, 12, 31), "card", "100.00")]


def sales() -> list[dict]:
    def s(n, d, total):
        return dict(source_file=F_MAIN, row_num=n, store_id=1, data=d, total=total,
                    loaded_at=LATEST)
    return [s(2, T(2025, 1, 12), "900.00"), s(3, T(2025, 2, 3), "80.00")]


def cash_book() -> list[dict]:
    def x(n, sheet, data, valor, at=T(2026, 1, 2)):
        return dict(source_file="uploads/b001/loja_2/caixa_2025.xlsx", sheet=sheet, row_num=n,
                    store_id=2, data=data, valor=valor, loaded_at=at)
    return [x(2, "Vendas", "2025-04-27", "100.00"),
            x(3, "Vendas", " 2025-04-28 10:00:00 ", "50.00"),
            x(2, "Gastos", "2025-04-26", "30.00"),
            x(3, "Gastos", "2025-02-30", "999.00"),
            x(4, "Gastos", "31/04/2025", "999.00"),
            x(5, "Gastos", "", "5.00"),
            x(6, "Gastos", None, "R$ 12,50"),
            x(7, "Vendas", "2025-05-02", "20.00"),
            x(7, "Vendas", "2025-05-02", "20.00"),  # exact copy
            x(8, "Vendas", "2025-05-02", "777.00", T(2025, 12, 1))]  # superseded load


def write_fixture(folder: str, skip: tuple[str, ...] = ()) -> str:
    cash_cols = ["source_file", "sheet", "row_num", "store_id", "data", "valor", "loaded_at"]
    tables = {
        "compras": _table(purchases(), ["source_file", "row_num", "store_id", "data", "tipo",
                                        "itens", "quantidade", "total", "loaded_at"]),
        "custos": _table(costs(), ["source_file", "row_num", "store_id", "data", "tipo",
                                   "valor", "loaded_at"]),
        "recebimentos": _table(receipts(), ["source_file", "row_num", "store_id", "data",
                                            "fonte", "valor", "loaded_at"]),
        "vendas": _table(sales(), ["source_file", "row_num", "store_id", "data", "total",
                                   "loaded_at"]),
    }
    cash = cash_book()
    for r in cash:
        r["data"] = r["data"]
    cash_schema = pa.schema([("source_file", pa.string()), ("sheet", pa.string()),
                             ("row_num", pa.int32()), ("store_id", pa.int64()),
                             ("data", pa.string()), ("valor", pa.string()),
                             ("loaded_at", pa.timestamp("us"))])
    tables["caixa"] = pa.Table.from_pylist([{c: r.get(c) for c in cash_cols} for r in cash],
                                           schema=cash_schema)
    stores = pa.table({"store_id": pa.array([1, 2], pa.int64()),
                       "name": ["Café Um", "Café Dois"], "city": ["X", None],
                       "state": ["SP", None],
                       "opened_on": pa.array([dt.date(2020, 1, 1)] * 2, pa.date32()),
                       "closed_on": pa.array([None, None], pa.date32()),
                       "layout": ["livro", "livro+caixa"]})
    tables["lojas"] = stores
    for name, table in tables.items():
        if name not in skip:
            pq.write_table(table, f"{folder}/{name}.parquet")
    return folder
