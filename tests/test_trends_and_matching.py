"""Note matching, level changes, forecasts, closings and report reruns, against plain
re-computations on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from cafebooks.operators.notes import match_notes
from cafebooks.operators.trends import level_runs
from cafebooks.plans import jobs
from tests.fixtures import F_MAIN
from tests.helpers import duck

NOTE = "source_file string, row_num int, store_id bigint, ts timestamp_ntz, amount decimal(18,2)"


def test_notes_pair_with_the_closest_purchase_one_to_one(spark):
    pick = random.Random(3)

    def entries(name: str, n: int) -> list[tuple]:
        return [(f"{name}{pick.randint(1, 3)}", i, pick.choice([1, 1, 1, 2]),
                 pick.choice([None, *[dt.datetime(2024, 2, 20) + dt.timedelta(days=pick.randint(0, 25), hours=5)] * 12]),
                 pick.choice([None, *map(D, ("5.00", "5.00", "7.50", "-1.00", "0.00"))])) for i in range(n)]

    notes, purchases = entries("n", 150), entries("p", 170)
    near = []
    for n, p in itertools.product(notes, purchases):
        if n[2] == p[2] and None not in (n[3], n[4], p[3], p[4]) and n[4] == p[4]:
            gap = (p[3].date() - n[3].date()).days
            if abs(gap) <= 3:
                near.append((abs(gap), n[3].date(), n[0], n[1], p[3].date(), p[0], p[1], gap))
    expected, used = {}, set()
    for _, _, *note, _, file, row, gap in sorted(near):
        if tuple(note) not in expected and (file, row) not in used:
            expected[tuple(note)] = file, row, gap
            used.add((file, row))
    got = match_notes(spark.createDataFrame(notes, NOTE), spark.createDataFrame(purchases, NOTE)).collect()
    assert len(got) == len(notes) and len(expected) > 50
    assert {(r.source_file, r.row_num): (r.purchase_file, r.purchase_row, r.day_gap) for r in got} == {
        n[:2]: expected.get(n[:2], (None, None, None)) for n in notes}


def test_notes_of_the_sample_are_all_listed(spark, small_dir):
    got = jobs.cash_entry_matches(spark, small_dir)
    notes = duck(small_dir).sql("SELECT count(DISTINCT (source_file, row_num)) FROM cadernos").fetchall()[0][0]
    assert got.count() == notes and 0 < got.where("purchase_file is not null").count() < notes


def test_level_runs_have_the_smallest_cost():
    pick = random.Random(4)
    for n in [1, 5, 6, 9, 12]:
        for _ in range(6):
            values = [pick.choice([0, 0, 900]) + pick.randint(0, 200) for _ in range(n)]
            noise = sum((b - a) ** 2 for a, b in zip(values, values[1:])) / max(1, n - 1) / 2

            def cost(cuts: tuple) -> float:
                runs_ = [values[a:b] for a, b in zip((0, *cuts), (*cuts, n))]
                return (sum(sum((v - sum(r) / len(r)) ** 2 for v in r) for r in runs_)
                        + 3 * math.log(n) * noise * len(cuts)) if min(map(len, runs_)) >= 3 or not cuts else math.inf

            all_cuts = [c for k in range(n // 3 + 1) for c in itertools.combinations(range(3, n - 2), k)]
            assert cost(tuple(level_runs(values, 3, 3.0)[1:])) == pytest.approx(min(map(cost, all_cuts)))
    assert level_runs([7] * 12, 3, 3.0) == [0]  # all divisions cost nothing: the fewest runs
    assert level_runs([0, 0, 0, 9, 9, 9, 9], 3, 0.1) == [0, 3]


def test_forecasts_beat_the_last_known_month(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = [r for r in jobs.monthly_sales_forecast(spark, folder).collect()]
    known = [r for r in rows if r.sales is not None]
    last = dict(duck(folder).sql("""SELECT store_id, arg_max(t, m) FROM (
        SELECT store_id, date_trunc('month', data) AS m, sum(coalesce(try_cast(trim(total) AS DECIMAL(18,2)), 0)) AS t
        FROM (SELECT DISTINCT v.* FROM vendas v SEMI JOIN (SELECT source_file, max(loaded_at) AS loaded_at FROM vendas GROUP BY 1) l
              USING (source_file, loaded_at)) WHERE data >= '2022-01-01' AND data < '2025-10-01' GROUP BY ALL) GROUP BY 1""").fetchall())
    assert len(rows) == 6 * len({r.store_id for r in rows}) and all(r.forecast is not None for r in rows)
    assert len(known) >= 50 and all(r.year == 2025 for r in known)
    assert sum(abs(r.sales - r.forecast) for r in known) < 0.9 * float(sum(abs(r.sales - last[r.store_id]) for r in known))


def _move_purchase(spark, tables: str, target: str, new_day: str) -> None:
    """The same tables after a reload that dates the April purchases elsewhere."""
    for name in ("compras", "custos", "recebimentos"):
        rows = spark.read.parquet(f"{tables}/{name}.parquet")
        if name == "compras":
            moved = (F.col("source_file") == F_MAIN) & (F.date_format("data", "yyyy-MM") == "2025-04")
            rows = rows.withColumn("data", F.when(moved, F.lit(new_day).cast("timestamp_ntz")).otherwise(F.col("data")))
        rows.write.parquet(f"{target}/{name}.parquet")


def test_price_outliers_are_the_same_for_items_with_many_lines(spark):
    from cafebooks.operators.prices import price_outliers
    rows = [("f", i, 1, "purchase", f"2025-01-{i % 28 + 1:02d}", " Café" if i % 2 else "café", "1", price)
            for i, price in enumerate(["10.00", "10.10", "9.90", "10.20", "9.80", "10.00", "99.00", "1.00"])]
    rows += [("f", 100 + i, 1, "purchase", "2025-02-01", "leite", "2", price)
             for i, price in enumerate(["8.00", "8.20", "7.80", "80.00"])]
    e = spark.createDataFrame(rows, "source_file string, row_num int, store_id bigint, kind string, ts string, "
                                    "item string, quantity string, amount string").selectExpr(
        "source_file", "row_num", "store_id", "kind", "cast(ts as timestamp_ntz) as ts", "item",
        "cast(quantity as decimal(18,3)) as quantity", "cast(amount as decimal(18,2)) as amount")
    together, mixed, spread_out = (sorted(map(tuple, price_outliers(e, large=n).collect())) for n in (100, 5, 1))
    assert together == mixed == spread_out
    assert [r[1] for r in together] == [6, 7, 103]
    assert [round(r[6], 2) for r in together] == [10.0, 10.0, 4.05]
