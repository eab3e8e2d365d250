"""Approximate aggregates and the category model against exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cafebooks.plans import jobs
from cafebooks.sources.ledgers import ledger_entries, trimmed_item


def test_distinct_items_estimate_is_close(spark, small_dir):
    est = jobs.approx_distinct_items_monthly(spark, small_dir)
    e = ledger_entries(spark, small_dir, ("purchase",), columns=("store_id", "ts", "item"))
    exact = (e.where(F.col("ts").isNotNull() & F.col("item").isNotNull())
             .groupBy("store_id", F.year("ts").alias("year"), F.month("ts").alias("month"))
             .agg(F.countDistinct(trimmed_item("item")).alias("exact")))
    both = est.join(exact, ["store_id", "year", "month"], "full").collect()
    assert all(r["items"] is not None and r["exact"] is not None for r in both)
    errors = [abs(r["items"] - r["exact"]) / r["exact"] for r in both]
    assert max(errors) <= 0.25
    assert sum(e <= 0.10 for e in errors) >= 0.99 * len(errors)


def test_quantiles_fall_within_rank_tolerance(spark, small_dir):
    q = jobs.approx_purchase_amount_quantiles(spark, small_dir)
    e = ledger_entries(spark, small_dir, ("purchase",), columns=("store_id", "ts", "amount"))
    d = (e.where(F.col("ts").isNotNull() & F.col("amount").isNotNull())
         .withColumn("year", F.year("ts")))
    w = Window.partitionBy("store_id", "year").orderBy("amount")
    ranked = d.select("store_id", "year", "amount", F.rank().over(w).alias("lo"),
                      F.count(F.lit(1)).over(Window.partitionBy("store_id", "year")).alias("n"))
    spans = ranked.groupBy("store_id", "year", "amount", "n").agg(
        F.min("lo").alias("first_rank"), F.count(F.lit(1)).alias("c"))
    rows = q.collect()
    for r in rows:
        s = {x["amount"]: x for x in spans.where(
            (F.col("store_id") == r["store_id"]) & (F.col("year") == r["year"])).collect()}
        n = r["n"]
        tol = max(1, int(0.01 * n))
        for value, p in ((r["median"], 0.5), (r["p90"], 0.9)):
            target = -(-p * n // 1)
            span = s[value]
            lo, hi = span["first_rank"], span["first_rank"] + span["c"] - 1
            assert lo - tol <= target <= hi + tol, (r, p)
        assert n == next(iter(s.values()))["n"]


def test_category_model_holdout_accuracy(spark, small_dir):
    acc = jobs.impute_holdout_accuracy(spark, small_dir).first()
    assert acc["rows"] > 0 and acc["accuracy"] >= 0.9


def test_imputed_rows_and_labels(spark, small_dir):
    out = jobs.impute_missing_category(spark, small_dir)
    e = ledger_entries(spark, small_dir, ("purchase",),
                       columns=("store_id", "source_file", "row_num", "category"))
    targets = e.where(F.col("category").isNull())
    assert out.count() == targets.count()
    assert out.where(F.col("category").isNull()).count() == 0
    labels = e.where(F.col("category").isNotNull()).select("category").distinct()
    assert out.select("category").distinct().join(labels, "category", "left_anti").count() == 0
    assert out.join(targets, ["source_file", "row_num"], "left_anti").count() == 0


@pytest.mark.parametrize("name", ["monthly_balance", "category_share_of_week"])
def test_results_do_not_depend_on_partition_count(spark, small_dir, name):
    a = getattr(jobs, name)(spark, small_dir).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = getattr(jobs, name)(spark, small_dir).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_months_add_up_to_years_and_shares_to_100(spark, small_dir):
    m = jobs.monthly_balance(spark, small_dir).groupBy("store_id", "year").agg(
        F.sum("purchases").alias("p"), F.sum("balance").alias("b"))
    y = jobs.annual_closing(spark, small_dir)
    j = y.join(m, ["store_id", "year"]).collect()
    assert len(j) == y.count()
    assert all(r["p"] == r["purchases"] and r["b"] == r["balance"] for r in j)
    s = (jobs.category_share_of_week(spark, small_dir)
         .groupBy("store_id", "year", "month", "iso_week").agg(F.sum("pct").alias("t"))
         .where(F.col("t").isNotNull()).collect())
    assert all(abs(r["t"] - 100) < 1e-6 for r in s)
