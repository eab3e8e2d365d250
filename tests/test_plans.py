"""Plan shape: pushdown, pruning, no Python in analytic plans, lazy building."""

from __future__ import annotations

import re

from cafebooks.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(jobs.period_closing(spark, small_dir))
    assert "PushedFilters: [IsNotNull(data), GreaterThanOrEqual(data," in plan
    assert "LessThanOrEqual(data," in plan


def test_only_needed_columns_are_read(spark, small_dir):
    plan = _plan(jobs.monthly_balance(spark, small_dir))
    assert "itens" not in plan and "quantidade" not in plan
    assert "ReadSchema: struct<source_file:string,row_num:int,store_id:bigint,data:" in plan


def test_no_python_runs_in_analytic_jobs(spark, small_dir):
    for name in ("monthly_balance", "balance_growth", "category_share_of_week",
                 "weekly_sales_vs_expenses", "annual_report", "spend_summary_report",
                 "reload_diff", "validate_workbooks"):
        plan = _plan(getattr(jobs, name)(spark, small_dir))
        assert "Python" not in plan and "ArrowEval" not in plan, name


def test_building_a_report_reads_only_schemas(spark, small_dir):
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup())
    jobs.annual_report(spark, small_dir)
    jobs.monthly_report(spark, small_dir)
    jobs.period_report(spark, small_dir)
    # One single-task job for the schema of each of the three tables, per report.
    new = set(tracker.getJobIdsForGroup()) - before
    assert len(new) == 9
    assert all(tracker.getStageInfo(s).numTasks == 1 for j in new for s in tracker.getJobInfo(j).stageIds)


def test_copies_removed_with_a_hash_aggregate_over_the_row(spark, small_dir):
    from cafebooks.sources.ledgers import current_rows, read_ledger
    rows = current_rows(read_ledger(spark, small_dir, "cost"), columns=["store_id", "valor"])
    plan = rows._jdf.queryExecution().sparkPlan().toString()
    # A partial and a final hash aggregate over every row column, no first().
    distinct = re.compile(r"HashAggregate\(keys=\[[^\]]*row_num#\d+[^\]]*\], functions=\[\]")
    assert len(distinct.findall(plan)) == 2
    assert "first(" not in plan and "SortAggregate" not in plan
    assert spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_rows_of_other_stores_go_before_copies_are_removed(spark, small_dir):
    from cafebooks.sources.ledgers import current_rows, read_ledger, stores_of
    raw = read_ledger(spark, small_dir, "cost")
    some = stores_of(raw.where("store_id % 2 = 0"))
    rows = current_rows(raw, columns=["store_id", "valor"], stores=some)
    plan = rows._jdf.queryExecution().optimizedPlan().toString().split("\n")
    copies = next(i for i, line in enumerate(plan) if "Aggregate" in line and "row_num" in line)
    kept = next(i for i, line in enumerate(plan) if "Join LeftSemi, (store_id" in line)
    assert kept > copies and "broadcast" in plan[kept]
    whole = current_rows(raw, columns=["store_id", "valor"]).where("store_id % 2 = 0")
    assert sorted(map(str, rows.collect())) == sorted(map(str, whole.collect())) != []


def _without_broadcasts(spark, build) -> str:
    """The plan for tables too large to broadcast."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return _plan(build())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_ledger_rows_are_shuffled_once_by_workbook_load(spark, small_dir):
    plan = _without_broadcasts(spark, lambda: jobs.load_ledger_entries(spark, small_dir))
    assert not re.search(r"Exchange hashpartitioning\([^)]*row_num", plan)
    assert "SortMergeJoin" not in plan and plan.count("REPARTITION_BY_NUM") == 4


def test_kept_entries_are_shuffled_once_by_workbook_load(spark, small_dir, scratch):
    from cafebooks.sources.ledgers import read_ledger
    from cafebooks.streaming.entries import apply_ledger_batch, read_entries
    apply_ledger_batch({"cost": read_ledger(spark, small_dir, "cost")}, scratch, batch_id=0)
    plan = _without_broadcasts(spark, lambda: read_entries(spark, scratch))
    assert not re.search(r"Exchange hashpartitioning\([^)]*row_num", plan)
    assert "SortMergeJoin" not in plan and plan.count("REPARTITION_BY_NUM") == 1


def test_monthly_reports_read_each_ledger_once(spark, small_dir):
    for report in (jobs.monthly_report, jobs.monthly_report_lines):
        plan = _plan(report(spark, small_dir))
        assert len(re.findall(r"FileScan parquet \[[^\]]*row_num", plan)) == 3


def _purchase_scans(plan: str) -> int:
    return len(re.findall(r"FileScan parquet \[[^\]]*row_num", plan))


def test_category_shares_and_their_change_read_purchases_once(spark, small_dir):
    assert _purchase_scans(_plan(jobs.category_share_shift(spark, small_dir))) == 1


def test_purchase_reports_gather_each_period_once(spark, small_dir):
    for report in (jobs.monthly_purchases_report, jobs.weekly_spend_report):
        plan = _without_broadcasts(spark, lambda: report(spark, small_dir))
        assert _purchase_scans(plan) == 1
        # Rows by workbook load, the latest loads (found and joined), and rows by period.
        assert len(re.findall(r"Exchange hashpartitioning", plan)) == 4


def test_price_outliers_gather_each_item_once(spark, small_dir):
    plan = _without_broadcasts(spark, lambda: jobs.price_outliers(spark, small_dir))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1 and "rangepartitioning" not in plan


def test_contents_of_workbooks_are_gathered_once(spark, small_dir, monkeypatch):
    from cafebooks.operators import copies
    kept = []
    monkeypatch.setattr(copies, "checkpointed", lambda df: kept.append(df) or df)
    plan = _without_broadcasts(spark, lambda: jobs.copied_workbooks(spark, small_dir) and kept[0])
    assert len(re.findall(r"Exchange hashpartitioning\(content#\d+L, \d+\)", plan)) == 1
