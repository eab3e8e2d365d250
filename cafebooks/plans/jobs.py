"""Ready-made jobs: each reads a tables folder and returns one result table.

Every job takes ``(spark, tables_dir)``, reads the raw tables it needs,
selects current rows, conforms them to ``entries`` and applies operators. Jobs on
the ledgers also take a ready entries table (a DataFrame, such as
:func:`cafebooks.sources.ledgers.saved_entries` reads) instead of the folder.
Nothing is collected: each returns a lazy DataFrame for the caller to write
or inspect. Range and cutoff jobs take their bounds as keyword arguments; the
defaults are the stock reporting range and restatement cutoff.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cafebooks.operators import analysis, closings, periods, prices, totals
from cafebooks.operators.periods import Span, calendar_span
from cafebooks.sources.ledgers import CASH_KINDS, ENTRY_COLUMNS, KINDS, ledger_entries
from cafebooks.sources.tables import read_table

# Stock date range of the range reports: a Thursday to a Saturday, so both
# edge weeks are partial. The end is a bare date, i.e. midnight.
RANGE_START = "2024-04-25 00:00:00"
RANGE_END = "2024-05-18 00:00:00"
# Stock cutoff for "as known at" figures and restatements.
CUTOFF = "2025-01-01 00:00:00"
# Date formats tried on cash-book dates that are not in ISO form.
DATE_FORMATS = ("dd/MM/yyyy", "yyyy.MM.dd")


# Entry columns each family of jobs reads; only these are scanned and shuffled.
MONEY = ("store_id", "ts", "amount")
BY_CATEGORY = (*MONEY, "category")
BY_ITEM = (*MONEY, "item")
ITEM_QUANTITY = (*MONEY, "item", "quantity")
DATES = ("store_id", "ts")
TOTALS = ("store_id", "amount")


def _entries(spark, source, kinds=KINDS, during=None, as_of=None, optional=(),
             columns=MONEY, copies=False, stores=None) -> DataFrame:
    if not isinstance(source, DataFrame):
        where = None if during is None else during.holds(F.col("data"))
        return ledger_entries(spark, source, kinds, where=where, as_of=as_of, columns=columns,
                              optional=optional, copies=copies, stores=stores)
    if as_of is not None:
        raise ValueError("an entries table knows only the latest loads; give the tables folder")
    rows = source.where(F.col("kind").isin(*kinds))
    if stores is not None:
        rows = rows.join(stores, "store_id", "left_semi")
    if during is not None:
        rows = rows.where(during.holds(F.col("ts")))
        if "entry_month" in source.columns:  # the table's partitions
            rows = rows.where(during.may_hold(F.col("entry_month")))
    return rows.select(*[c for c in ENTRY_COLUMNS if c == "kind" or c in columns])


# --- closings -------------------------------------------------------------

def monthly_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return closings.monthly_balance(_entries(spark, tables_dir, CASH_KINDS))


def balance_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return closings.balance_growth(monthly_balance(spark, tables_dir))


def monthly_closing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return closings.monthly_closing(_entries(spark, tables_dir, CASH_KINDS))


def monthly_outflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return closings.monthly_outflow(_entries(spark, tables_dir, ("purchase", "cost")))


def monthly_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return closings.monthly_profit(_entries(spark, tables_dir, ("purchase", "cost", "sale"), optional=("sale",)))


def annual_closing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return closings.annual_closing(_entries(spark, tables_dir, CASH_KINDS))


def period_closing(spark: SparkSession, tables_dir: str, start: str = RANGE_START,
                   end: str = RANGE_END) -> DataFrame:
    e = _entries(spark, tables_dir, CASH_KINDS, during=Span(start, end, closed=True))
    return closings.period_closing(e, start, end)


def profit_closing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return closings.profit_closing(_entries(spark, tables_dir, ("purchase", "cost", "sale"), optional=("sale",)))


def closing_to_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return closings.closing_to_long(annual_closing(spark, tables_dir))


def closing_composition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return closings.closing_composition(annual_closing(spark, tables_dir))


def monthly_spend_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return closings.monthly_spend_share(_entries(spark, tables_dir, ("purchase", "cost")))


def peak_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return closings.peak_months(_entries(spark, tables_dir, ("purchase", "cost", "sale"), optional=("sale",)))


# --- periods and totals ---------------------------------------------------

def purchase_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    return periods.purchase_years(_entries(spark, tables_dir, ("purchase",), columns=DATES, copies=True))


def week_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return periods.week_keys(_entries(spark, tables_dir, ("purchase",), columns=("store_id", "source_file", "row_num", "ts")))


def monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return totals.monthly_totals(_entries(spark, tables_dir))


def ledger_grand_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return totals.ledger_grand_totals(_entries(spark, tables_dir, columns=TOTALS))


def spend_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return totals.spend_by_category(_entries(spark, tables_dir, ("purchase",), columns=(*TOTALS, "category")))


def spend_by_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    return totals.spend_by_item(_entries(spark, tables_dir, ("purchase",), columns=(*TOTALS, "item")))


def monthly_purchases_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return totals.monthly_by_category(_entries(spark, tables_dir, ("purchase",), columns=BY_CATEGORY), "purchase")


def monthly_costs_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return totals.monthly_by_category(_entries(spark, tables_dir, ("cost",), columns=BY_CATEGORY), "cost")


def monthly_receipts_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return totals.monthly_by_category(_entries(spark, tables_dir, ("receipt",), columns=BY_CATEGORY), "receipt")


def weekly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return totals.weekly_totals(_entries(spark, tables_dir), "sunday")


def weekly_purchases_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return totals.weekly_by_category_split(_entries(spark, tables_dir, ("purchase",), columns=BY_CATEGORY))


def category_share_of_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return totals.category_share_of_week(_entries(spark, tables_dir, ("purchase",), columns=BY_CATEGORY))


def category_share_of_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return totals.category_share_of_total(_entries(spark, tables_dir, ("purchase",), columns=BY_CATEGORY), "sunday")


def weekly_purchases_by_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    return totals.weekly_by_item(_entries(spark, tables_dir, ("purchase",), columns=BY_ITEM), "sunday")


def weekly_item_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return totals.weekly_item_detail(_entries(spark, tables_dir, ("purchase",), columns=ITEM_QUANTITY))


def monthly_category_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return totals.monthly_category_share(_entries(spark, tables_dir, ("purchase",), columns=BY_CATEGORY))


def monthly_ledger_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return totals.monthly_ledger_mix(_entries(spark, tables_dir, CASH_KINDS, columns=BY_CATEGORY))


def period_week_purchase_mix(spark: SparkSession, tables_dir: str, start: str = RANGE_START,
                             end: str = RANGE_END) -> DataFrame:
    e = _entries(spark, tables_dir, ("purchase",), columns=BY_CATEGORY, during=Span(start, end, closed=True))
    return totals.period_week_purchase_mix(e, start, end)


def period_week_breakdown(spark: SparkSession, tables_dir: str, start: str = RANGE_START,
                          end: str = RANGE_END) -> DataFrame:
    return totals.period_week_breakdown(_entries(spark, tables_dir, CASH_KINDS, columns=BY_CATEGORY), start, end)


def week_of_month_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return totals.week_of_month_index(_entries(spark, tables_dir, ("purchase",), columns=DATES, copies=True))


def week_of_period_index(spark: SparkSession, tables_dir: str, start: str = RANGE_START,
                         end: str = RANGE_END) -> DataFrame:
    e = _entries(spark, tables_dir, ("purchase",), columns=DATES, copies=True, during=Span(start, end, closed=True))
    return totals.week_of_period_index(e, start, end)


# --- rankings and analysis ------------------------------------------------

def top_item_by_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.top_item_by_quantity(_entries(spark, tables_dir, ("purchase",), columns=ITEM_QUANTITY))


def top_category_by_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.top_category_by_spend(_entries(spark, tables_dir, ("purchase",), columns=BY_CATEGORY))


def ranked_category_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.ranked_category_breakdown(_entries(spark, tables_dir, ("purchase",), columns=BY_CATEGORY))


def category_share_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.category_share_shift(_entries(spark, tables_dir, ("purchase",), columns=BY_CATEGORY))


def dashboard_series(spark: SparkSession, tables_dir: str, year: int | None = None) -> DataFrame:
    """Each store's series of ``year``, or of its latest purchase year."""
    return analysis.dashboard_series(_entries(spark, tables_dir, CASH_KINDS, during=calendar_span(year)))


def network_monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.network_monthly_totals(_entries(spark, tables_dir, CASH_KINDS))


def state_monthly_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    stores = read_table(spark, tables_dir, "lojas", ("store_id", "state"))
    return analysis.state_monthly_balance(_entries(spark, tables_dir, CASH_KINDS), stores)


def store_year_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.store_year_ranking(_entries(spark, tables_dir, CASH_KINDS))


def missing_purchase_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.missing_purchase_months(_entries(spark, tables_dir, ("purchase",), columns=DATES, copies=True))


def approx_purchase_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.purchase_amount_quantiles(_entries(spark, tables_dir, ("purchase",)))


def approx_distinct_items_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.approx_distinct_items(_entries(spark, tables_dir, ("purchase",), columns=BY_ITEM, copies=True))


def item_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.item_price_changes(_entries(spark, tables_dir, ("purchase",), columns=ITEM_QUANTITY))


def store_prices_vs_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.store_prices_vs_network(_entries(spark, tables_dir, ("purchase",), columns=ITEM_QUANTITY))


def store_month_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return totals.month_contributions(_entries(spark, tables_dir, columns=(*MONEY, "source_file", "loaded_at")))


# --- history: restatements as of a load time ------------------------------

def monthly_balance_as_of(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    return closings.monthly_balance(_entries(spark, tables_dir, CASH_KINDS, as_of=cutoff))


def restated_months(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Months whose balance as known at ``cutoff`` differs from the latest
    loads, computed in one pass over each ledger."""
    from functools import reduce as _reduce

    from cafebooks.sources.ledgers import (LEDGERS, conform_ledger, read_ledger,
                                           rows_now_and_then)
    parts = []
    for k in CASH_KINDS:
        spec = LEDGERS[k]
        raw = read_ledger(spark, tables_dir, k)
        rows = rows_now_and_then(raw, cutoff, ["store_id", "data", spec.amount])
        parts.append(conform_ledger(rows, k, MONEY, keep=("is_now", "is_then")))
    return closings.restated_balances(_reduce(DataFrame.unionByName, parts))


# --- commentary -----------------------------------------------------------

def monthly_commentary(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cafebooks.functions.calendar import month_name_pt
    from cafebooks.functions.formatting import balance_comment, balance_status, growth_line
    g = balance_growth(spark, tables_dir)
    return g.select("store_id", "year", "month", "balance",
                    month_name_pt("month").alias("month_name"),
                    balance_status("balance").alias("status"),
                    balance_comment("month", "balance").alias("comment"),
                    growth_line("delta", "growth_pct").alias("growth_text"))


# --- cash book ------------------------------------------------------------

def load_cash_book_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cafebooks.sources.cashbook import cash_entries
    return cash_entries(spark, tables_dir)


def weekly_sales_vs_expenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cafebooks.operators.cash import weekly_sales_vs_expenses as op
    from cafebooks.sources.cashbook import cash_entries
    return op(cash_entries(spark, tables_dir))


def monthly_sales_vs_expenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cafebooks.operators.cash import monthly_sales_vs_expenses as op
    from cafebooks.sources.cashbook import cash_entries
    return op(cash_entries(spark, tables_dir))


def sales_expenses_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cafebooks.operators.cash import sales_expenses_report as op
    from cafebooks.sources.cashbook import cash_entries
    return op(cash_entries(spark, tables_dir))


def cash_book_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cafebooks.operators.cash import cash_book_reconciliation as op
    from cafebooks.sources.cashbook import cash_entries
    from cafebooks.sources.ledgers import stores_of
    cash = cash_entries(spark, tables_dir)
    return op(cash, _entries(spark, tables_dir, ("purchase", "cost", "sale"), stores=stores_of(cash)))


def cash_book_reload_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cafebooks.operators.quality import cash_book_reload_diff as op
    from cafebooks.sources.cashbook import CASH_REQUIRED, read_cash_book
    earlier = read_table(spark, tables_dir, "caixa_anteriores", CASH_REQUIRED)
    return op(read_cash_book(spark, tables_dir).select(*CASH_REQUIRED).unionByName(earlier.select(*CASH_REQUIRED)))


def recover_cash_dates(spark: SparkSession, tables_dir: str, formats: tuple[str, ...] = DATE_FORMATS) -> DataFrame:
    """Cash-book rows without a valid date, reread with other date formats."""
    from cafebooks.sources.cashbook import recovered_dates
    return recovered_dates(spark, tables_dir, formats)


# --- quality --------------------------------------------------------------

def load_ledger_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _entries(spark, tables_dir, columns=ENTRY_COLUMNS)


def late_entries_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cafebooks.operators.quality import late_entries_by_month as op
    return op(_entries(spark, tables_dir, columns=("store_id", "ts", "loaded_at")))


def suspect_entry_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cafebooks.operators.quality import suspect_entry_dates as op
    stores = read_table(spark, tables_dir, "lojas", ("store_id", "opened_on"))
    return op(_entries(spark, tables_dir, columns=("store_id", "source_file", "row_num", "loaded_at", "ts")), stores)


def ledger_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from functools import reduce

    from cafebooks.operators.quality import ledger_quality_counts as op
    from cafebooks.sources.ledgers import read_ledger
    parts = [op(read_ledger(spark, tables_dir, k), k) for k in KINDS]
    return reduce(DataFrame.unionByName, parts)


def reload_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    from functools import reduce

    from cafebooks.operators.quality import reload_diff as op
    from cafebooks.sources.ledgers import read_ledger
    parts = [op(read_ledger(spark, tables_dir, k), k) for k in KINDS]
    return reduce(DataFrame.unionByName, parts)


def item_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cafebooks.operators.quality import item_spelling_variants as op
    return op(_entries(spark, tables_dir, ("purchase",), columns=BY_ITEM))


# --- reports --------------------------------------------------------------

def annual_report(spark: SparkSession, tables_dir: str, year: int | None = None) -> DataFrame:
    from cafebooks.plans.reports import annual_report as report
    return report(_entries(spark, tables_dir, CASH_KINDS, during=calendar_span(year)))


def annual_report_lines(spark: SparkSession, tables_dir: str, year: int | None = None) -> DataFrame:
    """The annual cash report with its printed labels, of one year or all."""
    from cafebooks.plans.reports import annual_report_lines as report
    return report(_entries(spark, tables_dir, CASH_KINDS, during=calendar_span(year)))


def monthly_report(spark: SparkSession, tables_dir: str, year: int | None = None,
                   month: int | None = None) -> DataFrame:
    from cafebooks.plans.reports import monthly_report as report
    return report(_entries(spark, tables_dir, CASH_KINDS, columns=BY_CATEGORY, during=calendar_span(year, month)))


def monthly_report_lines(spark: SparkSession, tables_dir: str, year: int | None = None,
                         month: int | None = None) -> DataFrame:
    """The monthly cash report with its printed labels, of one month, one year or all."""
    from cafebooks.plans.reports import monthly_report_lines as report
    return report(_entries(spark, tables_dir, CASH_KINDS, columns=BY_CATEGORY, during=calendar_span(year, month)))


def period_report(spark: SparkSession, tables_dir: str, start: str = RANGE_START,
                  end: str = RANGE_END) -> DataFrame:
    from cafebooks.plans.reports import period_report as report
    return report(_entries(spark, tables_dir, CASH_KINDS, columns=BY_CATEGORY), start, end)


def profit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cafebooks.plans.reports import profit_report as report
    return report(_entries(spark, tables_dir, ("purchase", "cost", "sale"), optional=("sale",)))


def monthly_purchases_report(spark: SparkSession, tables_dir: str, year: int | None = None,
                             month: int | None = None) -> DataFrame:
    from cafebooks.plans.reports import monthly_purchases_report as report
    return report(_entries(spark, tables_dir, ("purchase",), during=calendar_span(year, month),
                           columns=(*MONEY, "category", "item", "quantity")))


def weekly_spend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cafebooks.plans.reports import weekly_spend_report as report
    return report(_entries(spark, tables_dir, ("purchase",),
                           columns=(*MONEY, "category", "item")))


def spend_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cafebooks.plans.reports import spend_summary_report as report
    return report(_entries(spark, tables_dir, ("purchase",),
                           columns=(*TOTALS, "category", "item")))


def impute_missing_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cafebooks.operators.impute import impute_missing_category as op
    return op(_entries(spark, tables_dir, ("purchase",),
                       columns=("store_id", "source_file", "row_num", "category", "item")))


def impute_holdout_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality check of the category model on 10% held-out labelled rows."""
    from cafebooks.operators.impute import holdout_accuracy
    return holdout_accuracy(_entries(spark, tables_dir, ("purchase",),
                                     columns=("store_id", "source_file", "row_num",
                                              "category", "item")))


def week_statement(spark: SparkSession, tables_dir: str, day: str = "2024-05-15", scheme: str = "sunday") -> DataFrame:
    """Each store's purchases, costs and receipts of one week, by category, as printed lines."""
    return totals.week_statement(_entries(spark, tables_dir, CASH_KINDS, columns=BY_CATEGORY), day, scheme)


def distinct_items_any_range(spark: SparkSession, tables_dir: str, first: str = "2024-02", last: str = "2025-01",
                             sketches: str | None = None) -> DataFrame:
    """Estimated number of distinct items that each store bought in a range of months.

    ``sketches`` is where :func:`cafebooks.plans.runs.run_item_sketches` keeps its table;
    any range is then answered from there. Without it the table is built first.
    """
    from cafebooks.plans.runs import run_item_sketches
    from cafebooks.session import scratch_path
    stored = spark.read.parquet(sketches) if sketches else run_item_sketches(
        spark, tables_dir, scratch_path(spark, "item-sketches"))
    return analysis.distinct_items(stored, first, last)


# --- notes, names and trends ----------------------------------------------

def _purchases_and_notes(spark: SparkSession, tables_dir: str, columns: tuple[str, ...]) -> DataFrame:
    from cafebooks.sources.notebooks import note_entries
    bought = _entries(spark, tables_dir, ("purchase",), columns=columns)
    return bought.unionByName(note_entries(spark, tables_dir).select(*bought.columns))


def cash_entry_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hand-typed purchase notes with the ledger purchase that each records."""
    from cafebooks.operators.notes import match_notes
    from cafebooks.sources.notebooks import note_entries
    return match_notes(note_entries(spark, tables_dir),
                       _entries(spark, tables_dir, ("purchase",), columns=(*MONEY, "source_file", "row_num")))


def item_name_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item names of purchases and notes, with the name that each stands for."""
    from cafebooks.operators.item_names import item_name_clusters as op
    return op(_purchases_and_notes(spark, tables_dir, ("store_id", "item")))


def copied_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase workbooks and notebooks that share half of their contents or more."""
    from cafebooks.operators.copies import copied_workbooks as op
    return op(_purchases_and_notes(spark, tables_dir, ("source_file", "ts", "item", "amount")))


def monthly_sales_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cafebooks.operators.trends import monthly_sales_forecast as op
    return op(_entries(spark, tables_dir, ("sale",)), read_table(spark, tables_dir, "lojas", ("store_id", "closed_on")))


def balance_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cafebooks.operators.trends import balance_change_points as op
    return op(_entries(spark, tables_dir, CASH_KINDS))


def deficit_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cafebooks.operators.trends import deficit_streaks as op
    return op(_entries(spark, tables_dir, CASH_KINDS))


def items_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cafebooks.operators.item_names import items_bought_together as op
    return op(_entries(spark, tables_dir, ("purchase",), columns=("store_id", "ts", "item")))


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.price_outliers(_entries(spark, tables_dir, ("purchase",),
                                          columns=(*ITEM_QUANTITY, "source_file", "row_num")))


# --- workbooks ------------------------------------------------------------

def validate_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cafebooks.sources.workbooks import validate_workbooks as op
    sheets = read_table(spark, tables_dir, "planilhas",
                        ("source_file", "loaded_at", "store_id", "sheet_index", "sheet_name",
                         "header"))
    return op(sheets)


def read_workbook_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cafebooks.sources.workbooks import decode_workbooks, read_uploaded_files, workbook_rows
    return workbook_rows(decode_workbooks(read_uploaded_files(spark, tables_dir)))


def workbook_file_problems(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded files that cannot be opened or lack a required sheet or header."""
    from cafebooks.sources.workbooks import (decode_workbooks, read_uploaded_files,
                                             workbook_problems)
    return workbook_problems(decode_workbooks(read_uploaded_files(spark, tables_dir)))


def post_pending_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cafebooks.plans.posting import post_pending_workbooks as op
    return op(spark, tables_dir)


def cash_report_run(spark: SparkSession, tables_dir: str, out: str | None = None, year: int | None = None,
                    month: int | None = None) -> DataFrame:
    """Write every store's cash reports from one load of the ledgers; returns the
    reports written. ``out`` defaults to a fresh folder under the shared folder."""
    from cafebooks.plans.runs import run_cash_reports
    from cafebooks.session import scratch_path
    return run_cash_reports(spark, tables_dir, out or scratch_path(spark, "reports"), year, month)


def quarter_close(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Quarterly closings of every store, each as it was known when it closed. ``out``
    keeps them and defaults to a fresh folder under the shared folder."""
    from cafebooks.plans.runs import run_quarter_close
    from cafebooks.session import scratch_path
    return run_quarter_close(spark, tables_dir, out or scratch_path(spark, "closings")).drop("total")


# --- incremental upkeep ---------------------------------------------------

def upsert_reloaded_workbooks(spark: SparkSession, tables_dir: str,
                              target: str | None = None, years_per_batch: int = 2) -> DataFrame:
    """Build the entries table incrementally: the ledgers are applied as
    batches of loads in loaded_at order (``years_per_batch`` calendar years
    each), each newer workbook load replacing the earlier rows of its file and
    ledger. Returns the final table.

    ``target`` defaults to a fresh folder under the shared checkpoint folder.
    """
    from cafebooks.session import scratch_path
    from cafebooks.sources.ledgers import read_ledger
    from cafebooks.streaming.entries import load_batches
    raw = {k: read_ledger(spark, tables_dir, k) for k in KINDS}
    years = reduce_years(raw.values())
    bounds = [f"{y:04d}-01-01 00:00:00"
              for y in range(years[0] + years_per_batch, years[1] + 1, years_per_batch)]
    return load_batches(spark, raw, target or scratch_path(spark, "entries"), bounds)


def reduce_years(raws) -> tuple[int, int]:
    """First and last year of loaded_at over the given raw tables (two numbers)."""
    from functools import reduce as _reduce
    years = _reduce(DataFrame.unionByName,
                    [r.select(F.year("loaded_at").alias("y")) for r in raws])
    row = years.agg(F.min("y").alias("lo"), F.max("y").alias("hi")).first()
    return int(row["lo"]), int(row["hi"])


# --- quarantines ----------------------------------------------------------

def ledger_amount_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current ledger rows whose amount text is present but not a plain number."""
    from cafebooks.sources.ledgers import amount_quarantine
    return amount_quarantine(spark, tables_dir)


def cash_date_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current cash-book rows whose date text does not parse, with raw values."""
    from cafebooks.sources.cashbook import cash_date_quarantine as op
    return op(spark, tables_dir)
