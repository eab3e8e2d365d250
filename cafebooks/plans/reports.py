"""Reports as tables of lines.

Each report is one table covering every store and period in a single job,
instead of one document per period. A line has the report's period keys, a
``section``, a ``position`` within its section, a ``label`` and the figures
(``quantity``, ``amount``, ``pct``) with optional ``text``. Lines are built
from the operators and stacked with ``unionByName``; ordering within a
section is carried by ``position`` so that any writer can print them in
order.

Report shapes (the period keys present in each):

- annual_report: store_id, year (and month for month lines)
- monthly_report: store_id, year, month (and week_index/iso_week)
- period_report: store_id, week_start/week_end for weekly lines
- profit_report: store_id (and year/month for month lines)
- monthly_purchases_report: store_id, year, month (and iso_week)
- weekly_spend_report: store_id, week_start
- spend_summary_report: store_id
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cafebooks.functions import calendar as cal
from cafebooks.functions.formatting import balance_comment, format_brl, growth_line
from cafebooks.functions.numeric import MONEY_SUM, QUANTITY_SUM, pct, total, total_quantity
from cafebooks.functions.text import strip_ws
from cafebooks.operators import closings, totals
from cafebooks.operators.periods import dated
from cafebooks.sources.ledgers import gathered

LINE_COLUMNS = ("store_id", "year", "month", "week_start", "week_end", "iso_week",
                "week_index", "section", "position", "label", "quantity", "amount", "pct",
                "text")
_LINE_TYPES = {"store_id": "bigint", "year": "int", "month": "int", "week_start": "date",
               "week_end": "date", "iso_week": "int", "week_index": "int",
               "section": "string", "position": "int", "label": "string",
               "quantity": QUANTITY_SUM, "amount": MONEY_SUM, "pct": "double",
               "text": "string"}

FIGURE_ORDER = ("purchases", "costs", "receipts", "sales", "profit", "outflow", "balance")


def _lines(df: DataFrame, section: str, **cols: Column) -> DataFrame:
    """Shape ``df`` as report lines: named columns, the rest null."""
    present = set(df.columns)
    exprs = []
    for name in LINE_COLUMNS:
        if name == "section":
            e = F.lit(section)
        elif name in cols:
            e = cols[name]
        elif name in present:
            e = F.col(name)
        else:
            e = F.lit(None)
        exprs.append(e.cast(_LINE_TYPES[name]).alias(name))
    return df.select(*exprs)


def _stack(parts: list[DataFrame], keep: tuple[str, ...]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts).select(*keep)


def _rank(df: DataFrame, within: list[str], measure: str = "amount",
          key: str = "label") -> DataFrame:
    w = Window.partitionBy(*within).orderBy(F.col(measure).desc(), F.col(key).asc())
    return df.withColumn("position", F.row_number().over(w))


def _figure_lines(wide: DataFrame, keys: list[str], figures: list[str], section: str,
                  base_position: Column | None = None) -> DataFrame:
    """Wide figure columns to one line per figure, in a fixed label order."""
    long = wide.unpivot(keys, figures, "label", "amount")
    order = F.array_position(F.array(*[F.lit(f) for f in figures]), F.col("label"))
    pos = order if base_position is None else base_position * len(figures) + order
    return _lines(long, section, position=pos)


# --- annual cash report ---------------------------------------------------

def annual_report(e: DataFrame) -> DataFrame:
    """Per store and year with purchases: month figures with commentary,
    month-over-month growth, the year closing and its composition."""
    keys = ("store_id", "year", "month", "section", "position", "label", "amount", "pct", "text")
    monthly = closings.monthly_balance(e)
    growth = closings.balance_growth(monthly)
    months = _figure_lines(growth, ["store_id", "year", "month"],
                           ["purchases", "costs", "receipts", "balance"], "month",
                           F.col("month") - 1)
    comments = _lines(growth, "commentary", position=F.col("month"),
                      label=cal.month_name_pt("month"), amount=F.col("balance"),
                      text=balance_comment("month", "balance"))
    grow = _lines(growth.where(F.col("delta").isNotNull()), "growth",
                  position=F.col("month"), label=cal.month_name_pt("month"),
                  amount=F.col("delta"), pct=F.col("growth_pct"),
                  text=growth_line("delta", "growth_pct"))
    closing = closings.annual_from_monthly(monthly)
    year_lines = _figure_lines(closing, ["store_id", "year"],
                               ["purchases", "costs", "receipts", "balance"], "closing")
    comp = closings.closing_composition(closing)
    comp_lines = _lines(comp, "composition",
                        position=F.array_position(
                            F.array(*[F.lit(f) for f in ("purchases", "costs", "receipts",
                                                         "balance")]), F.col("label")))
    return _stack([months, comments, grow, year_lines, comp_lines], keys)


# --- monthly cash report --------------------------------------------------

def _month_lines(e: DataFrame, sections: dict[str, str], closing: list[dict], smallest_first: Column) -> DataFrame:
    """Per store and purchase month: each week's purchases by category, the month's
    costs by type and receipts by source, and the ``closing`` lines.

    Entries are aggregated once, to label and week. Everything else works on those sums,
    the closing too: it is printed beside the first sum of its month. ``sections`` names
    the section of each ledger. A mix is ranked from its largest amount down, or from its
    lowest up where ``smallest_first`` holds.
    """
    kind, keys = F.col("kind"), ["store_id", "year", "month"]
    sums = (dated(e.where(kind.isin(*sections)))
            .groupBy(*keys, "kind", F.when(kind == "purchase", cal.iso_week("ts")).alias("iso_week"), "category")
            .agg(total("amount").alias("amount")))
    month = Window.partitionBy(*keys)
    mix = Window.partitionBy(*keys, "kind", "iso_week")
    named = F.col("category").isNotNull()

    def figure(of: str) -> Column:
        return F.coalesce(F.sum(F.when(kind == of, F.col("amount"))).over(month), F.lit(0)).cast(MONEY_SUM)

    sums = (sums.withColumn("_bought", F.count(F.when(kind == "purchase", 1)).over(month)).where("_bought > 0")
            .withColumns({"purchases": figure("purchase"), "costs": figure("cost"), "receipts": figure("receipt"),
                          "_first": F.row_number().over(month.orderBy("kind", "iso_week", "category")) == 1,
                          "_whole": F.sum(F.when(named, F.col("amount"))).over(mix)})
            .withColumn("balance", (F.col("receipts") - F.col("purchases") - F.col("costs")).cast(MONEY_SUM))
            .withColumn("week_index", F.when(kind == "purchase", F.dense_rank().over(
                Window.partitionBy(*keys, "kind").orderBy("iso_week")))))
    by_size = F.when(smallest_first, F.col("amount")).otherwise(-F.col("amount"))
    sums = sums.withColumn("_place", F.row_number().over(
        Window.partitionBy(*keys, "kind", "iso_week", named).orderBy(by_size, "category")))
    section = F.coalesce(*[F.when(kind == k, name) for k, name in sections.items()])
    line = {"section": section, "position": F.col("_place"), "label": F.col("category"), "amount": "amount",
            "pct": pct("amount", "_whole"), "when": named}
    lines = _printed(sums, [*keys, "week_index", "iso_week"], [line, *({**x, "when": F.col("_first")} for x in closing)])
    weekly = F.col("section") == sections["purchase"]
    return lines.withColumns({c: F.when(weekly, F.col(c)) for c in ("week_index", "iso_week")})


def monthly_report(e: DataFrame) -> DataFrame:
    """Per store and purchase month: weekly purchase mix (weeks numbered in
    ISO order, shares of named categories), cost and receipt mix, closing."""
    closing = [{"section": "closing", "position": i, "label": figure, "amount": figure}
               for i, figure in enumerate(["purchases", "costs", "receipts", "balance"], 1)]
    lines = _month_lines(e, {"purchase": "week_purchases", "cost": "costs", "receipt": "receipts"}, closing, F.lit(False))
    return lines.select("store_id", "year", "month", "week_index", "iso_week", "section", "position",
                        "label", "amount", "pct")


# --- cash reports as printed lines -----------------------------------------

def _printed(df: DataFrame, keys: list[str], lines: list[dict]) -> DataFrame:
    """One row per line of each row of ``df``. A line names its section, position,
    label, amount and, if it has them, pct, text and the condition ``when``."""
    def line(x: dict) -> Column:
        fields = {"section": F.lit(x["section"]), "position": F.lit(x["position"]), "label": F.lit(x["label"]),
                  "amount": F.col(x["amount"]), "pct": x.get("pct", F.lit(None)), "text": x.get("text", F.lit(None))}
        row = F.struct(*[c.cast(_LINE_TYPES[k]).alias(k) for k, c in fields.items()])
        return F.when(x["when"], row) if "when" in x else row

    printed = F.explode(F.array_compact(F.array(*map(line, lines)))).alias("_line")
    return df.select(*keys, printed).select(*keys, "_line.*")


def _closing_section(balance: str) -> list[dict]:
    return [{"section": "closing", "position": i, "label": label, "amount": amount} for i, (label, amount) in enumerate(
        [("Total Comprado", "purchases"), ("Total Custos", "costs"), ("Total Recebido", "receipts"), (balance, "balance")], 1)]


def annual_report_lines(e: DataFrame) -> DataFrame:
    """Per store and year with purchases: each month's figures with commentary and
    growth, the year's closing and its composition, all from one monthly aggregate."""
    monthly = closings.balance_growth(closings.monthly_balance(e))
    month = [{**x, "section": "month"} for x in _closing_section("Saldo do Mês")]
    month[3]["text"] = balance_comment("month", "balance")
    month.append({"section": "month", "position": 5, "label": "Crescimento mensal", "amount": "delta",
                  "pct": F.col("growth_pct"), "text": growth_line("delta", "growth_pct"), "when": F.col("delta").isNotNull()})
    year = (closings.annual_from_monthly(monthly).withColumn("month", F.lit(None).cast("int"))
            .withColumn("_size", F.abs("balance"))
            .withColumn("_whole", F.col("purchases") + F.col("costs") + F.col("receipts") + F.col("_size")))
    composition = [{"section": "composition", "position": i, "label": label, "amount": amount, "pct": pct(amount, "_whole"),
                    "when": F.col("_whole") != 0} for i, (label, amount) in enumerate(
        [("Comprado", "purchases"), ("Custos", "costs"), ("Recebido", "receipts"), ("Saldo", "_size")], 1)]
    keys = ["store_id", "year", "month"]
    lines = _printed(monthly, keys, month).unionByName(_printed(year, keys, _closing_section("Saldo do Ano") + composition))
    return lines.select("store_id", "year", "section", "month", "position", "label", "amount", "pct", "text")


def monthly_report_lines(e: DataFrame) -> DataFrame:
    """The monthly cash report with its printed labels. A mix that sums to less than
    zero is ranked from its lowest amount up."""
    lines = _month_lines(e, {"purchase": "purchases", "cost": "costs", "receipt": "receipts"},
                         _closing_section("Saldo do Fechamento"), F.col("_whole") < 0)
    return lines.select("store_id", "year", "month", "section", F.col("week_index").alias("week"), "position",
                        "label", "amount", "pct")


# --- date-range report ----------------------------------------------------

def period_report(e: DataFrame, start: str, end: str) -> DataFrame:
    """Per store, for a date range: per Monday-Sunday week with purchases, the
    clipped purchase mix and week total, the week's costs and receipts
    (whole weeks), and the range closing."""
    keys = ("store_id", "week_start", "week_end", "week_index", "section", "position",
            "label", "amount", "pct")
    idx = totals.week_of_period_index(e, start, end)
    mix = totals.period_week_purchase_mix(e, start, end)
    mix_lines = _lines(_rank(mix.join(idx, ["store_id", "week_start"])
                             .withColumnRenamed("category", "label"),
                             ["store_id", "week_start"]), "week_purchases")
    week_total = _lines(mix.select("store_id", "week_start", "week_total").distinct()
                        .join(idx, ["store_id", "week_start"]), "week_total",
                        position=F.lit(1), amount=F.col("week_total"))
    other = totals.period_week_breakdown(e, start, end).join(
        idx.drop("week_end"), ["store_id", "week_start"])
    other = _rank(other.withColumnRenamed("category", "label"),
                  ["store_id", "week_start", "ledger"])
    cost_lines = _lines(other.where(F.col("ledger") == "cost"), "week_costs")
    receipt_lines = _lines(other.where(F.col("ledger") == "receipt"), "week_receipts")
    closing = _figure_lines(closings.period_closing(e, start, end), ["store_id"],
                            ["purchases", "costs", "receipts", "balance"], "closing")
    return _stack([mix_lines, week_total, cost_lines, receipt_lines, closing], keys)


# --- profit report --------------------------------------------------------

def profit_report(e: DataFrame) -> DataFrame:
    """Per store over all purchase months: monthly purchases, sales, costs and
    profit, each month's spend share, peak months and the closing."""
    keys = ("store_id", "year", "month", "section", "position", "label", "amount", "pct",
            "text")
    monthly = closings.monthly_profit(e)
    month_rank = F.row_number().over(Window.partitionBy("store_id").orderBy("year", "month"))
    months = _figure_lines(monthly.withColumn("_m", month_rank),
                           ["store_id", "year", "month", "_m"],
                           ["purchases", "sales", "costs", "profit"], "month",
                           F.col("_m") - 1)
    share = closings.spend_share_of(monthly)
    share_lines = _lines(share, "spend_share",
                         position=F.row_number().over(
                             Window.partitionBy("store_id").orderBy("year", "month")),
                         label=cal.month_label(F.make_date("year", "month", F.lit(1))),
                         amount=F.col("spend"))
    peaks = closings.peak_months_of(monthly)
    peak_lines = _lines(peaks, "peak",
                        position=F.array_position(
                            F.array(*[F.lit(m) for m in ("outflow", "profit", "sales",
                                                         "costs")]), F.col("metric")),
                        label=F.col("metric"), amount=F.col("value"),
                        text=F.concat(cal.month_name_pt("month"), F.lit(" de "),
                                      F.col("year").cast("string"), F.lit(": "),
                                      format_brl("value")))
    closing = _figure_lines(closings.profit_closing_of(monthly), ["store_id"],
                            ["purchases", "sales", "costs", "profit"], "closing")
    return _stack([months, share_lines, peak_lines, closing], keys)


# --- monthly purchases report ---------------------------------------------

def monthly_purchases_report(e: DataFrame) -> DataFrame:
    """Per store and month: total purchases, top item by quantity, top category
    by spend, weekly totals (month-split ISO weeks), weekly item detail
    (items as written) and the category mix of the month.

    A store's month is gathered in one partition, where all sections are summed up
    and ranked without another shuffle.
    """
    keys = ("store_id", "year", "month", "iso_week", "section", "position", "label",
            "quantity", "amount", "pct")
    month = ["store_id", "year", "month"]
    d = (e.where((F.col("kind") == "purchase") & F.col("ts").isNotNull())
         .select("store_id", F.year("ts").alias("year"), F.month("ts").alias("month"),
                 cal.iso_week("ts").alias("iso_week"), "category", "item", "amount",
                 "quantity"))
    g = _sections(gathered(d, *month), month, {"total": [], "week_total": ["iso_week"],
                             "item_detail": ["iso_week", "item"], "top_item": ["item"],
                             "category_mix": ["category"]},
                  [total("amount").alias("amount"),
                   total_quantity("quantity").alias("quantity")])
    sec = F.col("section")
    label = (F.when(sec.isin("item_detail", "top_item"), F.col("item"))
             .when(sec.isin("category_mix"), F.col("category")))
    g = (g.withColumn("label", label)
         .where(sec.isin("total", "week_total") | F.col("label").isNotNull()))
    by_month = Window.partitionBy(*month, "section")
    named_total = F.sum(F.when(sec == "category_mix", F.col("amount"))).over(
        Window.partitionBy(*month))
    position = (
        F.when(sec.isin("total"), F.lit(1))
        .when(sec == "week_total", F.row_number().over(by_month.orderBy("iso_week")))
        .when(sec == "top_item", F.row_number().over(
            by_month.orderBy(F.col("quantity").desc(), F.col("label").asc())))
        .when(sec == "item_detail", F.row_number().over(
            Window.partitionBy(*month, "iso_week", "section")
            .orderBy(F.col("amount").desc(), F.col("label").asc())))
        .otherwise(F.row_number().over(by_month.orderBy(F.col("amount").desc(),
                                                         F.col("label").asc()))))
    lines = (g.withColumn("pct", F.when(sec == "category_mix", pct("amount", named_total)))
             .withColumn("position", position))
    # The first line of the category mix is printed as the top category too.
    first_category = (sec == "category_mix") & (F.col("position") == 1)
    lines = (lines.where((sec != "top_item") | (F.col("position") == 1))
             .withColumn("section", F.explode(F.when(first_category, F.array(sec, F.lit("top_category")))
                                              .otherwise(F.array(sec)))))
    lines = lines.withColumns({"amount": F.when(sec != "top_item", F.col("amount")),
                               "quantity": F.when(sec.isin("top_item", "item_detail"), F.col("quantity")),
                               "pct": F.when(sec == "category_mix", F.col("pct"))})
    return lines.select(*[F.col(k).cast(_LINE_TYPES[k]).alias(k) for k in keys])


# --- weekly spend and all-time summary ------------------------------------

def _sections(df: DataFrame, keys: list[str], sets: dict[str, list[str]],
              aggs: list[Column]) -> DataFrame:
    """Several groupings of the same rows.

    ``sets`` maps a section name to the extra columns it groups by (beyond
    ``keys``); the result has a ``section`` column and the union of columns,
    null where a column is not grouped. Rows are first summed up to the finest
    groups, so only those are expanded; ``aggs`` are sums named as their columns.
    Rows that are gathered by ``keys`` already stay where they are.
    """
    extra = sorted({c for cols in sets.values() for c in cols})
    finest = df.groupBy(*keys, *extra).agg(*aggs)
    sums = [c for c in finest.columns if c not in (*keys, *extra)]

    def group(name: str, cols: list[str]) -> Column:
        return F.struct(F.lit(name).alias("section"), *[F.when(F.lit(c in cols), F.col(c)).alias(c) for c in extra])

    groups = F.explode(F.array(*[group(*s) for s in sets.items()])).alias("_group")
    return (finest.select(*keys, *sums, groups).select(*keys, *sums, "_group.*")
            .groupBy(*keys, "section", *extra).agg(*aggs))


def weekly_spend_report(e: DataFrame, scheme: str = "sunday") -> DataFrame:
    """Per store and week: the week's purchase total, each category's share of
    the whole week (uncategorised included; 0.0 when the total is zero) and
    trimmed item totals. A store's week is gathered in one partition for all three."""
    keys = ("store_id", "week_start", "section", "position", "label", "amount", "pct")
    d = (e.where((F.col("kind") == "purchase") & F.col("ts").isNotNull())
         .select("store_id", cal.week_start("ts", scheme).alias("week_start"), "category",
                 strip_ws("item").alias("item"), "amount"))
    g = _sections(gathered(d, "store_id", "week_start"), ["store_id", "week_start"],
                  {"total": [], "category": ["category"], "item": ["item"]},
                  [total("amount").alias("amount")])
    week = Window.partitionBy("store_id", "week_start")
    week_total = F.max(F.when(F.col("section") == "total", F.col("amount"))).over(week)
    g = (g.withColumn("label", F.when(F.col("section") == "category", F.col("category"))
                      .when(F.col("section") == "item", F.col("item")))
         .where((F.col("section") == "total") | F.col("label").isNotNull())
         .withColumn("pct", F.when(F.col("section") == "category",
                                   F.coalesce(pct("amount", week_total), F.lit(0.0)))))
    ranked = g.withColumn("position", F.row_number().over(
        Window.partitionBy("store_id", "week_start", "section")
        .orderBy(F.col("amount").desc(), F.col("label").asc())))
    return ranked.select(*[F.col(k).cast(_LINE_TYPES[k]).alias(k) if k in _LINE_TYPES
                           else F.col(k) for k in keys])


def spend_summary_report(e: DataFrame) -> DataFrame:
    """Per store, all time: grand total, category shares of the total
    (uncategorised rows count in it; null when it is zero) and trimmed item
    totals, each section ranked by amount. One aggregation pass."""
    keys = ("store_id", "section", "position", "label", "amount", "pct")
    d = (e.where(F.col("kind") == "purchase")
         .select("store_id", "category", strip_ws("item").alias("item"), "amount"))
    g = _sections(d, ["store_id"], {"total": [], "category": ["category"], "item": ["item"]},
                  [total("amount").alias("amount")])
    store = Window.partitionBy("store_id")
    grand = F.max(F.when(F.col("section") == "total", F.col("amount"))).over(store)
    g = (g.withColumn("label", F.when(F.col("section") == "category", F.col("category"))
                      .when(F.col("section") == "item", F.col("item")))
         .where((F.col("section") == "total") | F.col("label").isNotNull())
         .withColumn("pct", F.when(F.col("section") == "category", pct("amount", grand))))
    ranked = g.withColumn("position", F.row_number().over(
        Window.partitionBy("store_id", "section")
        .orderBy(F.col("amount").desc(), F.col("label").asc())))
    return ranked.select(*[F.col(k).cast(_LINE_TYPES[k]).alias(k) for k in keys])
