"""Unit prices paid for items: over time in one store, and against all stores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cafebooks.functions.numeric import total, total_quantity
from cafebooks.operators.periods import dated
from cafebooks.operators.ranking import positions
from cafebooks.session import checkpointed
from cafebooks.sources.ledgers import gathered, trimmed_item


def _priced(e: DataFrame) -> DataFrame:
    """Dated purchases of a named item with an amount and a quantity above zero;
    returns and free items have no price."""
    return dated(e.where((F.col("kind") == "purchase") & F.col("item").isNotNull()
                         & (F.col("amount") > 0) & (F.col("quantity") > 0)))


def _ratio(a: Column | str, b: Column | str) -> Column:
    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))
    return a.cast("double") / b.cast("double")


def item_price_changes(e: DataFrame) -> DataFrame:
    """Per store, item and month, the average unit price and its ratio to that of
    the item's previous purchase month in the store (null for the first)."""
    before = F.lag("unit_price").over(Window.partitionBy("store_id", "item").orderBy("year", "month"))
    return (_priced(e).groupBy("store_id", trimmed_item("item").alias("item"), "year", "month")
            .agg(total_quantity("quantity").alias("quantity"), total("amount").alias("amount"))
            .withColumn("unit_price", _ratio("amount", "quantity"))
            .withColumn("price_ratio", F.col("unit_price") / before))


def store_prices_vs_network(e: DataFrame) -> DataFrame:
    """Per store, item and year, the average unit price against that of all stores.

    Items are compared whatever their case. The network's figures are rolled up
    from the stores' sums and joined back, so that an item bought everywhere is
    never gathered in one task.
    """
    store = (_priced(e).groupBy(F.lower(trimmed_item("item")).alias("item"), "year", "store_id")
             .agg(total_quantity("quantity").alias("quantity"), total("amount").alias("amount")))
    network = store.groupBy("item", "year").agg(
        F.count(F.lit(1)).alias("stores"), _ratio(F.sum("amount"), F.sum("quantity")).alias("network_price"))
    unit_price = _ratio("amount", "quantity")
    return store.join(network, ["item", "year"]).select(
        "item", "year", "store_id", "quantity", "amount", unit_price.alias("unit_price"), "stores", "network_price",
        F.when(F.col("stores") == 1, F.lit(1.0)).otherwise(unit_price / F.col("network_price")).alias("price_ratio"))


def _medians(rows: DataFrame, group: list[str], value: str, name: str) -> DataFrame:
    """The exact median per group, the mean of the middle two where there are two.

    Rows are numbered across slices of the sorted table, so that a group of any size is
    spread over many tasks.
    """
    placed = positions(rows.select(*group, value), group, [F.col(value)], "_place", kind="long")
    middle = placed.join(rows.groupBy(*group).agg(F.count(F.lit(1)).alias("_n")), group).where(
        "_place = (_n + 1) div 2 or _place = (_n + 2) div 2")
    return middle.groupBy(*group).agg(F.avg(value).alias(name))


def price_outliers(e: DataFrame, spreads: float = 5.0, share: float = 0.1, large: int = 1_000_000) -> DataFrame:
    """Purchase lines whose unit price is far from what the store usually pays for the item.

    Usual is the median of all years; the spread is the median distance from it. Listed are
    lines off by more than ``spreads`` spreads and by more than ``share`` of the usual price.

    The lines of an item in a store are gathered in one partition, where both medians are
    taken. Items with more than ``large`` lines in a store are spread over many tasks.
    """
    item = ["store_id", "item"]
    lines = checkpointed(_priced(e).select("source_file", "row_num", "store_id", "ts", F.lower(trimmed_item("item")).alias("item"),
                                           _ratio("amount", "quantity").alias("unit_price")))
    off = F.abs(F.col("unit_price") - F.col("usual_price"))
    # At most one item for every ``large`` lines.
    big = checkpointed(lines.groupBy(*item).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > large).select(*item))
    together = Window.partitionBy(*item)
    priced = (gathered(lines.join(F.broadcast(big), item, "left_anti"), *item)
              .withColumn("usual_price", F.median("unit_price").over(together)).withColumn("_off", off)
              .withColumn("spread", F.median("_off").over(together)))
    if not big.isEmpty():
        spread_out = lines.join(F.broadcast(big), item, "left_semi")
        spread_out = checkpointed(spread_out.join(_medians(spread_out, item, "unit_price", "usual_price"), item)
                                  .withColumn("_off", off))
        priced = priced.unionByName(spread_out.join(_medians(spread_out, item, "_off", "spread"), item))
    return (priced.where((F.col("_off") > spreads * F.col("spread")) & (F.col("_off") > share * F.col("usual_price")))
            .select("source_file", "row_num", "store_id", "ts", "item", "unit_price", "usual_price", "spread"))
