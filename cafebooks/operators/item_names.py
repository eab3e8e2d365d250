"""Item names across purchases: misspellings, and items that are bought together."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cafebooks.functions import calendar as cal
from cafebooks.functions.text import strip_ws
from cafebooks.session import checkpointed


@F.pandas_udf("string")
def without_accents(names: pd.Series) -> pd.Series:
    """Names in canonical decomposition, nonspacing marks dropped."""
    def plain(name: str) -> str:
        return name if name.isascii() else "".join(
            c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn")
    return names.map(plain)


def _variants(names: DataFrame) -> DataFrame:
    """Every name as it is and with each character left out, as hashes."""
    def without(i: Column) -> Column:
        rest = F.concat(F.substring("name", 1, i - 1), F.substring("name", i + 1, F.length("name")))
        return F.struct(F.xxhash64(rest).alias("rest"), i.alias("place"), F.substring("name", i, F.lit(1)).alias("letter"))

    whole = F.struct(F.xxhash64("name").alias("rest"), F.lit(0).alias("place"), F.lit("").alias("letter"))
    each = F.concat(F.array(whole), F.transform(F.sequence(F.lit(1), F.length("name")), without))
    return names.select("store_id", "name", "entries", F.inline(each))


def item_name_clusters(e: DataFrame, times: int = 5, shortest: int = 5) -> DataFrame:
    """Per store and item name, the name that it stands for.

    Names are compared without surrounding white space, case and accents. One edit
    separates a misspelled name from the right one: a character too many, too few or
    wrong, or two neighbours swapped. The right one has ``times`` as many entries at
    least; both have ``shortest`` characters. Of several the commonest counts, then the
    first in order. A right name may itself stand for another.

    Names one edit apart leave the same rest when a character is taken out of one or
    both, so a join on these rests finds them without comparing all names of a store.
    """
    raw = (e.groupBy("store_id", F.lower(strip_ws("item")).alias("name")).agg(F.count(F.lit(1)).alias("entries"))
           .where("name is not null"))
    names = checkpointed(raw.groupBy("store_id", without_accents("name").alias("name"))
                         .agg(F.sum("entries").alias("entries")).where("name <> ''"))
    variants = _variants(names.where(F.length("name") >= shortest))
    right = variants.where(F.col("entries") >= times).select(
        "store_id", "rest", *(F.col(c).alias(f"_{c}") for c in ("name", "entries", "place", "letter")))
    one_edit = (F.expr("place = 0 or _place = 0 or place = _place or abs(place - _place) = 1 and letter = _letter")
                & (F.levenshtein("name", "_name", 2) >= 0))
    best = F.min(F.struct(-F.col("_entries"), "_name"))
    stands_for = checkpointed(
        variants.join(right, ["store_id", "rest"]).where((F.col("_entries") >= times * F.col("entries")) & one_edit)
        .groupBy("store_id", "name").agg(best.getField("_name").alias("item")))
    while True:  # every step is as long as all before it; a name's entries bound their number
        further = stands_for.select("store_id", F.col("name").alias("item"), F.col("item").alias("_next"))
        longer = checkpointed(stands_for.join(further, ["store_id", "item"], "left"))
        if longer.where("_next is not null").isEmpty():
            break
        stands_for = longer.select("store_id", "name", F.coalesce("_next", "item").alias("item"))
    return names.join(stands_for, ["store_id", "name"], "left").select(
        "store_id", "name", "entries", F.coalesce("item", "name").alias("item"))


def items_bought_together(e: DataFrame, percent: int = 10) -> DataFrame:
    """Pairs of items that are in at least ``percent`` percent of all baskets.

    A basket is what one store bought from a Sunday to a Saturday. An item of a common
    pair is as common itself, so rarer items go before pairs are formed, and the few
    that remain bound a basket's pairs.
    """
    item = F.lower(strip_ws("item"))
    baskets = checkpointed(e.where("ts is not null").select("store_id", cal.sunday_week("ts").alias("week"), item.alias("item"))
                           .where("item <> ''").distinct())
    total = baskets.select("store_id", "week").distinct().count()
    common = checkpointed(baskets.groupBy("item").agg(F.count(F.lit(1)).alias("baskets"))
                          .where(F.col("baskets") * 100 >= total * percent))
    kept = baskets.join(common, "item", "left_semi").groupBy("store_id", "week").agg(F.collect_list("item").alias("items"))
    first = kept.select("items", F.explode("items").alias("item_a"))
    pairs = (first.select("item_a", F.explode(F.filter("items", lambda i: i > F.col("item_a"))).alias("item_b"))
             .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("baskets"))
             .where(F.col("baskets") * 100 >= total * percent))
    a, b = (common.select(F.col("item").alias(f"item_{x}"), F.col("baskets").alias(f"baskets_{x}")) for x in "ab")
    return pairs.join(a, "item_a").join(b, "item_b").select(
        "item_a", "item_b", "baskets", "baskets_a", "baskets_b",
        (F.col("baskets").cast("double") * total / (F.col("baskets_a").cast("double") * F.col("baskets_b"))).alias("lift"))
