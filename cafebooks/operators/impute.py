"""Predicting the purchase category of rows where the sheet left it blank.

The model is a set of frequency tables learned with aggregates, so training
and prediction are ordinary distributed group-bys and joins:

1. the store's most frequent category for the normalised item name
   (trimmed, lower-cased) -- stores spell categories their own way;
2. else the most frequent category of that item across all stores, written
   the way this store writes it (its most frequent spelling of the same
   lower-cased category), or as most stores write it;
3. else the store's most frequent category; else the overall one.

Ties go to the smallest category in binary order. Every prediction is a
category seen in the labelled rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cafebooks.functions.text import strip_ws


def _norm_item() -> Column:
    return F.lower(strip_ws("item"))


# Frequency tables of the model: name -> (grouping keys, counted value, output name).
_TABLES = {
    "store_item": (["store_id", "norm"], "category", "store_item_cat"),
    "item": (["norm"], "lower_category", "item_lower"),
    "store_spelling": (["store_id", "lower_category"], "category", "store_spelling"),
    "spelling": (["lower_category"], "category", "spelling"),
    "store": (["store_id"], "category", "store_cat"),
    "overall": ([], "category", "overall_cat"),
}
_COLUMNS = ["store_id", "norm", "category", "lower_category"]


def train_category_model(labelled: DataFrame) -> dict[str, DataFrame]:
    """Frequency tables from purchase entries with a category.

    Rows are counted once by all columns; the six tables are rolled up from those
    counts (GROUPING SETS). Then each keeps its most frequent value per key (ties: smallest value).
    """
    rows = labelled.where(F.col("category").isNotNull()).select(
        "store_id", "category", _norm_item().alias("norm"),
        F.lower("category").alias("lower_category"))
    sets = {name: [*keys, value] for name, (keys, value, _) in _TABLES.items()}
    counts = (rows.groupBy(*_COLUMNS).agg(F.count(F.lit(1)).alias("_rows"))
              .groupingSets(list(sets.values()), *_COLUMNS)
              .agg(F.sum("_rows").alias("_n"), F.grouping_id().alias("_gid")))

    def gid(cols):
        return sum(1 << (len(_COLUMNS) - 1 - i) for i, c in enumerate(_COLUMNS) if c not in cols)

    model = {}
    for name, (keys, value, out) in _TABLES.items():
        part = counts.where(F.col("_gid") == gid(sets[name]))
        if "norm" in keys:
            part = part.where(F.col("norm").isNotNull())
        best = F.min(F.struct((-F.col("_n")).alias("n"), F.col(value).alias("v")))
        k = keys or ["_all"]
        if not keys:
            part = part.withColumn("_all", F.lit(1))
        model[name] = part.groupBy(*k).agg(best.alias("_b")).select(*k, F.col("_b.v").alias(out))
    return model


def predict_category(model: dict[str, DataFrame], rows: DataFrame) -> DataFrame:
    """Adds ``predicted`` to purchase entries (any category value)."""
    r = rows.withColumn("norm", _norm_item()).withColumn("_all", F.lit(1))
    r = r.join(model["store_item"], ["store_id", "norm"], "left")
    r = r.join(model["item"], ["norm"], "left")
    r = r.join(model["store_spelling"].withColumnRenamed("lower_category", "item_lower"),
               ["store_id", "item_lower"], "left")
    r = r.join(model["spelling"].withColumnRenamed("lower_category", "item_lower"),
               ["item_lower"], "left")
    r = r.join(model["store"], ["store_id"], "left")
    # One row by construction (an aggregate without grouping keys).
    r = r.join(F.broadcast(model["overall"]), ["_all"], "left")
    predicted = F.coalesce("store_item_cat", "store_spelling", "spelling", "store_cat",
                           "overall_cat")
    return r.withColumn("predicted", predicted).drop(
        "norm", "_all", "store_item_cat", "item_lower", "store_spelling", "spelling",
        "store_cat", "overall_cat")


def impute_missing_category(purchases: DataFrame) -> DataFrame:
    """A predicted category for each purchase entry whose category is null."""
    model = train_category_model(purchases)
    targets = purchases.where(F.col("category").isNull())
    return predict_category(model, targets).select(
        "source_file", "row_num", "store_id", F.col("predicted").alias("category"))


def holdout_split(purchases: DataFrame, fraction: float = 0.1) -> tuple[DataFrame, DataFrame]:
    """Labelled rows split by a hash of (source_file, row_num): (train, held out)."""
    labelled = purchases.where(F.col("category").isNotNull())
    bucket = F.pmod(F.xxhash64("source_file", "row_num"), F.lit(1000))
    held = bucket < int(round(fraction * 1000))
    return labelled.where(~held), labelled.where(held)


def holdout_accuracy(purchases: DataFrame, fraction: float = 0.1) -> DataFrame:
    """Share of held-out labelled rows whose category a model trained on the
    rest predicts exactly; one row (rows, correct, accuracy)."""
    train, test = holdout_split(purchases, fraction)
    scored = predict_category(train_category_model(train), test)
    return scored.agg(F.count(F.lit(1)).alias("rows"),
                      F.count(F.when(F.col("predicted") == F.col("category"), 1)).alias("correct")
                      ).withColumn("accuracy", F.col("correct") / F.col("rows"))
