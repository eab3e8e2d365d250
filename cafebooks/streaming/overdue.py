"""A watch on quarterly workbooks: which stores have not sent theirs in time.

Two streams meet in one keyed state per store and quarter: the workbooks that are
expected, and the sheets of workbooks as they are loaded. The clock is the load time
itself. When it passes a due day, a timer reports the workbooks that are still missing;
when one arrives later, its report is completed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cafebooks.streaming.upsert import append_part, read_parts

KEY = ["store_id", "year", "quarter"]
EXPECTED_SCHEMA = "store_id bigint, year int, quarter int, due_on date"
REPORT_SCHEMA = f"{EXPECTED_SCHEMA}, arrived_at timestamp"
# A load may reach the stream so much later than others with a later load time.
DISORDER = dt.timedelta(days=1)
_DAY = dt.timedelta(days=1)


def expected_workbooks(stores: DataFrame, first_year: int = 2022, last_year: int = 2025, days: int = 30) -> DataFrame:
    """One row for each quarter in which a store was open, with the day until which its
    workbook is due, ``days`` after the quarter's end."""
    quarter = F.explode(F.sequence(F.make_date(F.lit(first_year), F.lit(1), F.lit(1)),
                                   F.make_date(F.lit(last_year), F.lit(10), F.lit(1)), F.expr("interval 3 months")))
    last_day = F.date_sub(F.add_months("_first", 3), 1)
    return (stores.withColumn("_first", quarter)
            .where((F.col("opened_on") <= last_day) & (F.col("closed_on").isNull() | (F.col("closed_on") > F.col("_first"))))
            .select("store_id", F.year("_first").alias("year"), F.quarter("_first").alias("quarter"),
                    F.date_add(last_day, days).alias("due_on")))


def _follow(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Report one store's quarter when its workbook is overdue, and again when it arrives."""
    due, arrived, reported = state.get if state.exists else (None, None, False)
    before = arrived
    if not state.hasTimedOut:
        for frame in frames:
            dues, arrivals = frame["due_on"].dropna(), frame["loaded_at"].dropna()
            due = dues.iloc[0] if len(dues) else due
            arrived = min([*arrivals, *([arrived] if arrived else [])], default=None)
    if due is not None:
        # The watermark stays behind the latest load by the disorder that is allowed for.
        deadline = int((dt.datetime.combine(due, dt.time()) + _DAY - DISORDER).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
        now = state.getCurrentWatermarkMs()
        if arrived is None and not reported and now < deadline:
            state.setTimeoutTimestamp(deadline - 1)
        elif arrived is None and not reported or arrived != before and (reported or arrived.date() > due) or (
                arrived is not None and not reported and arrived.date() > due):
            reported = True
            yield pd.DataFrame({"store_id": [key[0]], "year": [key[1]], "quarter": [key[2]], "due_on": [due],
                                "arrived_at": pd.Series([arrived], dtype="datetime64[us]")})
    state.update((due, arrived, reported))


def stream_overdue_workbooks(spark: SparkSession, expected: str, sheets: str, result: str, checkpoint: str,
                             available_now: bool = True):
    """Start the watch; returns the started query.

    ``expected`` is a folder where :func:`expected_workbooks` rows arrive as Parquet files,
    ``sheets`` one for the sheets of loaded workbooks, in order of their load times.
    Reports go to ``result``, a partition for each micro-batch, which a repeated one
    replaces. :func:`read_overdue` reads them. Of several loads of a workbook the first
    counts. With ``available_now`` the query stops after the files present.
    """
    name = r"(?:^|/)livro_(\d{4})-T([1-4])_[^/]*$"
    due = spark.readStream.schema(EXPECTED_SCHEMA).parquet(expected).withColumn("loaded_at", F.lit(None).cast("timestamp"))
    loads = (spark.readStream.schema(spark.read.parquet(sheets).schema).parquet(sheets)
             .select(F.col("store_id").cast("bigint").alias("store_id"),
                     *(F.regexp_extract("source_file", name, i).try_cast("int").alias(c) for i, c in ((1, "year"), (2, "quarter"))),
                     F.lit(None).cast("date").alias("due_on"), F.col("loaded_at").cast("timestamp").alias("loaded_at")))
    # Loads of other files have no quarter. They only move the clock.
    events = due.unionByName(loads).withWatermark("loaded_at", f"{int(DISORDER.total_seconds())} seconds")
    reports = events.groupBy(*KEY).applyInPandasWithState(
        _follow, REPORT_SCHEMA, "due date, arrived timestamp, reported boolean", "append", GroupStateTimeout.EventTimeTimeout)
    writer = reports.writeStream.foreachBatch(lambda batch, number: append_part(batch, result, number)).option(
        "checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_overdue(spark: SparkSession, result: str) -> DataFrame:
    """Workbooks that were or are overdue, with their arrival if there is one."""
    arrived = F.col("arrived_at").cast("timestamp_ntz")
    return (read_parts(spark, result, REPORT_SCHEMA).groupBy(*KEY, "due_on").agg(F.min("arrived_at").alias("arrived_at"))
            .where(F.col("arrived_at").isNull() | (arrived.cast("date") > F.col("due_on")))
            .select(*KEY, "due_on", arrived.alias("arrived_at"), F.datediff(arrived, "due_on").alias("days_late")))
