"""Upserting workbook loads and replacing output partitions."""

from __future__ import annotations

import datetime as dt
import time
from decimal import Decimal
from pathlib import Path

import pandas as pd
from cafebooks.sources.ledgers import ENTRY_SCHEMA
from cafebooks.streaming.upsert import append_part, compact, read_current, upsert_loads

T = dt.datetime


def _entries(spark, rows):
    # Made-up entries: only file, row, load time and amount vary.
    full = [(1, "purchase", f, n, at, T(2025, 1, 1), "c", "i", None, Decimal(a))
            for f, n, at, a in rows]
    return spark.createDataFrame(full, ENTRY_SCHEMA)


def _state(spark, target):
    return sorted((r["source_file"], r["row_num"], r["loaded_at"], str(r["amount"]))
                  for r in read_current(spark, target, ENTRY_SCHEMA).collect())


def test_newer_load_replaces_older_is_ignored_replay_changes_nothing(spark, scratch):
    target = f"{scratch}/entries"
    first = _entries(spark, [("f1", 2, T(2025, 1, 5), "10.00"), ("f1", 3, T(2025, 1, 5), "20.00"),
                             ("f2", 2, T(2025, 1, 6), "5.00")])
    upsert_loads(first, target)
    # f1 reloaded: row 3 is gone, row 2 changed, row 4 added; two copies of row 4.
    second = _entries(spark, [("f1", 2, T(2025, 3, 1), "11.00"), ("f1", 4, T(2025, 3, 1), "7.00"),
                              ("f1", 4, T(2025, 3, 1), "7.00")])
    upsert_loads(second, target)
    after = _state(spark, target)
    assert after == [("f1", 2, T(2025, 3, 1), "11.00"), ("f1", 4, T(2025, 3, 1), "7.00"),
                     ("f2", 2, T(2025, 1, 6), "5.00")]
    upsert_loads(second, target)  # re-applying a batch
    assert _state(spark, target) == after
    upsert_loads(first, target)  # an older load of f1 and the same load of f2
    assert _state(spark, target) == after


def test_batch_with_several_loads_keeps_the_latest(spark, scratch):
    target = f"{scratch}/entries2"
    batch = _entries(spark, [("f1", 2, T(2025, 1, 5), "10.00"), ("f1", 9, T(2025, 1, 5), "1.00"),
                             ("f1", 2, T(2025, 2, 5), "12.00")])
    upsert_loads(batch, target)
    assert _state(spark, target) == [("f1", 2, T(2025, 2, 5), "12.00")]


def test_stale_empty_and_replayed_batches(spark, scratch):
    target = f"{scratch}/log"
    upsert_loads(_entries(spark, []), target, batch_id=0)
    assert _state(spark, target) == []
    new = _entries(spark, [("f1", 2, T(2025, 3, 1), "11.00")])
    upsert_loads(new, target, batch_id=1)
    written = {p: p.stat().st_mtime_ns for p in Path(target).rglob("*.parquet")}
    upsert_loads(_entries(spark, [("f1", 2, T(2025, 1, 5), "10.00")]), target, batch_id=2)
    upsert_loads(_entries(spark, []), target, batch_id=3)
    # Earlier batches' files are untouched, and the stale load changes nothing.
    assert all(p.stat().st_mtime_ns == at for p, at in written.items())
    assert _state(spark, target) == [("f1", 2, T(2025, 3, 1), "11.00")]
    upsert_loads(new, target, batch_id=1)
    assert _state(spark, target) == [("f1", 2, T(2025, 3, 1), "11.00")]
    compact(spark, target, f"{scratch}/fresh", ENTRY_SCHEMA)
    assert _state(spark, f"{scratch}/fresh") == _state(spark, target)


def test_upsert_job_equals_batch_entries(spark, small_dir):
    from cafebooks.plans import jobs
    inc = jobs.upsert_reloaded_workbooks(spark, small_dir, years_per_batch=1)
    full = jobs.load_ledger_entries(spark, small_dir)
    assert inc.count() == full.count()
    assert inc.exceptAll(full).count() == 0 and full.exceptAll(inc).count() == 0


def test_a_batch_is_written_as_its_rows_come(spark, scratch):
    target = f"{scratch}/streamed"

    def rows(frames):
        for _ in frames:
            for _ in range(2):  # more than the buffers between Python and Spark hold
                yield pd.DataFrame({"id": range(100_000), "file_open": False})
            end = time.monotonic() + 15
            while not (found := any(Path(target).rglob("*.parquet"))) and time.monotonic() < end:
                time.sleep(0.1)
            yield pd.DataFrame({"id": [-1], "file_open": [found]})

    slow = spark.range(1, numPartitions=1).mapInPandas(rows, "id long, file_open boolean")
    append_part(slow.union(slow.where("false")), target, 0)
    assert [r["file_open"] for r in spark.read.parquet(target).where("id = -1").collect()] == [True]
