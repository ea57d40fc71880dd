"""Erasing users from stored tables, nightly loads, and open sessions: stops, repeats and odd rows."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random

import pytest
from pyspark.sql import functions as F

from activity_engine.operators.concurrency import peak_concurrent_sessions
from activity_engine.plans import nightly, user_tables
from activity_engine.runtime import local_path, new_work_dir
from tests.conftest import rows_of


def files_of(folder):
    return {
        path: os.stat(path).st_mtime_ns
        for path in glob.glob(f"{local_path(folder)}/**/part-*", recursive=True)
    }


@pytest.fixture
def people(spark):
    """Rows of made-up users in several spellings, with nulls and repeats."""
    users = ["a", " A", "a ", "b", "B", None, "", "c d", *(f"u{i}" for i in range(30))]
    return spark.createDataFrame([(u, i) for i, u in enumerate(users * 2)] + [("b", 3)], "user_id string, n int")


def test_erasing_users_takes_every_spelling_and_nothing_else(spark, people):
    path, staged = new_work_dir(spark, "people"), new_work_dir(spark, "staged")
    user_tables.store_by_user(people, path, parts=8)
    before = files_of(path)
    assert user_tables.erase_users(spark, path, staged, ["nobody", None], parts=8) == 0
    assert files_of(path) == before
    assert user_tables.erase_users(spark, path, staged, ["A", "A "], parts=8) == 6
    rest = people.where("user_id is null or lower(trim(user_id)) <> 'a'")
    assert rows_of(user_tables.stored_rows(spark, path)) == rows_of(rest)
    # Only one of the eight parts was written again.
    gone = {os.path.dirname(p) for p in before.keys() - files_of(path).keys()}
    assert len(gone) == 1
    assert user_tables.erase_users(spark, path, staged, ["a"], parts=8) == 0


def test_a_part_can_lose_all_its_rows(spark):
    path, staged = new_work_dir(spark, "people"), new_work_dir(spark, "staged")
    only = spark.createDataFrame([("a", 1), ("A", 2)], "user_id string, n int")
    user_tables.store_by_user(only, path, parts=4)
    assert user_tables.erase_users(spark, path, staged, ["a"], parts=4) == 2
    assert user_tables.stored_rows(spark, path).count() == 0


@pytest.mark.parametrize("step", [1, 2])
def test_a_stopped_erasure_is_finished_by_the_next_run(spark, people, monkeypatch, step):
    path, staged = new_work_dir(spark, "people"), new_work_dir(spark, "staged")
    user_tables.store_by_user(people, path, parts=8)
    write, calls = user_tables.write_parquet, []

    def stopping(df, target, **how):
        calls.append(target)
        if len(calls) > step:
            raise RuntimeError("stopped")
        write(df, target, **how)

    monkeypatch.setattr(user_tables, "write_parquet", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        user_tables.erase_users(spark, path, staged, ["a"], parts=8)
    monkeypatch.setattr(user_tables, "write_parquet", write)
    user_tables.erase_users(spark, path, staged, ["b"], parts=8)
    rest = people.where("user_id is null or lower(trim(user_id)) not in ('a', 'b')")
    assert rows_of(user_tables.stored_rows(spark, path)) == rows_of(rest)


def csv_lines(spark, files):
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(["header", *lines], 1)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_nightly_loads_equal_one_load_and_touch_only_new_dates(spark, monkeypatch):
    # Made-up lines: repeats within and across files, one bad line, one without a time.
    first = {"a.csv": ["u1,2024-01-01 10:00:00,view,p1,5,1", "u1,2024-01-01 10:00:00,view,p1,5,1", "u2,2024-01-02 00:00:00,edit,,-4,"]}
    second = {"b.csv": ["u1,2024-01-01 10:00:00,view,p1,5,1", "u1,2024-01-03 10:00:00,view,p1,5,1", "u1,,view,p1,5,1", "bad"], "c.csv": []}
    load = nightly.NightlyLoad(spark, new_work_dir(spark, "nightly"))
    assert load.daily_activity().count() == 0
    assert load.run(csv_lines(spark, first)) == 1
    before = files_of(load.activity)
    load.store(csv_lines(spark, first | second))  # stopped before its files were recorded
    assert load.run(csv_lines(spark, first | second)) == 2
    assert before.items() <= files_of(load.activity).items()
    after = files_of(os.path.dirname(load.activity))
    assert load.run(csv_lines(spark, first | second)) == 0 and files_of(os.path.dirname(load.activity)) == after
    day = dt.date(2024, 1, 1)
    want = [(day, "u1", 1, 1, 5), (day + dt.timedelta(1), "u2", 1, 0, 0), (day + dt.timedelta(2), "u1", 1, 1, 5)]
    assert sorted(map(tuple, load.daily_activity().collect())) == want
    assert [(r.file_name, r.line_no, r.reason) for r in spark.read.parquet(load.quarantine).collect()] == [("b.csv", 5, "field_count")]
    assert spark.read.parquet(load.interactions).count() == 4

    whole = nightly.NightlyLoad(spark, new_work_dir(spark, "nightly"))
    whole.run(csv_lines(spark, first | second))
    assert rows_of(whole.daily_activity()) == rows_of(load.daily_activity())


def test_most_open_sessions_equal_a_plain_count(spark):
    chosen, base = random.Random(4), dt.datetime(2024, 2, 27, 20)
    spans = []
    for _ in range(150):
        start = base + dt.timedelta(minutes=chosen.randrange(3000))
        spans.append((start, start + dt.timedelta(minutes=chosen.choice([-5, 0, 1, 30, 90, 2000]))))
    spans += [(None, base), (base, None), (base + dt.timedelta(days=9), base + dt.timedelta(days=9, hours=30)), spans[0]]
    df = spark.createDataFrame(spans, "session_start timestamp_ntz, last_end timestamp_ntz").select(
        F.col("session_start").cast("timestamp"), F.col("last_end").cast("timestamp")
    )
    valid = [(s, e) for s, e in spans if s and e and e > s]
    want = {}
    for date in {s.date() for s, _ in valid}:
        moments = [dt.datetime.combine(date, dt.time())] + sorted(s for s, _ in valid if s.date() == date)
        counts = [sum(s <= m < e for s, e in valid) for m in moments]
        want[date] = (max(counts), moments[counts.index(max(counts))])
    got = peak_concurrent_sessions(df).withColumn("peak_at", F.col("peak_at").cast("timestamp_ntz")).collect()
    assert {r.date: (r.peak_sessions, r.peak_at) for r in got} == want and len(got) == len(want)
    assert peak_concurrent_sessions(df.limit(0)).count() == 0
