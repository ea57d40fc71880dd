"""Properties on the real tables: layout independence, idempotent writes, totals."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from activity_engine import runtime
from activity_engine.operators import active_users as au
from activity_engine.operators import sessions as se
from activity_engine.plans import jobs
from activity_engine.sources import tables
from tests.conftest import data_dir


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_results_do_not_depend_on_partitioning(spark):
    events = tables.interactions(spark, data_dir("odd"))
    one, many = events.repartition(1), events.repartition(13, "page_id")
    assert _rows(au.daily_active_users(one)) == _rows(au.daily_active_users(many))
    assert _rows(se.session_table(one)) == _rows(se.session_table(many))


def test_session_actions_add_up(spark):
    events = tables.interactions(spark, data_dir("odd"))
    sessions = se.session_table(events)
    totals = sessions.agg(F.sum("actions"), F.sum("events")).collect()[0]
    assert totals[0] == events.where(F.col("action_type").isNotNull()).count()
    assert totals[1] == events.count()


def test_converting_twice_leaves_the_same_rows(spark):
    root = data_dir("sf0.001")
    out = runtime.new_work_dir(spark, "convert-test")
    lines, columns = tables.csv_lines(spark, root), tables.dataset_columns(spark, root)
    first = jobs.convert_datasets(spark, lines, columns, out)
    once = {name: _rows(spark.read.parquet(path)) for name, path in first.items()}
    jobs.convert_datasets(spark, lines, columns, out)
    twice = {name: _rows(spark.read.parquet(path)) for name, path in first.items()}
    assert once == twice
    assert set(once) == {"user_interactions", "user_metadata"}


def test_unknown_dataset_fails_before_writing(spark):
    root = data_dir("sf0.001")
    out = runtime.new_work_dir(spark, "convert-test")
    with pytest.raises(ValueError, match="unknown datasets: nope"):
        jobs.convert_datasets(spark, tables.csv_lines(spark, root), tables.dataset_columns(spark, root), out, ["user_metadata", "nope"])
    assert not os.path.exists(runtime.local_path(out))


def test_month_law_on_the_tables(spark):
    from activity_engine.plans import reports

    root = data_dir("odd")
    daily = reports.daily_active_users(spark, root).collect()
    monthly = {(r["year"], r["month"]): r["monthly_active_users"] for r in reports.monthly_active_users(spark, root).collect()}
    by_month: dict = {}
    for r in daily:
        by_month.setdefault((r["date"].year, r["date"].month), []).append(r["daily_active_users"])
    assert by_month.keys() == monthly.keys()
    for key, counts in by_month.items():
        assert max(counts) <= monthly[key] <= sum(counts)
