"""Shared-folder helpers: fresh work folders and materialized tables."""

from __future__ import annotations

from activity_engine import runtime


def test_work_folders_are_fresh_and_under_the_checkpoint_folder(spark):
    root = runtime.shared_dir(spark)
    a, b = runtime.new_work_dir(spark, "x"), runtime.new_work_dir(spark, "x")
    assert a != b
    assert a.startswith(root.rstrip("/")) and b.startswith(root.rstrip("/"))


def test_materialized_table_keeps_rows_and_cuts_lineage(spark):
    df = spark.range(100).selectExpr("id", "id % 7 AS k").groupBy("k").count()
    stored = runtime.materialized(df, "test")
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, df.collect()))
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "FileScan parquet" in plan
