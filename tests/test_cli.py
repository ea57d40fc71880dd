"""The command-line entry point runs the jobs against a table folder."""

from __future__ import annotations

import datetime as dt

import pytest

from activity_engine import cli, runtime
from tests.conftest import data_dir


def test_convert_chosen_datasets(spark):
    out = runtime.new_work_dir(spark, "cli-test")
    cli.run(spark, cli.build_parser().parse_args(["convert-datasets", "--root", data_dir("sf0.001"), "--out", out, "--datasets", "user_metadata"]))
    assert spark.read.parquet(f"{out}/user_metadata").count() > 0


def test_active_users_writes_both_grains(spark):
    out = runtime.new_work_dir(spark, "cli-test")
    args = cli.build_parser().parse_args(["active-users", "--root", data_dir("sf0.001"), "--out", out, "--as-of", "2025-04-01"])
    cli.run(spark, args)
    assert {r[0] for r in spark.read.parquet(out).select("grain").distinct().collect()} == {"day", "month"}


def test_jobs_read_a_folder_of_csv_files(spark, tmp_path):
    header = "user_id,timestamp,action_type,page_id,duration_ms,app_version\n"
    (tmp_path / "dt=1").mkdir()
    (tmp_path / "dt=1" / "a.csv").write_text(header + "u1,2024-03-02 10:00:00,view,p1,5000,1.0\n")
    (tmp_path / "b.csv").write_text(header + "u1,2024-03-01 10:00:00,view,p1,1000,1.0\nu2,2024-03-01 11:00:00,edit,p1,N/A,1.0\n")
    out = runtime.new_work_dir(spark, "cli-test")

    def result(*args: str) -> list[tuple]:
        cli.run(spark, cli.build_parser().parse_args([args[0], "--csv", str(tmp_path), "--out", f"{out}/{args[0]}", *args[1:]]))
        return [tuple(r) for r in spark.read.parquet(f"{out}/{args[0]}").collect()]

    assert sorted((r[0], r[4]) for r in result("convert-csv")) == [("u1", 1000), ("u1", 5000), ("u2", None)]
    days = [dt.date(2024, 3, 1), dt.date(2024, 3, 2)]
    assert sorted(result("active-users", "--as-of", "2024-04-01")) == [
        ("day", days[0], 2), ("day", days[1], 1), ("month", days[0], 2)
    ]
    assert {r[0] for r in result("session-metrics")} == {"u1", "u2"}


def test_csv_reports_write_tables_and_report(spark, tmp_path):
    for name, text in {
        "events": "user_id,timestamp,action_type,page_id,duration_ms,app_version\n"
        "u1,2024-03-31 23:50:00,view,p1,2000,1.0\nu1,2024-04-01 00:10:00,view,p1,4000,1.0\n,2024-04-02 00:00:00,view,p1,,1.0\n",
        "profiles": "user_id,join_date,country,device_type,subscription_type\nu1,2024-01-01,DE,desktop-mac,free\n",
    }.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "a.csv").write_text(text)
    out = runtime.new_work_dir(spark, "cli-test")
    folders = ["--csv", str(tmp_path / "events"), "--profiles", str(tmp_path / "profiles"), "--out", out]
    cli.run(spark, cli.build_parser().parse_args(["csv-reports", *folders, "--as-of", "2025-04-01"]))
    # The session that began before the first reported day belongs to no period.
    assert sorted(tuple(r) for r in spark.read.parquet(f"{out}/report").collect()) == [
        ("day", dt.date(2024, 4, 1), 1, 0, None), ("day", dt.date(2024, 4, 2), 0, 1, None),
        ("month", dt.date(2024, 4, 1), 1, 1, None),
    ]
    assert spark.read.parquet(f"{out}/user_metadata").count() == 1
    assert spark.read.parquet(f"{out}/user_session_metrics").count() == 2


def test_repairing_users_writes_the_table_and_the_changes(spark):
    out = runtime.new_work_dir(spark, "cli-test")
    cli.run(spark, cli.build_parser().parse_args(["repair-users", "--root", data_dir("odd"), "--out", out]))
    events = spark.read.parquet(f"{data_dir('odd')}/user_interactions.parquet")
    assert spark.read.parquet(f"{out}/user_interactions").count() == events.count()
    assert spark.read.parquet(f"{out}/changed_ids").columns == ["user_id", "repaired_id", "events", "has_profile"]


def test_unknown_job_is_rejected():
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["nope", "--root", "x", "--out", "y"])
