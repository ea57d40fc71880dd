"""Command-line entry point for the batch jobs (``spark-submit``-friendly).

    python -m activity_engine convert-csv      --csv DIR --out DIR [--dataset NAME]
    python -m activity_engine convert-datasets --root DIR --out DIR [--datasets NAME ...]
    python -m activity_engine active-users     (--root | --csv) DIR --out DIR [--as-of YYYY-MM-DD]
    python -m activity_engine session-metrics  (--root | --csv) DIR --out DIR [--from-csv]
    python -m activity_engine csv-reports      --csv DIR --profiles DIR --out DIR [--as-of YYYY-MM-DD]
    python -m activity_engine repair-users     --root DIR --out DIR
    python -m activity_engine skew-join        --root DIR --out DIR [--optimized] [--partitions N]

``--root`` is the folder holding the tables, ``--csv`` one of CSV files with
header lines; results are written as Parquet to ``--out`` (replacing it).  Cluster settings come from ``spark-submit``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from activity_engine.operators import sessions as se
from activity_engine.plans import jobs
from activity_engine.plans.user_tables import repair_user_ids
from activity_engine.schemas import INTERACTION_CSV_SCHEMA, INTERACTIONS, PROFILE_CSV_SCHEMA, PROFILES
from activity_engine.sources import tables
from activity_engine.sources.files import csv_to_parquet, read_csv, write_parquet

CSV_SCHEMAS = {INTERACTIONS: INTERACTION_CSV_SCHEMA, PROFILES: PROFILE_CSV_SCHEMA}


INPUTS = {"--root": "folder holding the tables", "--csv": "folder of CSV files with header lines"}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="activity_engine", description="User-activity batch jobs on Spark.")
    sub = parser.add_subparsers(dest="job", required=True)

    def job(name: str, help_text: str, *inputs: str) -> argparse.ArgumentParser:
        p = sub.add_parser(name, help=help_text)
        source = p.add_mutually_exclusive_group(required=True)
        for option in inputs or ("--root",):
            source.add_argument(option, help=INPUTS[option])
        p.add_argument("--out", required=True, help="output folder (replaced)")
        return p

    files = job("convert-csv", "convert a folder of CSV files to typed Parquet", "--csv")
    files.add_argument("--dataset", choices=sorted(CSV_SCHEMAS), default=INTERACTIONS, help="what the files hold")
    convert = job("convert-datasets", "convert CSV export lines to typed Parquet, one folder per dataset")
    convert.add_argument("--datasets", nargs="*", default=None, help="dataset names (default: all declared)")
    active = job("active-users", "daily and monthly active users from the interaction CSV export", "--root", "--csv")
    active.add_argument("--as-of", type=dt.date.fromisoformat, default=None, help="reporting date (default: today)")
    sessions = job("session-metrics", "per-user mean session length and actions per session", "--root", "--csv")
    sessions.add_argument("--from-csv", action="store_true", help="read the CSV export instead of Parquet")
    both = job("csv-reports", "convert both CSV datasets, report active users and sessions by period", "--csv")
    both.add_argument("--profiles", required=True, help="folder of profile CSV files with header lines")
    both.add_argument("--as-of", type=dt.date.fromisoformat, default=None, help="reporting date (default: today)")
    job("repair-users", "interactions with every user id in one form, and the list of changed ids")
    join = job("skew-join", "events joined to profile rows with hot user ids salted")
    join.add_argument("--optimized", action="store_true", help="salt only keys above 5%% and merge-join")
    join.add_argument("--partitions", type=int, default=75, help="partitions for the optimized join")
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.job == "convert-csv":
        csv_to_parquet(spark, args.csv, args.out, CSV_SCHEMAS[args.dataset])
        return
    if args.job == "convert-datasets":
        jobs.convert_datasets(
            spark, tables.csv_lines(spark, args.root), tables.dataset_columns(spark, args.root), args.out, args.datasets
        )
        return
    if args.job == "csv-reports":
        report = jobs.csv_folder_reports(spark, args.csv, args.profiles, args.out, args.as_of or dt.date.today())
        write_parquet(report, f"{args.out}/report")
        return
    if args.job == "repair-users":
        events, profiles = tables.interactions(spark, args.root), tables.profiles(spark, args.root)
        changed = repair_user_ids(events, profiles, f"{args.out}/{INTERACTIONS}")
        write_parquet(changed, f"{args.out}/changed_ids")
        return
    if args.job == "active-users":
        as_of = args.as_of or dt.date.today()
        if args.csv:
            result = jobs.active_users(read_csv(spark, args.csv, INTERACTION_CSV_SCHEMA), as_of)
        else:
            result = jobs.active_users_job(spark, args.root, as_of)
    elif args.job == "session-metrics" and args.csv:
        result = se.user_session_metrics(se.session_table(read_csv(spark, args.csv, INTERACTION_CSV_SCHEMA)))
    elif args.job == "session-metrics":
        result = (jobs.session_metrics_job if args.from_csv else jobs.session_metrics_parquet_job)(spark, args.root)
    elif args.optimized:
        result = jobs.skew_join_optimized_job(spark, args.root, args.partitions)
    else:
        result = jobs.skew_join_job(spark, args.root)
    write_parquet(result, args.out)


def main(argv: list[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"activity_engine {args.job}").getOrCreate()
    run(spark, args)
    return 0


if __name__ == "__main__":
    sys.exit(main())
