"""Command line: run one job over a folder of raw tables.

    spark-submit --py-files starforge.zip starforge/__main__.py refresh_warehouse /data/raw
    python -m starforge vehicles_by_county_and_type /data/raw --show 20
    python -m starforge --list

The session comes from the environment (spark-submit or SparkSession
defaults); the job's result is shown, or written as Parquet with --output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from starforge.jobs import incremental, insights, registry, sales, warehouse


def jobs() -> dict:
    found = {}
    for module in (registry, sales, warehouse, insights, incremental):
        for name in dir(module):
            if name.startswith("run_"):
                found[name[len("run_"):]] = getattr(module, name)
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starforge", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--output", help="write the result as Parquet to this folder instead")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder; use --list")
    spark = (
        SparkSession.builder.appName(f"starforge-{args.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    result = available[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
