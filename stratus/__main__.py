"""Run one named job from the command line and write its result.

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared/stratus --py-files stratus.zip \\
        stratus/__main__.py daily_city_temperature --tables hdfs:///warehouse/current --out hdfs:///reports/daily_temp

or locally: ``python -m stratus region_daily_revenue --tables ./tables --out ./out --format csv``.
A job name is any ``run_<name>`` function of the job modules; ``--list`` prints them.
"""

from __future__ import annotations

import argparse
import sys

from stratus.plans import building_blocks, models, orders, sales, weather, weather_checks

_MODULES = (sales, orders, weather, weather_checks, models, building_blocks)


def available_jobs() -> dict:
    jobs = {}
    for module in _MODULES:
        for attr in dir(module):
            fn = getattr(module, attr)
            if attr.startswith("run_") and callable(fn) and getattr(fn, "__module__", "") == module.__name__:
                jobs[attr[len("run_"):]] = fn
    return jobs


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="stratus", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, e.g. region_daily_revenue")
    parser.add_argument("--tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.tables or not args.out:
        parser.error("a known job name, --tables and --out are required")
    from stratus.session import build_session
    spark = build_session(args.master, app_name=f"stratus-{args.job}")
    result = jobs[args.job](spark, args.tables)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
