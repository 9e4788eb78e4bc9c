"""Run one job from the command line.

    spark-submit --py-files compraflow.zip compraflow/__main__.py JOB TABLES_DIR [--output PATH] [--show N]
    python -m compraflow latest_year_method_spend /data/procurement --show 20

TABLES_DIR holds releases.parquet, packages.parquet and release_feed.parquet. With
--output the result is written there as Parquet; otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from compraflow import jobs
from compraflow.session import build_session


def available_jobs() -> dict:
    """Public functions of compraflow.jobs that take (spark, tables_dir)."""
    found = {}
    for name, member in inspect.getmembers(jobs, inspect.isfunction):
        if member.__module__ != jobs.__name__ or name.startswith(("_", "read_")) or name.endswith("_of"):
            continue
        if list(inspect.signature(member).parameters) == ["spark", "tables_dir"]:
            found[name] = member
    return found


def main(argv: list[str] | None = None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="compraflow", description="Run one procurement job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("tables_dir")
    parser.add_argument("--output", help="write the result here as Parquet (a path that does not exist yet)")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; leave unset under spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = known[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
