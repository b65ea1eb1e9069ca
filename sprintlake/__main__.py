"""Run one job from the command line.

    python -m sprintlake round_position_analysis /path/to/tables --show 20
    python -m sprintlake numeric_profile /path/to/tables --output /shared/profile

The job's own outputs (tables, exported files) go to a fresh run folder, as
for every ``run_*`` job; ``--output`` also writes the returned rows as
Parquet to a folder that must not exist yet.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from sprintlake.plans import jobs


def available_jobs() -> dict:
    """Job name -> ``run_<name>`` function of ``sprintlake.plans.jobs``."""
    return {name[len("run_"):]: getattr(jobs, name) for name in dir(jobs) if name.startswith("run_")}


def main(argv: Sequence[str] | None = None) -> int:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m sprintlake", description="Run one sprintlake job.")
    parser.add_argument("job", choices=sorted(known), help="job to run")
    parser.add_argument("tables", help="folder holding the input Parquet tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 prints none)")
    parser.add_argument("--output", help="also write the result as Parquet to this new folder")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"sprintlake-{args.job}").getOrCreate()
    result = known[args.job](spark, args.tables)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
