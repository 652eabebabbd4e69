"""Run one job from the command line and write its result as parquet.

    python -m tumbleweed minute_rollup /data/tables /data/out/minute_rollup \\
        --conf spark.checkpoint.dir=hdfs:///shared/tumbleweed

Jobs are the functions of ``tumbleweed.plans`` that take (spark, tables_dir).
"""

from __future__ import annotations

import argparse

from tumbleweed.plans import (
    accounting,
    archive,
    changelogs,
    decoding,
    dimensions,
    gateways,
    lateness,
    nightly,
    outages,
    partials,
    rollups,
    streams,
    time_units,
    unusual,
)
from tumbleweed.session import build_session

JOB_MODULES = (
    rollups, decoding, dimensions, changelogs, partials, archive, lateness, outages, gateways, streams,
    accounting, nightly, time_units, unusual,
)


def available_jobs() -> dict:
    jobs = {}
    for module in JOB_MODULES:
        for name in getattr(module, "JOBS", ()):
            jobs[name] = getattr(module, name)
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="tumbleweed", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", help="where to write the result (parquet)")
    parser.add_argument("--master", default=None)
    parser.add_argument("--conf", action="append", default=[], help="key=value Spark setting")
    args = parser.parse_args(argv)
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(args.master, f"tumbleweed-{args.job}", conf)
    jobs[args.job](spark, args.tables_dir).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
