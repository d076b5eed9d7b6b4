"""Run one job from the command line.

    python -m larkspur <job> <tables_dir> [--out PATH] [--show N]

``<job>`` is a function name from ``larkspur.jobs.catalogue``, ``.sensors``
or ``.text`` (for example ``genre_ratings`` or ``live_readings``); streaming
jobs take a landing folder instead of a tables folder and live in
``larkspur.jobs.streams``.  With ``--out`` the result is written as Parquet,
otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from larkspur.jobs import catalogue, sensors, streams, text

MODULES = (catalogue, sensors, text, streams)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m larkspur", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    parser.add_argument("source", help="tables folder (or landing folder for streams)")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"larkspur-{args.job}").getOrCreate()
    result = find_job(args.job)(spark, args.source)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
