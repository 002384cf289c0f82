"""Run one job over a folder of tables and write its result.

    python -m staylens.plans.run batch.extended_preferences /data/tables /data/out/prefs
    python -m staylens.plans.run audits.booking_funnel /data/tables /data/out/funnel --format json

The job is named as ``<module>.<function>`` of ``staylens.plans`` (``batch``, ``audits``,
``streams`` or ``publishing``); every such function takes the session and the tables folder.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from staylens.sources.bookings import data_format

MODULES = ("batch", "audits", "streams", "publishing")


def resolve(job: str):
    """The job function named ``<module>.<function>``."""
    module, _, name = job.partition(".")
    if module not in MODULES or not name or name.startswith("_"):
        raise SystemExit(f"unknown job {job!r}; name it as <module>.<function>, module one of {MODULES}")
    function = getattr(importlib.import_module(f"staylens.plans.{module}"), name, None)
    if not callable(function):
        raise SystemExit(f"unknown job {job!r}")
    return function


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="staylens.plans.run", description=__doc__.split("\n")[0])
    p.add_argument("job", help="<module>.<function>, e.g. batch.extended_preferences")
    p.add_argument("tables", help="folder holding bookings, weather_feed and preference_docs")
    p.add_argument("output", help="folder to write the result to (must not exist)")
    p.add_argument("--format", default="parquet", help="output format (parquet, avro, json, csv...)")
    args = p.parse_args(argv)
    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"staylens {args.job}").getOrCreate()
    job(spark, args.tables).write.format(data_format(args.format)).mode("errorifexists").save(args.output)


if __name__ == "__main__":
    main()
