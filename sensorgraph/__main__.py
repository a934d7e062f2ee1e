"""Run one job and write its result: ``python -m sensorgraph <job> <base_folder> <output>``.

With spark-submit, ship the package with ``--py-files sensorgraph.zip`` and submit a one-line
driver file that calls ``sensorgraph.__main__.main()``. The session comes from the submitting
environment (master, ``spark.checkpoint.dir`` and the rest of the configuration).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from sensorgraph.plans import air_quality, comfort, home_queries, ingest, message_graph, sockets, windows

MODULES = (air_quality, comfort, windows, ingest, message_graph, home_queries, sockets)


def jobs() -> dict:
    """Every job of the plans modules: public functions taking ``(spark, base)``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                if list(inspect.signature(fn).parameters)[:2] == ["spark", "base"]:
                    found[name] = fn
    return found


def main(argv=None) -> None:
    known = jobs()
    parser = argparse.ArgumentParser(prog="sensorgraph", description="Run one sensorgraph job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("base", help="folder holding <table>.parquet datasets")
    parser.add_argument("output", help="where to write the result as Parquet")
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite", "append"])
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("sensorgraph-" + args.job).getOrCreate()
    known[args.job](spark, args.base).write.mode(args.mode).parquet(args.output)


if __name__ == "__main__":
    main()
