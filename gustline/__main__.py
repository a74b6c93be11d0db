"""Run one plan or job over a folder of tables and write its result as Parquet.

    spark-submit --py-files gustline.zip gustline/__main__.py plans.messages:run_latest_alert /data/wind --out /data/out/alerts
    python -m gustline streaming.jobs:run_history_job /data/wind --out /data/out/history

The target is ``<module under gustline>:<function taking (spark, data_dir)>``.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(target: str):
    """The function named by ``<module under gustline>:<function>``."""
    module, _, name = target.partition(":")
    if not name:
        raise SystemExit(f"expected <module>:<function>, got {target!r}")
    return getattr(importlib.import_module(f"gustline.{module}"), name)


def main(argv=None) -> None:
    """Run the target over ``data_dir`` and write its result to ``--out``."""
    parser = argparse.ArgumentParser(prog="gustline", description=__doc__.splitlines()[0])
    parser.add_argument("target", help="module:function, e.g. plans.messages:run_latest_alert")
    parser.add_argument("data_dir", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--out", required=True, help="where to write the result as Parquet")
    parser.add_argument("--mode", default="errorifexists", help="write mode for --out")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"gustline {args.target}").getOrCreate()
    resolve(args.target)(spark, args.data_dir).write.mode(args.mode).parquet(args.out)


if __name__ == "__main__":
    main()
