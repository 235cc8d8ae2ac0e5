"""Run pipeline specs from the command line.

    python -m sluice SPEC_OR_FOLDER [--var NAME=VALUE ...]

A spec file runs one pipeline; a folder runs every spec in it, in file name
order.  ``--var`` fills ``${NAME}`` placeholders in the specs.  The session
comes from the environment (``spark-submit`` settings or
``SparkSession.builder.getOrCreate()``), and one JSON line of row counts is
printed per pipeline.
"""

from __future__ import annotations

import argparse
import json
import os

from pyspark.sql import SparkSession

from sluice.plans.pipeline import run_pipeline, run_pipelines
from sluice.plans.spec import load_spec


def _variables(pairs: list[str]) -> dict[str, str]:
    out = {}
    for pair in pairs:
        name, sep, value = pair.partition("=")
        if not sep or not name:
            raise SystemExit(f"--var needs NAME=VALUE, got {pair!r}")
        out[name] = value
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sluice", description="Run pipeline specs on Spark.")
    parser.add_argument("spec", help="a .json/.yaml spec, or a folder of them")
    parser.add_argument("--var", action="append", default=[], help="NAME=VALUE for ${NAME} in the specs")
    args = parser.parse_args(argv)
    variables = _variables(args.var)
    spark = SparkSession.builder.appName("sluice").getOrCreate()
    if os.path.isdir(args.spec):
        rows = [r.asDict() for r in run_pipelines(spark, args.spec, variables).collect()]
    else:
        rows = [run_pipeline(spark, load_spec(args.spec, variables)).__dict__]
    for row in rows:
        print(json.dumps(row))


if __name__ == "__main__":
    main()
