"""Run a report job over a data folder and write its result as Parquet.

    python -m tradeflow JOB DATA_DIR OUTPUT [--param name=value ...]

``JOB`` is a name from ``tradeflow.plans.jobs.JOBS`` (e.g. ``cross_rate``);
parameters are passed to the job as keyword arguments (text values; ``k``,
``max_hops`` and ``threshold`` are converted to numbers).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tradeflow.plans.jobs import JOBS

def number(text: str) -> int | float:
    """A whole number stays one: some jobs count rows with ``k``, others scale by it."""
    return int(text) if text.lstrip("+-").isdigit() else float(text)


NUMERIC = {"k": number, "max_hops": int, "threshold": float, "partition": int, "start_offset": int, "end_offset": int}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tradeflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir")
    parser.add_argument("output")
    parser.add_argument("--param", action="append", default=[], help="name=value passed to the job")
    args = parser.parse_args(argv)
    params = {}
    for item in args.param:
        name, _, value = item.partition("=")
        params[name] = NUMERIC.get(name, str)(value)
    spark = SparkSession.builder.appName(f"tradeflow-{args.job}").getOrCreate()
    JOBS[args.job](spark, args.data_dir, **params).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
