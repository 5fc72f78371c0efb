"""Run any job from the command line or ``spark-submit``.

Examples::

    python -m shopsnap feature_snapshot --source /data/shop/extract --run-date 2025-10-01 \\
        --output /data/shop/features/run_date=2025-10-01
    spark-submit --py-files shopsnap.zip shopsnap/__main__.py publish_snapshot_csv \\
        --source /data/shop/extract --param output_root=/data/shop/published
    python -m shopsnap profile_keys --source /data/shop/extract --show

The job's result is written as Parquet to ``--output``, or printed with
``--show``.  ``--param name=value`` passes further job arguments; a value with
commas becomes a list, and so does any value of an argument that takes a list.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from shopsnap.plans import jobs


def _job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn)
        and not name.startswith("_")
        and name != "sources"
        and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_root"]
    )


def _parse_params(items: list[str]) -> dict:
    out = {}
    for item in items:
        key, _, value = item.partition("=")
        if not key or not _:
            raise SystemExit(f"--param expects name=value, got {item!r}")
        if "," in value:
            parts = [v for v in value.split(",") if v]
            out[key] = tuple(int(p) if p.isdigit() else p for p in parts)
        elif value.isdigit():
            out[key] = int(value)
        else:
            out[key] = value
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shopsnap", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=_job_names())
    parser.add_argument("--source", required=True, help="folder holding shop_*.parquet")
    parser.add_argument("--run-date", help="YYYY-MM-DD, for jobs that take one")
    parser.add_argument("--param", action="append", default=[], help="further job argument, name=value")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", action="store_true", help="print the result")
    args = parser.parse_args(argv)

    fn = getattr(jobs, args.job)
    params = _parse_params(args.param)
    if args.run_date:
        params["run_date"] = args.run_date
    accepted = inspect.signature(fn).parameters
    unknown = set(params) - set(accepted)
    if unknown:
        raise SystemExit(f"{args.job} does not take {sorted(unknown)}")
    for name, value in params.items():
        if isinstance(accepted[name].default, (tuple, list)) and not isinstance(value, tuple):
            params[name] = (value,)

    spark = SparkSession.builder.appName(f"shopsnap-{args.job}").getOrCreate()
    result = fn(spark, args.source, **params)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show or not args.output:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
