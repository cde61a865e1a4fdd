"""Run one job from the command line, e.g. with spark-submit.

    python -m hiresight top_companies_all /data/jobboard --output /shared/out/top_companies
    python -m hiresight daily_load /data/jobboard --target /shared/store --param load_date=2022-07-10

The result is written as Parquet to ``--output`` when given, otherwise shown.
Parameters are passed as ``name=value``; dates are ISO ``yyyy-mm-dd``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from hiresight import jobs
from hiresight.session import build_session


def _job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and f.__module__ == jobs.__name__
                  and not n.startswith("_"))


def _value(text: str):
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        pass
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="hiresight", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=_job_names())
    parser.add_argument("source_dir", help="folder holding one <table>.parquet per table")
    parser.add_argument("--target", help="folder for the tables a writing job maintains")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--param", action="append", default=[], help="name=value")
    args = parser.parse_args(argv)

    spark = build_session()
    job = getattr(jobs, args.job)
    params = dict(p.split("=", 1) for p in args.param)
    kwargs = {k: _value(v) for k, v in params.items()}
    if args.target and "target_dir" in inspect.signature(job).parameters:
        kwargs["target_dir"] = args.target
    result = job(spark, args.source_dir, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
