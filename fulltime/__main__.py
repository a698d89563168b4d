"""Run one named job over a folder of tables and store its result.

    python -m fulltime standings /data/tables /data/out/standings --param start=2023-08-01 \\
        --param end=2024-05-31

The result is written as Parquet (``--format csv`` for CSV with a header) to a path that must not
exist yet. ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from fulltime import jobs
from fulltime.plans.tables import export_csv
from fulltime.session import build_session


def job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
    )


def typed(text: str, default: object) -> object:
    """A command-line value as the type of the parameter's default."""
    if isinstance(default, bool):
        if text.lower() not in ("true", "false"):
            raise ValueError(f"need true or false, not {text!r}")
        return text.lower() == "true"
    return int(text) if isinstance(default, int) else text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fulltime", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--param", action="append", default=[], help="name=value passed to the job")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--master", default=None, help="Spark master; omit inside spark-submit")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.tables_dir or not args.out:
        parser.error("need a job name (see --list), a tables folder and an output path")
    params = dict(p.split("=", 1) for p in args.param)
    known = inspect.signature(getattr(jobs, args.job)).parameters
    if unknown := set(params) - set(known):
        parser.error(f"{args.job} has no parameter {', '.join(sorted(unknown))}")
    params = {name: typed(text, known[name].default) for name, text in params.items()}
    if "ingested_at" in params:
        params["ingested_at"] = dt.datetime.fromisoformat(params["ingested_at"])
    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.tables_dir, **params)
    if args.format == "csv":
        export_csv(result, args.out)
    else:
        result.write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
