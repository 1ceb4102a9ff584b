"""Run one job from the command line.

    python -m counterline best_sellers_report /data/store n=20
    python -m counterline period_sales_report /data/store start=2026-06-01 end=2026-06-30
    python -m counterline --list

The job's rows are written as Parquet to ``--out`` (a new folder) or shown;
files the job promises go under ``counterline.output.dir``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

import counterline.plans as plans


def jobs() -> dict:
    """Every public job in ``counterline.plans`` by name."""
    found = {}
    for info in pkgutil.iter_modules(plans.__path__):
        if info.name == "common":
            continue
        module = importlib.import_module(f"counterline.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters.values())
                runnable = [p.name for p in params[:2]] == ["spark", "path"] and all(
                    p.default is not inspect.Parameter.empty for p in params[2:])
                if runnable:
                    found[name] = fn
    return found


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return {"true": True, "false": False}.get(text.lower(), text)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="counterline", description="Run a store job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("path", nargs="?", help="folder holding the <table>.parquet tables")
    parser.add_argument("params", nargs="*", help="job parameters as name=value")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--out", help="write the result rows as Parquet to this new folder")
    parser.add_argument("--master", help="Spark master, e.g. local[*]")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(table)))
        return
    if args.job not in table or not args.path:
        parser.error(f"unknown job {args.job!r} or missing path; see --list")
    from counterline.session import build_session
    spark = build_session(master=args.master)
    kwargs = dict(p.split("=", 1) for p in args.params)
    result = table[args.job](spark, args.path, **{k: _value(v) for k, v in kwargs.items()})
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
