"""Command line: run one job over a folder of tables and write or show its result.

    python -m marquee list
    python -m marquee run genre_sales --root /data/movies --show 20
    python -m marquee run movie_month_detail --root /data/movies --out /data/out/detail --format parquet
    python -m marquee run load_movie_database --root /data/inputs
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marquee.plans import analyses, dashboard, feed, load, maintenance, registry, reports, streams
from marquee.session import build_session

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Every job that reads the tables under a root folder."""
    out: dict[str, Job] = {}
    for module in (reports, analyses, feed, registry, load, maintenance, streams):
        for name in dir(module):
            fn = getattr(module, name)
            if (callable(fn) and getattr(fn, "__module__", "") == module.__name__
                    and not name.startswith("_") and fn.__code__.co_varnames[:2] == ("spark", "root")):
                out[name] = fn
    out["dashboard_render"] = dashboard.dashboard_render
    out["dashboard_slider_page"] = dashboard.dashboard_slider_page
    return dict(sorted(out.items()))


def month_choice(text: str) -> list[str]:
    """Months named one by one, or all months of a range ``first..last``."""
    if ".." not in text:
        return text.split(",")
    first, last = (12 * int(m[:4]) + int(m[5:7]) - 1 for m in text.split(".."))
    return [f"{m // 12}-{m % 12 + 1:02d}" for m in range(first, last + 1)]


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="python -m marquee", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = p.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--root", required=True, help="folder holding <table>.parquet for each table")
    run.add_argument("--out", help="write the result here")
    run.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    run.add_argument("--months", type=month_choice, help="reports only: months like 2026-02,2026-04 or a range 2026-02..2026-04")
    run.add_argument("--genres", type=lambda text: text.split(","), help="reports only: genres, separated by commas")
    args = p.parse_args(argv)

    table = jobs()
    if args.command == "list":
        for name, fn in table.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in table:
        print(f"unknown job {args.job!r}; see 'list'", file=sys.stderr)
        return 2
    chosen = {k: v for k, v in (("months", args.months), ("genres", args.genres)) if v}
    if not chosen.keys() <= inspect.signature(table[args.job]).parameters.keys():
        print(f"{args.job} takes no such filter", file=sys.stderr)
        return 2
    spark = build_session(f"marquee-{args.job}", master=args.master)
    df = table[args.job](spark, args.root, **chosen)
    if args.out:
        w = df.write.mode("errorifexists")
        if args.format == "csv":
            w = w.option("header", True)
        w.format(args.format).save(args.out)
    if args.show:
        df.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(df.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
