"""Command line: run a named query or one of the jobs.

    python -m shopsignal query NAME --source DIR [--show N]
    python -m shopsignal refresh --source DIR --root DIR [--format parquet]
    python -m shopsignal end-to-end --source DIR --root DIR
    python -m shopsignal dashboard --root DIR [--format parquet]
    python -m shopsignal list

``--source`` is a folder holding the input tables as ``<name>.parquet``
(order_lines, support_tweets, tweet_annotations, sales_topic, tweets_topic,
support_customers, keyword_rules). Jobs that start from CSV exports, such as ``end-to-end``,
read ``order_lines.csv`` and ``support_tweets.csv`` there. Jobs store their tables under ``--root``.
"""

from __future__ import annotations

import argparse
import sys

from shopsignal.plans import core, customers, ingest, jobs, models, sales, steps, support
from shopsignal.plans.inputs import load_rules, read_export
from shopsignal.session import build_session

QUERY_MODULES = [core, customers, ingest, sales, support, models, steps]


def named_queries() -> dict:
    found = {}
    for module in QUERY_MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "source_dir"):
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shopsignal")
    sub = parser.add_subparsers(dest="command", required=True)
    q = sub.add_parser("query")
    q.add_argument("name")
    q.add_argument("--source", required=True)
    q.add_argument("--show", type=int, default=20)
    for name in ("refresh", "end-to-end"):
        p = sub.add_parser(name)
        p.add_argument("--source", required=True)
        p.add_argument("--root", required=True)
        p.add_argument("--format", default="parquet")
    d = sub.add_parser("dashboard")
    d.add_argument("--root", required=True)
    d.add_argument("--format", default="parquet")
    sub.add_parser("list")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(named_queries().items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0

    spark = build_session()
    if args.command == "query":
        named_queries()[args.name](spark, args.source).show(args.show, truncate=False)
    elif args.command == "refresh":
        layout = jobs.RefreshLayout(args.root)
        jobs.load_both_bronze(spark, layout, core.topic_source(args.source, "sales"), core.topic_source(args.source, "tweets"), args.format)
        jobs.refresh_gold(spark, layout, load_rules(spark, args.source), args.format)
    elif args.command == "dashboard":
        jobs.refresh_dashboard(spark, jobs.RefreshLayout(args.root), args.format).show(1000, truncate=False)
    elif args.command == "end-to-end":
        ingest.run_end_to_end(
            spark,
            read_export(spark, args.source, "order_lines"),
            read_export(spark, args.source, "support_tweets"),
            load_rules(spark, args.source),
            args.root,
        ).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
