"""Command line: ``python -m loxlake <command> ...`` (or through spark-submit).

Commands:
  refresh SOURCE ROOT [--delimited]   full Bronze/Silver/Gold refresh; prints the load audit
  report NAME FOLDER [--out PATH] [--set KEY=VALUE ...]
                                      run one report over stored feeds; show it or write Parquet.
                                      --set gives its parameters, such as as_of=2024-06-30, days=7,
                                      k=20, months=6, city=Madrid or level=CRITICAL
  load SOURCE ROOT [--batch ID] [--delimited]
                                      take newly arrived feeds into a lakehouse that grows by loads
  streams MESSAGES ROOT [--once]      run both telemetry window streams (30-second trigger)
                                      until either stops; --once processes what is there and ends
"""

from __future__ import annotations

import argparse
import inspect
import sys

from loxlake.plans import increments, jobs, reports
from loxlake.session import build_session, use_job_settings
from loxlake.sources.feeds import read_feeds
from loxlake.sources.telemetry import read_messages
from loxlake.streaming import telemetry


def _parameters(parser: argparse.ArgumentParser, fn, settings: list[str]) -> dict:
    """A report's keyword arguments from KEY=VALUE texts, in the types of their defaults."""
    known, found = inspect.signature(fn).parameters, {}
    for setting in settings:
        key, given, value = setting.partition("=")
        if not given or key not in list(known)[2:]:
            parser.error(f"{fn.__name__} takes {', '.join(list(known)[2:]) or 'no parameters'}, not {setting!r}")
        kind = type(known[key].default)
        try:
            found[key] = kind(value) if kind in (int, float) else value
        except ValueError:
            parser.error(f"{key} must be a number, not {value!r}")
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="loxlake", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh")
    refresh.add_argument("source")
    refresh.add_argument("root")
    refresh.add_argument("--delimited", action="store_true", help="feeds are tab-separated exports")
    report = sub.add_parser("report")
    report.add_argument("name")
    report.add_argument("folder")
    report.add_argument("--out")
    report.add_argument("--set", action="append", default=[], metavar="KEY=VALUE", dest="settings")
    load = sub.add_parser("load")
    load.add_argument("source")
    load.add_argument("root")
    load.add_argument("--batch")
    load.add_argument("--delimited", action="store_true", help="feeds are tab-separated exports")
    streams = sub.add_parser("streams")
    streams.add_argument("messages", help="folder (or file) of stored message envelopes")
    streams.add_argument("root")
    streams.add_argument("--once", action="store_true")
    args = parser.parse_args(argv)

    spark = use_job_settings(build_session("loxlake"))
    if args.command == "refresh":
        feeds = read_feeds(spark, args.source, fmt="delimited" if args.delimited else "parquet")
        jobs.refresh_lakehouse(spark, feeds, args.root).show(50, truncate=False)
    elif args.command == "load":
        feeds = read_feeds(spark, args.source, fmt="delimited" if args.delimited else "parquet")
        new = increments.take_in_load(spark, feeds, args.root, args.batch)
        print("taken in" if new else "taken in before")
    elif args.command == "report":
        fn = getattr(reports, args.name, None)
        if fn is None or args.name.startswith("_"):
            parser.error(f"unknown report {args.name!r}")
        df = fn(spark, args.folder, **_parameters(parser, fn, args.settings))
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(100, truncate=False)
    else:
        queries = telemetry.start_telemetry(read_messages(spark, args.messages, streaming=True),
                                            read_messages(spark, args.messages, streaming=True),
                                            args.root, available_now=args.once)
        if args.once:
            for query in queries:
                query.awaitTermination()
        else:
            telemetry.run_until_any_stops(spark, queries)
    return 0


if __name__ == "__main__":
    sys.exit(main())
