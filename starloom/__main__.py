"""Command line: load a warehouse, or export the reports.

    python -m starloom load    --bronze DIR --warehouse DIR [--until "2025-06-30 23:00"]
    python -m starloom land    --bronze DIR --feed NAME --arrival DATE --delivery NAME FILE ...
    python -m starloom reports (--warehouse DIR | --bronze DIR) --out DIR [--only NAME ...]
    python -m starloom show    --bronze DIR NAME
"""

from __future__ import annotations

import argparse
import datetime as dt


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starloom")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="load every pending feed batch into a warehouse")
    load.add_argument("--bronze", required=True)
    load.add_argument("--warehouse", required=True)
    load.add_argument("--until", help="load batches up to this feed time only")
    rep = sub.add_parser("reports", help="export the reports as header CSV files")
    source = rep.add_mutually_exclusive_group(required=True)
    source.add_argument("--warehouse", help="report from the gold tables of a loaded warehouse")
    source.add_argument("--bronze", help="build the gold tables from raw feeds first")
    rep.add_argument("--out", required=True)
    rep.add_argument("--only", nargs="*")
    land = sub.add_parser("land", help="add delivered CSV files to a bronze feed")
    land.add_argument("--bronze", required=True)
    land.add_argument("--feed", required=True, choices=["customer_feed", "product_feed", "order_lines"])
    land.add_argument("--arrival", required=True, help="day (or hour, for order lines) of the load")
    land.add_argument("--delivery", required=True, help="name of the delivery; landing it again replaces it")
    land.add_argument("files", nargs="+")
    show = sub.add_parser("show", help="print the first rows of a named job")
    show.add_argument("--bronze", required=True)
    show.add_argument("name")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = (SparkSession.builder.appName("starloom")
             .config("spark.ui.enabled", "false")
             .config("spark.sql.adaptive.enabled", "true")
             .getOrCreate())
    if args.command == "load":
        from starloom.plans.warehouse import Warehouse

        until = dt.datetime.fromisoformat(args.until) if args.until else None
        wh = Warehouse(spark, args.warehouse)
        wh.load(args.bronze, until=until)
        wh.row_counts().show()
    elif args.command == "reports":
        from starloom.plans.exports import export_reports, gold_from_feeds, stored_gold
        from starloom.plans.warehouse import Warehouse

        gold = stored_gold(Warehouse(spark, args.warehouse)) if args.warehouse else gold_from_feeds(spark, args.bronze)
        for path in export_reports(gold, args.out, args.only):
            print(path)
    elif args.command == "land":
        from starloom.sources import feeds

        feed = {f.name: f for f in (feeds.CUSTOMER_FEED, feeds.PRODUCT_FEED, feeds.ORDER_FEED)}[args.feed]
        feeds.land_csv_files(spark, args.files, feed, dt.datetime.fromisoformat(args.arrival), args.bronze, args.delivery)
    else:
        from starloom.plans import dimensions, sales, silver, warehouse

        for mod in (silver, dimensions, sales, warehouse):
            if hasattr(mod, args.name):
                getattr(mod, args.name)(spark, args.bronze).show(40, truncate=False)
                break
        else:
            parser.error(f"unknown job {args.name}")


if __name__ == "__main__":
    main()
