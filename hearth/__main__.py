"""Run the monthly refresh from the command line (or with spark-submit).

    python -m hearth tables  <folder of Parquet feeds> <warehouse folder>
    python -m hearth raw     <warehouse folder> name=path [name=path ...]

``tables`` reads one ``<name>.parquet`` per feed; ``raw`` reads the publishers'
files, one path or glob per feed name (see ``hearth.sources.raw``). Both store
and validate the fact table and the zip dimension and print one line per table.
"""

from __future__ import annotations

import argparse
import sys

from hearth import tables as TB
from hearth.plans import warehouse
from hearth.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m hearth", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="source", required=True)
    from_tables = sub.add_parser("tables", help="feeds stored as Parquet tables")
    from_tables.add_argument("data_dir")
    from_tables.add_argument("out_root")
    from_raw = sub.add_parser("raw", help="feeds in their publishers' file formats")
    from_raw.add_argument("out_root")
    from_raw.add_argument("paths", nargs="+", metavar="name=path")
    for command in (from_tables, from_raw):
        command.add_argument("--force", action="store_true",
                             help="rebuild the appraisal staging table from unchanged inputs too")
    args = parser.parse_args(argv)

    spark = build_session("hearth-monthly-refresh")
    if args.source == "tables":
        summary = warehouse.build_warehouse(spark, TB.load_all(spark, args.data_dir),
                                            args.out_root, args.force)
    else:
        paths = dict(p.split("=", 1) for p in args.paths)
        missing = [n for n in TB.RAW_TABLES if n not in paths]
        if missing:
            parser.error(f"no path for {', '.join(missing)}")
        summary = warehouse.build_warehouse_from_raw(spark, paths, args.out_root, args.force)
    for row in summary.collect():
        print(f"{row.table_name}\trows={row.row_count}\tpassed={row.passed}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
