"""Command line: run one query over a folder of tables and show or save its rows.

    python -m cytocohort QUERY TABLES_DIR [--out PATH] [--show N] [--master URL]
    python -m cytocohort load_csv CSV_PATH STORE_DIR [--single-line] [--master URL]

QUERY is any function of ``cytocohort.plans.queries`` taking (spark, tables_dir),
for example responder_stats, frequency_table, store_tables or analysis_outputs.
With --out the result is written as CSV with a header; otherwise the first rows
are printed. load_csv loads a CSV export, or a folder of them, into the tables of a
store and prints how many rows each has; --single-line splits large files over many tasks,
for exports without line breaks inside fields.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cytocohort.plans import loading, queries
from cytocohort.session import build_session
from cytocohort.sources.exports import write_csv

HELPERS = {"lines", "raw_lines", "tables", "table_stream", "export_lines_stream"}


def available() -> list[str]:
    return sorted(
        name for name, fn in vars(queries).items()
        if inspect.isfunction(fn) and fn.__module__ == queries.__name__ and not name.startswith("_")
        and name not in HELPERS
    )


def load(argv: list[str]) -> int:
    parser = argparse.ArgumentParser(prog="cytocohort load_csv")
    parser.add_argument("csv_path")
    parser.add_argument("store_dir")
    parser.add_argument("--single-line", action="store_true",
                        help="no field holds a line break, so large files can be split over many tasks")
    parser.add_argument("--master", help="Spark master URL; by default the one the launcher sets")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    store = loading.load_csv(spark, args.csv_path, args.store_dir, multi_line=not args.single_line)
    loading.store_counts(spark, store).show(truncate=False)
    return 0


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["load_csv"]:
        return load(argv[1:])
    parser = argparse.ArgumentParser(prog="cytocohort", description=__doc__.split("\n")[0])
    parser.add_argument("query", choices=available(), metavar="QUERY")
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result as CSV to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master URL; by default the one the launcher sets")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    df = getattr(queries, args.query)(spark, args.tables_dir)
    if args.out:
        write_csv(df, args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
