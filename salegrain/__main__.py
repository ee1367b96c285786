"""Command line: run one job over a landed folder, e.g. with spark-submit.

    spark-submit --py-files salegrain.zip salegrain/__main__.py build_star /data/landed
    python -m salegrain median_by_year_type /data/landed --master "local[8]" --show 50
    python -m salegrain export_star_csv /data/landed --output /data/out/manifest

Every job of ``salegrain.plans.queries`` can be named. The result is shown,
or written as Parquet to ``--output`` (a new folder).
"""

from __future__ import annotations

import argparse
import inspect

from salegrain.plans import queries
from salegrain.session import build_session


def jobs() -> dict[str, object]:
    return {name: fn for name, fn in inspect.getmembers(queries, inspect.isfunction)
            if fn.__module__ == queries.__name__ and not name.startswith("_")
            and list(inspect.signature(fn).parameters) == ["spark", "folder"]}


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="salegrain", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("folder", help="folder holding the landed tables")
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--output", default=None, help="write the result as Parquet here")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = available[args.job](spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
