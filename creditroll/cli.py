"""Command-line interface for running batch jobs and catalog queries."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame

from creditroll.jobs import ingest, load, publish, refresh, rollups
from creditroll.session import start_session

# Maps each command to its job function and the path arguments that follow the SparkSession.
JOBS = {
    "ingest": (ingest.run_ingest, ["input_dir", "output_dir"]),
    "refresh": (refresh.run_full_refresh, ["input_dir", "output_dir"]),
    "load-names": (load.load_name_dump, ["dump", "output_dir"]),
    "load-titles": (load.load_title_dump, ["dump", "output_dir"]),
    "load": (load.load_dumps, ["name_dump", "title_dump", "output_dir"]),
    "roll-up": (rollups.roll_up_folder, ["credits_dir", "output_dir"]),
    "import-rollup": (rollups.import_legacy_rollup, ["rollup_dir"]),
    "publish": (publish.publish_reports, ["tables_dir"]),
    "feed": (publish.read_summary_feed, ["report_csv"]),
    "residuals": (ingest.read_residuals, ["tables_dir"]),
}

_PACKAGES = (
    "plans",
    "jobs",
    "quality",
    "insights",
    "incremental",
    "streaming",
    "graph",
    "sketches",
    "learning",
)
_RECIPE_MODULES = ("files", "rows", "joins", "totals", "values")


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions that take a SparkSession and a catalog directory, keyed by name."""
    modules = [f"{package}.queries" for package in _PACKAGES] + [
        f"recipes.{topic}" for topic in _RECIPE_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(
            import_module(f"creditroll.{module}"), inspect.isfunction
        )
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, print its result and optionally save it."""
    queries = available_queries()
    parser = _parser(queries)
    args = parser.parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name}: {_get_docstring_summary(query)}"
                for name, query in queries.items()
            )
        )
        return

    if args.command == "query":
        job, path_args = queries[args.name], (
            ["data_dir", "output_dir"] if args.output_dir else ["data_dir"]
        )
        if path_args[-1] not in inspect.signature(job).parameters:
            parser.error(
                f"{args.name} stores no tables of its own; use --save to keep its result"
            )
    else:
        job, path_args = JOBS[args.command]

    spark = start_session(args.master)
    job_kwargs = {"by_header": True} if getattr(args, "by_header", False) else {}
    result = job(
        spark, *[getattr(args, path_arg) for path_arg in path_args], **job_kwargs
    )
    if args.save:
        result.write.parquet(args.save)
        result = spark.read.parquet(args.save)
    result.show(args.show, truncate=60)


def _parser(queries: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="Spark master; leave out under spark-submit"
    )
    common_parser.add_argument(
        "--save",
        metavar="PATH",
        help="also store the whole result as Parquet in a new folder",
    )
    common_parser.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=20,
        help="rows to print (default 20)",
    )

    parser = argparse.ArgumentParser(prog="creditroll", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (job, path_args) in JOBS.items():
        job_parser = subparsers.add_parser(
            name, parents=[common_parser], help=_get_docstring_summary(job)
        )
        for path_arg in path_args:
            job_parser.add_argument(path_arg)
        if "by_header" in inspect.signature(job).parameters:
            job_parser.add_argument(
                "--by-header",
                action="store_true",
                help="find dump columns by name, not position",
            )
    query_parser = subparsers.add_parser(
        "query", parents=[common_parser], help="Run a query on a catalog folder."
    )
    query_parser.add_argument("name", choices=sorted(queries), metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "output_dir", nargs="?", help="where a query that stores tables keeps them"
    )
    subparsers.add_parser("list", help="List the queries.")
    return parser


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
