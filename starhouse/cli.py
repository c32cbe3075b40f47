"""Load, maintain and query a movie-ratings warehouse on Spark."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from starhouse.functions.ratings import MIN_VOTES
from starhouse.plans import migration
from starhouse.plans.delivery import STAGES, run_delivery
from starhouse.registry import discover_queries
from starhouse.reports import daily, rankings
from starhouse.reports.dashboard import GENRE_LIMIT, TITLE_LIMIT, load_dashboard
from starhouse.session import build_session
from starhouse.sources.csv_files import COMMON_NA_VALUES
from starhouse.sources.database import Database
from starhouse.sources.files import require_paths
from starhouse.sources.json_files import write_json
from starhouse.sources.parquet import write_table
from starhouse.sources.raw import RawZone
from starhouse.warehouse import compaction, transfer
from starhouse.warehouse.store import Warehouse

RANKINGS = {
    "movies": rankings.top_movies,
    "titles": rankings.top_titles,
    "genres": rankings.top_genres,
}
WRITERS = {"parquet": write_table, "json": write_json}
PREVIEW_ROWS = 50


def run(args: argparse.Namespace) -> int:
    """Take one delivery through ingest, validate, load and admin; exit with 1 if it is refused."""
    spark = build_session()
    outcome = run_delivery(
        args.ratings,
        args.movies,
        RawZone(spark, f"{args.warehouse}/raw"),
        Warehouse(spark, args.warehouse),
        only=args.only,
        skip_validate=args.skip_validate,
        na_values=(
            COMMON_NA_VALUES if args.missing_words == [] else args.missing_words or ()
        ),
    )
    for stage, status in outcome.stages.items():
        print(f"{stage}: {status}")
    return 1 if outcome.refusal else 0


def convert(args: argparse.Namespace) -> int:
    """Convert a legacy archive to the two canonical CSV files."""
    source = migration.LegacyFiles(args.ratings, args.items, args.vocabulary)
    print(
        *migration.convert_legacy_archive(build_session(), source, args.output),
        sep="\n",
    )
    return 0


def migrate(args: argparse.Namespace) -> int:
    """Convert a legacy archive and load it into a warehouse."""
    source = migration.LegacyFiles(args.ratings, args.items, args.vocabulary)
    loaded = migration.migrate(
        source, args.output, Warehouse(build_session(), args.warehouse)
    )
    print(f"added {loaded.users} users and {loaded.facts} facts")
    return 0


def adopt(args: argparse.Namespace) -> int:
    """Copy a warehouse out of a relational database, and show the copy's control totals."""
    database = Database(args.url, connections=args.connections)
    copy = transfer.import_database(build_session(), database, args.warehouse)
    transfer.control_totals(
        copy.facts.read(), copy.movies.read(), copy.users.read()
    ).show()
    return 0


def export(args: argparse.Namespace) -> int:
    """Write a warehouse as the two CSV files that another installation can ingest."""
    warehouse = _open_existing_warehouse(args)
    paths = f"{args.output}/ratings.csv", f"{args.output}/movies.csv"
    transfer.export_csv(warehouse.facts.read(), warehouse.movies.read(), *paths)
    print(*paths, sep="\n")
    return 0


def compact(args: argparse.Namespace) -> int:
    """Rewrite the months of the fact table that loads have left in many small files."""
    months = compaction.compact(_open_existing_warehouse(args).facts)
    print(f"compacted {len(months)} months")
    return 0


def top(args: argparse.Namespace) -> int:
    """Rank the best-rated movies, titles or genres of a warehouse."""
    warehouse = _open_existing_warehouse(args)
    facts = warehouse.facts.read(args.since)
    movies = warehouse.movies.read()
    return _output_results(
        RANKINGS[args.what](facts, movies, args.limit, args.min_votes), args, args.limit
    )


def series(args: argparse.Namespace) -> int:
    """Give ratings, active users and mean rating per day, from the stored daily metrics."""
    metrics = _open_existing_warehouse(args).daily_metrics.read()
    return _output_results(daily.daily_series(metrics, args.since), args)


def dashboard(args: argparse.Namespace) -> int:
    """Give the daily trend, the latest days, and the best titles and genres under one filter."""
    limits = args.title_limit, args.genre_limit
    report = load_dashboard(
        _open_existing_warehouse(args), args.since, args.min_votes, *limits
    )
    if args.output:
        return _output_results(report.as_table(), args)
    for name, rows in vars(report).items():
        print(name)
        _output_results(rows, args, max(PREVIEW_ROWS, *limits))
    return 0


def query(args: argparse.Namespace) -> int:
    """Run a named query over a folder of Parquet tables."""
    return _output_results(
        discover_queries()[args.name](build_session(), args.data), args
    )


def queries(_: argparse.Namespace) -> int:
    """List the named queries."""
    for name, function in discover_queries().items():
        print(f"{name:32}{inspect.getdoc(function).splitlines()[0]}")
    return 0


def _open_existing_warehouse(args: argparse.Namespace) -> Warehouse:
    warehouse = Warehouse(build_session(), args.warehouse)
    require_paths(warehouse.spark, warehouse.facts.path)
    return warehouse


def _output_results(
    rows: DataFrame, args: argparse.Namespace, shown: int = PREVIEW_ROWS
) -> int:
    if args.output:
        WRITERS[args.format](rows, args.output)
    else:
        rows.show(shown, truncate=60)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        handler: Callable[[argparse.Namespace], int],
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(handler.__name__, help=handler.__doc__)
        sub.description = handler.__doc__
        sub.set_defaults(handler=handler)
        if handler in (run, migrate, adopt, export, compact, top, series, dashboard):
            sub.add_argument(
                "--warehouse", required=True, help="the warehouse's root folder"
            )
        if handler in (top, series, dashboard):
            sub.add_argument(
                "--since", type=date.fromisoformat, help="first day, as YYYY-MM-DD"
            )
        if handler in (top, dashboard):
            sub.add_argument("--min-votes", type=int, default=MIN_VOTES)
        if handler in (top, series, dashboard, query):
            sub.add_argument(
                "--output", help="write all rows to this folder instead of a preview"
            )
            sub.add_argument("--format", choices=WRITERS, default="parquet")
        return sub

    sub = command(run)
    sub.add_argument(
        "--ratings", help="CSV file or folder of parts; only the ingest needs it"
    )
    sub.add_argument(
        "--movies", help="CSV file or folder of parts; only the ingest needs it"
    )
    sub.add_argument("--only", choices=STAGES, help="run just this stage")
    sub.add_argument(
        "--skip-validate", action="store_true", help="leave out the quality gate"
    )
    sub.add_argument(
        "--missing-words",
        nargs="*",
        metavar="WORD",
        help="land these words as null; without any, the common ones such as NA and null",
    )

    for sub in (command(convert), command(migrate)):
        sub.add_argument("--ratings", required=True, help="the tab-separated ratings")
        sub.add_argument("--items", required=True, help="the pipe-separated movies")
        sub.add_argument(
            "--vocabulary", help="the genre names, if not the standard ones"
        )
        sub.add_argument(
            "--output", required=True, help="folder for the CSVs and rejected lines"
        )

    sub = command(adopt)
    sub.add_argument(
        "--url", required=True, help="JDBC address; its jar must be on Spark's path"
    )
    sub.add_argument("--connections", type=int, default=Database.connections)

    command(export).add_argument(
        "--output", required=True, help="folder for the two CSVs"
    )
    command(compact)
    sub = command(top)
    sub.add_argument("what", choices=RANKINGS)
    sub.add_argument("--limit", type=int, default=10)
    command(series)
    sub = command(dashboard)
    sub.add_argument("--title-limit", type=int, default=TITLE_LIMIT)
    sub.add_argument("--genre-limit", type=int, default=GENRE_LIMIT)

    sub = command(query)
    sub.add_argument("name", choices=discover_queries(), metavar="NAME")
    sub.add_argument("--data", required=True, help="folder of NAME.parquet tables")
    command(queries)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starhouse").setLevel(logging.INFO)
    try:
        return args.handler(args)
    except (FileExistsError, FileNotFoundError, ValueError) as problem:
        parser.error(str(problem))
