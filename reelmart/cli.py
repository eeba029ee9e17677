"""Command-line interface: ``python -m reelmart <command>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import SparkSession

from reelmart.jobs import Job, all_jobs
from reelmart.plans.history.erasure import erase_users
from reelmart.plans.history.star_growth import extend_star
from reelmart.plans.ingest.quarantine import quarantine_landed
from reelmart.plans.ingest.staging import load_feeds, build_load_report
from reelmart.plans.star.changes import compare_builds
from reelmart.plans.star.dashboard import build_charts
from reelmart.plans.star.publish import read_star, refresh_star
from reelmart.plans.star.rating_grain import rating_grain_charts_from_star
from reelmart.plans.star.rebuild import rebuild
from reelmart.session import build_session, overridden
from reelmart.sources.schemas import FEEDS
from reelmart.sources.tables import open_incremental_tables, open_tables
from reelmart.storage.export import replace_export
from reelmart.storage.warehouse import DATABASE_SETTING, LOCATION_SETTING, Warehouse
from reelmart.streaming.intake import start_feed_load
from reelmart.streaming.live_star import start_star_load


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(options.master, dict(options.conf))


def _create_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(_create_session(options), options.database, options.location)


def _print_row_counts(options: argparse.Namespace) -> None:
    for name, table in sorted(read_star(_create_warehouse(options)).items()):
        print(f"{options.database}.{name}: {table.count()} rows")


def _list(options: argparse.Namespace) -> None:
    """List the jobs that `run` accepts."""
    for name, job in all_jobs().items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _parse_job_arguments(job: Job, raw_args: Mapping[str, str]) -> dict[str, object]:
    """Parse each value as a date, list or string, based on the type of the parameter's default."""
    _, _, *optional_params = inspect.signature(job).parameters.values()
    param_types = {param.name: type(param.default) for param in optional_params}
    if raw_args.keys() - param_types.keys():
        raise SystemExit(
            f"{job.__name__} can only set: {', '.join(param_types) or 'nothing'}"
        )
    parsers = {date: date.fromisoformat, tuple: lambda text: text.split(",")}
    return {
        name: parsers.get(param_types[name], str)(text)
        for name, text in raw_args.items()
    }


def _run(options: argparse.Namespace) -> None:
    """Run one job on a folder of Parquet source tables."""
    job = all_jobs()[options.job]
    job_kwargs = _parse_job_arguments(job, dict(options.set))
    warehouse_conf = {
        DATABASE_SETTING: options.database,
        LOCATION_SETTING: options.location,
    }
    if options.location and not options.database:
        raise SystemExit("--location needs --database")
    spark = _create_session(options)
    with overridden(
        spark, {key: value for key, value in warehouse_conf.items() if value}
    ):
        result = job(spark, options.data, **job_kwargs)
    if options.output:
        result = replace_export(result, options.output)
    result.show(options.rows, truncate=60)


def _load(options: argparse.Namespace) -> None:
    """Load the landed CSV feeds into staging tables and report the counts."""
    build_load_report(
        load_feeds(_create_warehouse(options), options.landing, crlf=options.crlf)
    ).show()


def _follow(options: argparse.Namespace) -> None:
    """Append each new file in `<landing>/<feed>/` to `<feed>_loaded` and `<feed>_rejected`."""
    warehouse = _create_warehouse(options)
    feed = options.feed
    tables = warehouse.table(f"{feed}_loaded"), warehouse.table(f"{feed}_rejected")
    feed_dir = f"{options.landing}/{feed}"
    start_feed_load(
        feed_dir, feed, *tables, options.crlf, every=options.every
    ).awaitTermination()
    for table in tables:
        print(f"{table.folder}: {table.read().count()} rows")


def _rejects(options: argparse.Namespace) -> None:
    """Write rejected records from the landed CSV feeds to the `quarantine` table."""
    rejects = quarantine_landed(
        _create_warehouse(options), options.landing, options.crlf
    )
    rejects.show(options.rows, truncate=60)


def _rebuild(options: argparse.Namespace) -> None:
    """Rebuild the star schema from the landed CSV feeds."""
    rebuild(
        _create_warehouse(options),
        options.landing,
        options.crlf,
        options.rating_grain,
        options.max_rejected,
        progress=lambda step: print(f"{step} written"),
    )
    _print_row_counts(options)


def _refresh(options: argparse.Namespace) -> None:
    """Rebuild only the star schema tables that depend on the given source."""
    warehouse = _create_warehouse(options)
    for name in refresh_star(
        warehouse, open_tables(warehouse.spark, options.data), options.source
    ):
        print(f"{options.database}.{name} replaced")


def _extend(options: argparse.Namespace) -> None:
    """Incrementally load ratings, tags, movies and user snapshots, preserving existing keys."""
    warehouse = _create_warehouse(options)
    extend_star(warehouse, open_incremental_tables(warehouse.spark, options.data))
    _print_row_counts(options)


def _follow_star(options: argparse.Namespace) -> None:
    """Stream new files from all feeds into a rating-grain star schema."""
    warehouse = _create_warehouse(options)
    query = start_star_load(
        warehouse, options.landing, options.crlf, every=options.every
    )
    query.awaitTermination()
    _print_row_counts(options)


def _erase(options: argparse.Namespace) -> None:
    """Delete the users in `erasure_requests` from the star schema."""
    warehouse = _create_warehouse(options)
    erasure = erase_users(
        warehouse, open_tables(warehouse.spark, options.data).erasure_requests
    )
    erasure.removed.show(options.rows)
    if erasure.leftovers:
        print(
            "To finish the erasure, delete these folders of earlier runs. No table reads them:"
        )
        print(*erasure.leftovers, sep="\n")


def _compare(options: argparse.Namespace) -> None:
    """Count rows added, removed or rekeyed since an earlier build at another location."""
    current = _create_warehouse(options)
    previous = Warehouse(current.spark, options.database, options.earlier)
    compare_builds(read_star(previous), read_star(current)).show(options.rows)


def _dashboard(options: argparse.Namespace) -> None:
    """Show the legacy and rating-grain charts, skipping those whose fact table is missing."""
    star = read_star(_create_warehouse(options))
    legacy_charts = build_charts(star) if "fact_ratings" in star else {}
    charts = {name: chart.ordered() for name, chart in legacy_charts.items()}
    if "rating_grain_fact" in star:
        charts["rating_grain"] = rating_grain_charts_from_star(star).orderBy(
            "chart", "label_1", "label_2"
        )
    for name, chart_df in charts.items():
        print(name)
        chart_df.show(options.rows, truncate=False)


def _unused(options: argparse.Namespace) -> None:
    """Print the folders of superseded table versions, for a retention job to delete."""
    for folder in _create_warehouse(options).unused_folders():
        print(folder)


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _job_name(text: str) -> str:
    if text not in all_jobs():
        raise argparse.ArgumentTypeError(
            f"no job is called {text!r}; see `reelmart list`"
        )
    return text


def _build_parser() -> argparse.ArgumentParser:
    spark_args = argparse.ArgumentParser(add_help=False)
    spark_args.add_argument(
        "--master", help="Spark master; leave out under spark-submit"
    )
    spark_args.add_argument(
        "--conf", action="append", default=[], type=_setting, metavar="KEY=VALUE"
    )
    spark_args.add_argument(
        "--rows", type=int, default=20, help="how many rows of a result to show"
    )

    target_args = argparse.ArgumentParser(add_help=False)
    target_args.add_argument("--database", required=True)
    target_args.add_argument(
        "--location", help="folder of the tables; default: the database's own"
    )

    landing_args = argparse.ArgumentParser(add_help=False)
    landing_args.add_argument(
        "--landing", required=True, help="folder with <feed>.csv or <feed>/"
    )
    landing_args.add_argument(
        "--crlf", action="store_true", help="records may end in CR LF"
    )

    data_args = argparse.ArgumentParser(add_help=False)
    data_args.add_argument("--data", required=True, help="folder with <table>.parquet")

    stream_args = argparse.ArgumentParser(add_help=False)
    stream_args.add_argument(
        "--every", help="keep running at an interval such as '1 minute'"
    )

    parser = argparse.ArgumentParser(
        prog="reelmart", description="A movie-ratings warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=action.__doc__)
        subparser.set_defaults(action=action)
        return subparser

    add_command("list", _list)
    run_parser = add_command("run", _run, spark_args, data_args)
    run_parser.add_argument("job", type=_job_name)
    run_parser.add_argument(
        "--database", help="where the job stores its tables; default: one of its own"
    )
    run_parser.add_argument(
        "--location", help="folder of those tables; default: the database's own"
    )
    run_parser.add_argument(
        "--output", help="folder to export the whole result to, as Parquet"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_setting,
        metavar="NAME=VALUE",
        help="a parameter of the job, such as genres=Caper,Riddle or new_from=2024-06-01",
    )
    add_command("load", _load, spark_args, target_args, landing_args)
    follow_parser = add_command(
        "follow", _follow, spark_args, target_args, landing_args, stream_args
    )
    follow_parser.add_argument("feed", choices=FEEDS)
    add_command(
        "follow-star", _follow_star, spark_args, target_args, landing_args, stream_args
    )
    add_command("rejects", _rejects, spark_args, target_args, landing_args)
    rebuild_parser = add_command(
        "rebuild", _rebuild, spark_args, target_args, landing_args
    )
    rebuild_parser.add_argument(
        "--rating-grain", action="store_true", help="also build the sound model"
    )
    rebuild_parser.add_argument(
        "--max-rejected",
        type=float,
        default=1.0,
        help="stop if more than this share of a feed's records is bad; default: never stop",
    )
    add_command("refresh", _refresh, spark_args, target_args, data_args).add_argument(
        "source", choices=FEEDS
    )
    add_command("extend", _extend, spark_args, target_args, data_args)
    add_command("erase", _erase, spark_args, target_args, data_args)
    compare_parser = add_command("compare", _compare, spark_args, target_args)
    compare_parser.add_argument(
        "--earlier", required=True, help="location of the earlier build"
    )
    add_command("dashboard", _dashboard, spark_args, target_args)
    add_command("unused", _unused, spark_args, target_args)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected command."""
    options = _build_parser().parse_args(argv)
    options.action(options)
