"""The command line: sync, migrate or describe a message feed, or run a ready-made job."""

import argparse
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from instep import jobs
from instep.formats import Csv, JsonLines, Parquet
from instep.jobs.datasets import MESSAGES, RUNS, Landed
from instep.operators.migration import UnsafeMigrationError
from instep.plans.destination import Destination, WriteMode
from instep.plans.selection import Selection
from instep.plans.steps import Step, build_steps_from_settings
from instep.plans.sync import migrate, sync
from instep.session import build_session
from instep.sinks.database import Database
from instep.sinks.files import FileLake
from instep.sinks.warehouse import Warehouse
from instep.sources.feed import MessageFeed
from instep.sources.shards import Shard, ShardedSource

FILE_FORMATS = {
    file_format.extension: file_format
    for file_format in (
        Parquet(),
        Csv(),
        Csv(gzip=True),
        JsonLines(),
        JsonLines(gzip=True),
    )
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in jobs, keyed by name."""
    package_names = (
        info.name for info in pkgutil.iter_modules(jobs.__path__) if info.ispkg
    )
    packages = (
        import_module(f"{jobs.__name__}.{package_name}")
        for package_name in package_names
    )
    return {
        name: getattr(package, name) for package in packages for name in package.__all__
    }


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    try:
        options.command(options)
    except (ValueError, UnsafeMigrationError) as error:
        raise SystemExit(f"instep: {error}") from error


def _sync(options: argparse.Namespace) -> None:
    spark = build_session()
    feed = _build_source(spark, options)
    destination = _build_destination(spark, options)
    if options.deletes and options.format:
        raise SystemExit("--deletes cannot remove rows from plain files")
    feed = replace(feed, with_deletes=options.deletes)
    source = ShardedSource(feed, options.shard) if options.shard else feed
    table_names = sync(spark, [source], [destination], _build_selection(options))
    print(*table_names, sep="\n")


def _migrate(options: argparse.Namespace) -> None:
    spark = build_session()
    source = _build_source(spark, options)
    destination = _build_destination(spark, options)
    for name, action in migrate(
        spark, [source], destination, _build_selection(options)
    ).items():
        print(f"{name}: {action}")


def _tables(options: argparse.Namespace) -> None:
    specs = Landed(build_session(), options.source).declared_tables()
    print(
        json.dumps(
            [spec.to_dict() for spec in _build_selection(options).pick(specs)], indent=2
        )
    )


def _jobs(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    job = discover_jobs()[options.job]
    if options.output and "output_dir" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{options.job} stores nothing; use --result to keep what it returns"
        )
    job_kwargs = {"output_dir": options.output} if options.output else {}
    result_df = job(build_session(), options.source, **job_kwargs)
    if options.result:
        result_df.write.parquet(options.result)
    else:
        result_df.show()


def _build_source(spark: SparkSession, options: argparse.Namespace) -> MessageFeed:
    landing = Landed(spark, options.source)
    return MessageFeed(
        landing.rows(MESSAGES), landing.rows(RUNS), landing.declared_tables()
    )


def _build_selection(options: argparse.Namespace) -> Selection:
    return Selection(options.tables, options.skip_tables, options.dependents)


def _build_destination(spark: SparkSession, options: argparse.Namespace) -> Destination:
    uri, log_sink = options.destination, None
    if uri.startswith("jdbc:"):
        sink = Database(spark, uri)
    elif options.format:
        sink = FileLake(spark, uri, options.layout, FILE_FORMATS[options.format])
        log_sink = Warehouse(spark, f"{uri}/_log")
    else:
        sink = Warehouse(spark, uri)
    default_mode = (
        WriteMode.APPEND if options.format else WriteMode.OVERWRITE_DELETE_STALE
    )
    return Destination(
        sink,
        options.write_mode or default_mode,
        steps=options.steps,
        row_id_key=options.row_id_key,
        group_template=options.group,
        forced_migration=options.force,
        summary=True,
        log=log_sink,
        cascade_deletes=True,
    )


def _shard(text: str) -> Shard:
    number, _, total = text.partition("/")
    try:
        return Shard(int(number), int(total))
    except ValueError as error:
        raise argparse.ArgumentTypeError(
            f"expected a shard like 1/4: {error}"
        ) from error


def _steps(path: str) -> list[Step]:
    try:
        return build_steps_from_settings(
            json.loads(Path(path).read_text(encoding="utf-8"))
        )
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    source_args = argparse.ArgumentParser(add_help=False)
    source_args.add_argument("--source", required=True, help="folder of landed tables")

    table_args = argparse.ArgumentParser(add_help=False, parents=[source_args])
    table_args.add_argument("--tables", nargs="+", default=["*"], metavar="GLOB")
    table_args.add_argument("--skip-tables", nargs="+", default=[], metavar="GLOB")
    table_args.add_argument(
        "--dependents", action="store_true", help="take child tables along"
    )

    write_args = argparse.ArgumentParser(add_help=False, parents=[table_args])
    write_args.add_argument(
        "--destination", required=True, help="folder or JDBC address"
    )
    write_args.add_argument("--write-mode", choices=[mode.value for mode in WriteMode])
    write_args.add_argument(
        "--steps", type=_steps, default=[], help="JSON file of transform steps"
    )
    write_args.add_argument(
        "--row-id-key", action="store_true", help="merge on the row id alone"
    )
    write_args.add_argument(
        "--group", metavar="TEMPLATE", help="keep one snapshot per label"
    )
    write_args.add_argument(
        "--force", action="store_true", help="rebuild unsafely changed tables"
    )
    write_args.add_argument(
        "--format", choices=FILE_FORMATS, help="append plain files instead"
    )
    write_args.add_argument(
        "--layout", default="{{TABLE}}", help="folder template for such files"
    )

    parser = argparse.ArgumentParser(prog="instep", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, summary: str, *parents: argparse.ArgumentParser
    ):
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    sync_parser = add_command(
        "sync", _sync, "load the feed's tables into a destination", write_args
    )
    sync_parser.add_argument(
        "--shard", type=_shard, metavar="N/TOTAL", help="load one slice only"
    )
    sync_parser.add_argument(
        "--deletes", action="store_true", help="also obey delete messages"
    )
    add_command(
        "migrate",
        _migrate,
        "update a destination's schemas without loading rows",
        write_args,
    )
    add_command(
        "tables", _tables, "print the feed's table declarations as JSON", table_args
    )
    add_command("jobs", _jobs, "list the ready-made jobs")
    run_parser = add_command("run", _run, "run a ready-made job", source_args)
    run_parser.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run_parser.add_argument("--output", help="folder in which the job keeps its tables")
    run_parser.add_argument(
        "--result", help="new folder for the returned rows; else some are shown"
    )
    return parser
