"""Command-line interface: ``python -m feedloom COMMAND``. Exits with status 1 on any failure."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from feedloom.bounded import create_small_df
from feedloom.errors import ConfigurationError, FeedloomError, describe
from feedloom.plans.backfill import backfill, get_pending_requests
from feedloom.plans.export import count_rows, export_catalog
from feedloom.plans.resume import RecordStore
from feedloom.plans.sync import RETRY_DELAY_SECONDS, Sync
from feedloom.queries.index import jobs_by_name
from feedloom.queries.streams import STREAMS
from feedloom.session import build_session
from feedloom.sinks.catalog import CatalogDestination
from feedloom.sinks.database import DatabaseDestination
from feedloom.sinks.destination import Destination
from feedloom.sinks.folder import FolderDestination
from feedloom.sinks.sheets import DATA_ROWS_PER_SHEET
from feedloom.sinks.tables import write_table
from feedloom.sources.catalog import Catalog, SparkCatalog
from feedloom.sources.database import URL_VARIABLE, Database
from feedloom.sources.feeds import (
    FULL,
    LOOKBACK,
    LandedFeed,
    LiveFeed,
    filter_run_responses,
)
from feedloom.sources.http import Service
from feedloom.sources.landed import SCHEMAS, read_entities, read_responses
from feedloom.sources.registry import Entity, dated, parse_registry
from feedloom.sources.responses import RESPONSE_SCHEMA
from feedloom.sources.windows import HISTORY_START, LOOKBACK_DAYS, WINDOW_DAYS, Period
from feedloom.streaming.run import process_available_data, follow, read_parquet_stream

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("feedloom").setLevel(
        logging.DEBUG if arguments.verbose else logging.INFO
    )
    try:
        return arguments.command(spark or build_session(), arguments)
    except (FeedloomError, AnalysisException, OSError) as error:
        print(f"feedloom: {describe(error)}", file=sys.stderr)
        return 1


def _load_entities(spark: SparkSession, arguments: argparse.Namespace) -> list[Entity]:
    if arguments.registry:
        entities = parse_registry(Path(arguments.registry).read_text(encoding="utf-8"))
    else:
        entities = read_entities(spark, arguments.data)
    if unknown := set(arguments.entity) - {entity.name for entity in entities}:
        raise ConfigurationError(f"not in the registry: {', '.join(sorted(unknown))}")
    return [
        entity
        for entity in entities
        if not arguments.entity or entity.name in arguments.entity
    ]


def _load_responses(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    if arguments.responses:
        return spark.read.schema(RESPONSE_SCHEMA).parquet(*arguments.responses)
    return read_responses(spark, arguments.data)


def _build_live_feed(spark: SparkSession, arguments: argparse.Namespace) -> LiveFeed:
    if not arguments.branch and arguments.name != "backfill":
        raise ConfigurationError("--service needs at least one --branch")
    settings = {"tries": arguments.tries, "headers": dict(arguments.header)}
    service = Service(
        arguments.service, arguments.project_code, arguments.connections, **settings
    )
    branches_df = create_small_df(
        spark, zip(sorted(set(arguments.branch))), "filial_id bigint"
    )
    return LiveFeed(service, branches_df, f"{arguments.data}/fetched")


def _build_destination(
    spark: SparkSession, arguments: argparse.Namespace
) -> Destination:
    if arguments.to_database:
        return DatabaseDestination(Database.from_environment(spark))
    if arguments.to_catalog:
        return CatalogDestination(spark, arguments.to_catalog)
    return FolderDestination(spark, arguments.to_folder)


def _build_catalog(spark: SparkSession, arguments: argparse.Namespace) -> Catalog:
    if arguments.from_database:
        return Database.from_environment(spark)
    if arguments.from_catalog:
        return SparkCatalog(spark)
    return FolderDestination(spark, arguments.from_folder).catalog()


def _build_history_period(arguments: argparse.Namespace) -> Period:
    return Period(arguments.since, arguments.as_of, arguments.window_days)


def _show(df: DataFrame) -> int:
    df.show(_MAX_DISPLAY_ROWS, truncate=80)
    return 0


def _fetch(spark: SparkSession, arguments: argparse.Namespace) -> int:
    period = _build_history_period(arguments)
    run_mode = FULL
    if arguments.days is not None:
        period = Period.lookback(arguments.as_of, arguments.days, arguments.window_days)
        run_mode = LOOKBACK
    responses_df = _build_live_feed(spark, arguments).responses(
        _load_entities(spark, arguments), period, run_mode
    )
    return _show(responses_df.groupBy("status", "error").count())


def _cmd_sync(spark: SparkSession, arguments: argparse.Namespace) -> int:
    sync = Sync(
        _build_destination(spark, arguments),
        not arguments.no_gaps,
        arguments.quarantine,
    )
    sync.destination.check()
    feed = (
        _build_live_feed(spark, arguments)
        if arguments.service
        else LandedFeed(_load_responses(spark, arguments))
    )
    entities = _load_entities(spark, arguments)
    if arguments.name == "lookback":
        period_args = arguments.as_of, arguments.days, arguments.window_days
        report = sync.lookback(
            feed, entities, *period_args, replace_history=arguments.replace_history
        )
    elif arguments.name == "daily":
        report = sync.daily(
            feed, entities, _build_history_period(arguments), arguments.retry_delay
        )
    else:
        report = sync.all(feed, entities, _build_history_period(arguments))
    print(report)
    return 1 if report.failed else 0


def _cmd_extract(spark: SparkSession, arguments: argparse.Namespace) -> int:
    entities = dated(_load_entities(spark, arguments))
    store = RecordStore(spark, arguments.output)
    store.extract(
        filter_run_responses(_load_responses(spark, arguments), entities),
        entities,
        arguments.stop_at,
    )
    return _show(
        store.progress().drop("date_begin").groupBy("entity").sum().orderBy("entity")
    )


def _cmd_backfill(spark: SparkSession, arguments: argparse.Namespace) -> int:
    responses_df = _load_responses(spark, arguments)
    entities = dated(_load_entities(spark, arguments))
    gaps_df = backfill(responses_df, entities, arguments.output)
    if arguments.service:
        retries_df = _build_live_feed(spark, arguments).retries(
            get_pending_requests(gaps_df), entities
        )
        gaps_df = backfill(
            responses_df.unionByName(retries_df), entities, arguments.output
        )
    return _show(gaps_df.groupBy("status").count())


def _cmd_tables(spark: SparkSession, arguments: argparse.Namespace) -> int:
    counts_df = count_rows(spark, _build_catalog(spark, arguments))
    counts_df.show(counts_df.count(), truncate=False)
    return 0


def _cmd_export(spark: SparkSession, arguments: argparse.Namespace) -> int:
    catalog = _build_catalog(spark, arguments)
    manifest = export_catalog(
        spark,
        catalog,
        arguments.output,
        arguments.rows_per_file,
        arguments.default_schema,
    )
    print(manifest)
    return 1 if manifest.failed else 0


def _cmd_stream(spark: SparkSession, arguments: argparse.Namespace) -> int:
    stream = STREAMS[arguments.job]
    if len(arguments.inbox) != len(stream.inputs):
        raise ConfigurationError(
            f"{arguments.job} needs one --inbox for each of: {', '.join(stream.inputs)}"
        )
    sources = zip(arguments.inbox, stream.inputs.items(), strict=True)
    max_files = arguments.files_per_batch
    settings = dict(stream.settings or {})
    input_dfs = [
        read_parquet_stream(spark, path, SCHEMAS[table], max_files).select(*columns)
        for path, (table, columns) in sources
    ]
    if arguments.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(arguments.state_partitions)
    if arguments.follow:
        follow(
            spark, stream.job(*input_dfs, arguments.output), arguments.follow, settings
        )
    else:
        process_available_data(
            spark, stream.job(*input_dfs, arguments.output), settings
        )
    return 0


def _cmd_run(spark: SparkSession, arguments: argparse.Namespace) -> int:
    job = jobs_by_name()[arguments.job]
    output_dir = arguments.output
    writes_tables = output_dir and "output_dir" in inspect.signature(job).parameters
    result_df = job(
        spark, arguments.data, **({"output_dir": output_dir} if writes_tables else {})
    )
    return _show(
        write_table(result_df, f"{output_dir}/result") if output_dir else result_df
    )


def _parse_header(text: str) -> tuple[str, str]:
    name, value = text.split(":", 1)
    return name.strip(), value.strip()


def _build_parent_parser(*parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
    return argparse.ArgumentParser(add_help=False, parents=parents)


def _landing_options() -> argparse.ArgumentParser:
    options = _build_parent_parser()
    options.add_argument(
        "--data", required=True, metavar="FOLDER", help="the landing zone"
    )
    options.add_argument(
        "--registry",
        metavar="FILE",
        help="a JSON list of entities, instead of feed_entities",
    )
    options.add_argument(
        "--responses",
        action="append",
        metavar="FOLDER",
        help="a fetched run, not feed_responses",
    )
    options.add_argument(
        "--entity",
        action="append",
        default=[],
        help="only this entity; may be repeated",
    )
    return options


def _service_options(required: bool = False) -> argparse.ArgumentParser:
    options = _build_parent_parser(_landing_options())
    options.add_argument(
        "--service",
        required=required,
        metavar="URL",
        help="fetch from the live service",
    )
    options.add_argument(
        "--branch",
        action="append",
        default=[],
        type=int,
        help="a branch; may be repeated",
    )
    options.add_argument("--project-code", help="sent to the service as a header")
    options.add_argument(
        "--header",
        action="append",
        default=[],
        type=_parse_header,
        help="NAME:VALUE; may be repeated",
    )
    options.add_argument(
        "--connections",
        type=int,
        default=Service.connections,
        help="requests at one time",
    )
    options.add_argument(
        "--tries", type=int, default=Service.tries, help="tries per request"
    )
    return options


def _feed_options(live_only: bool = False) -> argparse.ArgumentParser:
    options = _build_parent_parser(_service_options(required=live_only))
    options.add_argument(
        "--since",
        type=date.fromisoformat,
        default=HISTORY_START,
        help="when history begins",
    )
    options.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="the last day; today",
    )
    options.add_argument(
        "--window-days", type=int, default=WINDOW_DAYS, help="days per request"
    )
    return options


def _sync_options() -> argparse.ArgumentParser:
    options = _build_parent_parser(_feed_options())
    target = options.add_mutually_exclusive_group(required=True)
    target.add_argument(
        "--to-folder", metavar="FOLDER", help="store Parquet tables here"
    )
    target.add_argument(
        "--to-catalog", metavar="DATABASE", help="store tables in the Spark catalog"
    )
    target.add_argument(
        "--to-database", action="store_true", help=f"store tables at {URL_VARIABLE}"
    )
    options.add_argument(
        "--no-gaps",
        action="store_true",
        help="fail an entity instead of skipping failed windows",
    )
    options.add_argument(
        "--quarantine", metavar="FOLDER", help="append failed responses here"
    )
    return options


def _catalog_options() -> argparse.ArgumentParser:
    options = _build_parent_parser()
    source = options.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--from-folder", metavar="FOLDER", help="a folder that was synced into"
    )
    source.add_argument("--from-catalog", action="store_true", help="the Spark catalog")
    source.add_argument(
        "--from-database", action="store_true", help=f"the database at {URL_VARIABLE}"
    )
    return options


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="feedloom", description="Turn nested JSON feeds into relational tables."
    )
    parser.add_argument(
        "--verbose",
        action="store_true",
        help="log the stack trace of each failed entity",
    )
    subparsers = parser.add_subparsers(dest="name", required=True)

    def add_command(
        name: str, handler, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    output = _build_parent_parser()
    output.add_argument("--output", required=True, metavar="FOLDER")

    add_command("sync", _cmd_sync, "sync entities over all history", _sync_options())

    daily = add_command(
        "daily",
        _cmd_sync,
        "the scheduled sync, which tries a failed entity once more",
        _sync_options(),
    )
    daily.add_argument(
        "--retry-delay", type=float, default=RETRY_DELAY_SECONDS, metavar="SECONDS"
    )

    lookback = add_command(
        "lookback", _cmd_sync, "sync only the last days", _sync_options()
    )
    lookback.add_argument("--days", type=int, default=LOOKBACK_DAYS)
    lookback.add_argument(
        "--replace-history",
        action="store_true",
        help="allow replacing tables of a full sync",
    )

    fetch = add_command(
        "fetch",
        _fetch,
        "land the service's responses without syncing them",
        _feed_options(live_only=True),
    )
    fetch.add_argument("--days", type=int, help="only this many days back")

    extract = add_command(
        "extract",
        _cmd_extract,
        "extract dated entities, resuming a stopped run",
        _landing_options(),
        output,
    )
    extract.add_argument(
        "--stop-at",
        type=date.fromisoformat,
        help="leave the windows from this day on for later",
    )

    add_command(
        "backfill",
        _cmd_backfill,
        "recover failed windows from their retries",
        _service_options(),
        output,
    )
    add_command(
        "tables",
        _cmd_tables,
        "list base tables with their row counts",
        _catalog_options(),
    )

    export = add_command(
        "export",
        _cmd_export,
        "export base tables as sheet-sized CSV files",
        _catalog_options(),
        output,
    )
    export.add_argument("--rows-per-file", type=int, default=DATA_ROWS_PER_SHEET)
    export.add_argument(
        "--default-schema",
        help="the schema left out of folder names; the database's own",
    )

    stream = add_command(
        "stream",
        _cmd_stream,
        "process the files that land in folders, resuming a stopped run",
        output,
    )
    stream.add_argument(
        "job", choices=STREAMS, metavar="JOB", help="one of: %(choices)s"
    )
    stream.add_argument(
        "--inbox",
        action="append",
        required=True,
        metavar="FOLDER",
        help="one for each input",
    )
    stream.add_argument(
        "--follow",
        type=float,
        metavar="SECONDS",
        help="keep watching, instead of catching up once",
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--state-partitions",
        type=int,
        help="parts of the state and tables; fixed by the first run",
    )

    run = add_command("run", _cmd_run, "run a ready-made audit, report or other job")
    run.add_argument(
        "job", choices=sorted(jobs_by_name()), metavar="JOB", help="one of: %(choices)s"
    )
    run.add_argument("--data", required=True, metavar="FOLDER", help="the landing zone")
    run.add_argument(
        "--output",
        metavar="FOLDER",
        help="store the whole result here as well as showing its head",
    )
    return parser
