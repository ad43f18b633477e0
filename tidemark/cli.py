"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tidemark import reports
from tidemark.config import ConfigError, Deployment, between_folders, read_config
from tidemark.model.entities import ENTITIES, ENTITY_NAMES, LINKS, TREATMENTS, Entity
from tidemark.model.schema import (
    ALLOWED_CAMPAIGNS,
    CAUGHT_UP,
    MODEL_TABLES,
    UPDATE_LOG,
    UPDATE_LOG_IDS,
)
from tidemark.plans import backfill, quarantine, repair
from tidemark.plans.cleanse import cleanse
from tidemark.plans.load import LoadOptions, load_all, require_success
from tidemark.plans.refresh import TableOutcome, outcome_report, refresh, table_outcomes
from tidemark.plans.takeover import migrate_model
from tidemark.reports.drift import detect_model_drift
from tidemark.session import build_session, create_local_df, map_concurrently
from tidemark.sinks.views import create_views
from tidemark.sinks.warehouse import open_warehouse
from tidemark.steps import STEPS
from tidemark.streaming.entities import (
    catch_up,
    start_entity_stream,
    stream_refresh_all,
)
from tidemark.streaming.feed import await_all
from tidemark.streaming.links import stream_links_with_versions
from tidemark.streaming.treatments import (
    stream_cleanse_treatments,
    stream_treatment_volume,
)
from tidemark.tables import LONG, TEXT, TIMESTAMP, columns

# Jobs that write their result to a table in the destination.
PUBLISH_JOBS = {
    job.__name__: job
    for job in (
        reports.log_id_lineage,
        reports.offer_history,
        reports.treatment_facts,
        quarantine.unloadable_rows,
    )
}
STREAM_JOBS = {
    job.__name__: job
    for job in (
        stream_cleanse_treatments,
        stream_links_with_versions,
        stream_refresh_all,
        stream_treatment_volume,
    )
}
REPORTS = {
    name: getattr(reports, name) for name in reports.__all__ if name not in PUBLISH_JOBS
}
STORED_TABLES = {
    table.name: table
    for table in (*MODEL_TABLES, UPDATE_LOG, UPDATE_LOG_IDS, CAUGHT_UP)
}

Command = Callable[[SparkSession, Deployment, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in a new Spark session. The process exits with an error if the job fails, even partially."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tidemark").setLevel(logging.INFO)
    with build_session() as spark:
        run(spark, args)


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a parsed command in an existing Spark session."""
    if args.config:
        deployment = read_config(spark, args.config)
    else:
        deployment = between_folders(spark, args.source, args.destination)
    result_df = args.command(spark, deployment, args)
    if result_df is not None:
        _write_or_show(result_df, args)


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse the command and its options. Help text comes from the first line of each job's docstring."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--config", metavar="FILE", help="a TOML file that describes the deployment"
    )
    common_parser.add_argument(
        "--source",
        metavar="FOLDER",
        help="without --config: the folder of Parquet inputs",
    )
    common_parser.add_argument(
        "--destination", metavar="FOLDER", help="without --config: the warehouse"
    )
    common_parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the whole result to this new Parquet folder",
    )
    parser = argparse.ArgumentParser(
        prog="tidemark", description="Keep the marketing model current."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, jobs: Mapping[str, Callable] | None = None
    ) -> argparse.ArgumentParser:
        epilog = "\n".join(
            f"{job_name}\n    {_get_help_text(job)}"
            for job_name, job in sorted((jobs or {}).items())
        )
        subparser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=_get_help_text(command),
            description=_get_help_text(command),
            epilog=epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        if jobs:
            subparser.add_argument(
                "name",
                choices=sorted(jobs),
                metavar="NAME",
                help="one of those listed below",
            )
        return subparser

    def add_table_command(
        name: str, command: Command, tables: Sequence[str] = ENTITY_NAMES
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, command)
        subparser.add_argument(
            "--tables",
            nargs="+",
            choices=tables,
            default=tables,
            help="all of them by default",
        )
        return subparser

    for load_parser in (
        add_command("refresh", _refresh),
        add_table_command("load", _load),
    ):
        load_parser.add_argument(
            "--lookback-minutes",
            type=float,
            help="for this run, in place of the configured lookback",
        )
    add_command("cleanse", _cleanse)
    add_command("adopt", _adopt).add_argument(
        "store", help="the configured store that holds the existing model and its log"
    )
    add_table_command("stream", _stream).add_argument(
        "--interval", help="keep polling, for example '1 minute'"
    )
    add_command("feed", _feed, STREAM_JOBS)
    restore_parser = add_command("restore-approved", _restore_approved)
    restore_parser.add_argument(
        "--previous-list",
        metavar="PARQUET",
        help="follow only the campaigns added since this list",
    )
    add_command("rebuild-versions", _rebuild_versions)
    backfill_parser = add_command("backfill-versions", _backfill_versions)
    backfill_parser.add_argument(
        "after",
        type=date.fromisoformat,
        help="the month start at which the first window opens",
    )
    backfill_parser.add_argument(
        "through",
        type=date.fromisoformat,
        help="the month start at which the last window ends",
    )
    add_command("backfill-links", _backfill_links)
    add_table_command("withdraw", _withdraw)
    add_command("remove-copies", _remove_copies).add_argument(
        "table", choices=[LINKS.name, TREATMENTS.name]
    )
    compact_parser = add_table_command("compact", _compact, list(STORED_TABLES))
    compact_parser.add_argument(
        "--file-bytes",
        type=int,
        default=repair.TARGET_FILE_BYTES,
        help="the wanted size of a file",
    )
    add_command("unused-files", _unused_files)
    add_command("drift", _drift)
    add_command("show", _show).add_argument("table", choices=list(STORED_TABLES))
    add_command("create-views", _create_views).add_argument(
        "schema", help="an existing schema of Spark's catalog"
    )
    add_command("publish", _publish, PUBLISH_JOBS)
    add_command("report", _report, REPORTS)
    add_command("step", _step, STEPS)

    args = parser.parse_args(argv)
    if bool(args.config) == bool(args.source) or (args.config and args.destination):
        parser.error("give either --config, or --source and --destination")
    if args.source and not args.destination and args.command not in (_report, _step):
        parser.error("this command needs a --destination")
    return args


def _refresh(spark: SparkSession, deployment: Deployment, args: Namespace) -> None:
    """Load the six tables and cleanse them."""
    _report_loads(
        spark,
        refresh(
            deployment.inputs, deployment.destination, _load_options(deployment, args)
        ),
        args,
    )


def _load(spark: SparkSession, deployment: Deployment, args: Namespace) -> None:
    """Incrementally load the changes since each table's last load, without cleansing."""
    loads = load_all(
        deployment.inputs,
        deployment.destination,
        _load_options(deployment, args),
        _selected_entities(args),
    )
    _report_loads(spark, table_outcomes(deployment.destination, loads, {}), args)


def _cleanse(spark: SparkSession, deployment: Deployment, args: Namespace) -> DataFrame:
    """Delete rows that are not reachable from an approved campaign."""
    results = cleanse(deployment.destination, deployment.inputs.read(ALLOWED_CAMPAIGNS))
    rows = [
        (name, result.status, result.rows_deleted) for name, result in results.items()
    ]
    return create_local_df(
        spark, rows, columns(table_name=TEXT, cleanse_status=TEXT, rows_deleted=LONG)
    )


def _adopt(spark: SparkSession, deployment: Deployment, args: Namespace) -> DataFrame:
    """Migrate an existing model and its audit log to an empty destination, so the next refresh resumes from them."""
    if args.store not in deployment.inputs.stores:
        raise ConfigError(f"no store is named {args.store!r}")
    watermarks = migrate_model(
        deployment.inputs.stores[args.store], deployment.inputs, deployment.destination
    )
    return create_local_df(
        spark, watermarks.items(), columns(table_name=TEXT, watermark=TIMESTAMP)
    )


def _stream(spark: SparkSession, deployment: Deployment, args: Namespace) -> None:
    """Stream source files into tables until caught up, or continuously with --interval."""
    warehouse = open_warehouse(spark, deployment.destination)
    if args.interval:
        await_all(
            spark,
            (
                start_entity_stream(entity, deployment.inputs, warehouse, args.interval)
                for entity in _selected_entities(args)
            ),
        )
    else:
        map_concurrently(
            spark,
            lambda entity: catch_up(spark, entity, deployment.inputs, warehouse),
            _selected_entities(args),
        )


def _feed(spark: SparkSession, deployment: Deployment, args: Namespace) -> DataFrame:
    """Run a special-purpose streaming job on the data that has arrived since its last run."""
    return STREAM_JOBS[args.name](spark, deployment.inputs, deployment.destination)


def _restore_approved(
    spark: SparkSession, deployment: Deployment, args: Namespace
) -> DataFrame:
    """Restore rows deleted by the cleanse whose campaigns have since been approved."""
    previous_df = (
        ALLOWED_CAMPAIGNS.as_declared(spark.read.parquet(args.previous_list))
        if args.previous_list
        else None
    )
    return backfill.restore_approved(
        deployment.inputs, deployment.destination, previous_df
    )


def _rebuild_versions(
    spark: SparkSession, deployment: Deployment, args: Namespace
) -> DataFrame:
    """Reload and cleanse the version table to bring its positions and lookups up to date."""
    return backfill.rebuild_version_table(
        spark, deployment.inputs, deployment.destination
    )


def _backfill_versions(
    spark: SparkSession, deployment: Deployment, args: Namespace
) -> DataFrame:
    """Rebuild a lost version table and its audit log by replaying monthly loads."""
    inputs = deployment.inputs
    destination = deployment.destination
    return backfill.backfill_versions_by_month(
        spark, inputs, destination, args.after, args.through
    )


def _backfill_links(
    spark: SparkSession, deployment: Deployment, args: Namespace
) -> DataFrame:
    """Backfill new versions with the older links of their tactic and module. Run this before the link load."""
    return backfill.backfill_links_of_new_versions(
        spark, deployment.inputs, deployment.destination
    )


def _withdraw(
    spark: SparkSession, deployment: Deployment, args: Namespace
) -> DataFrame:
    """Delete records that were deleted or flagged as outdated in the source."""
    return repair.propagate_source_deletes(
        deployment.inputs, deployment.destination, _selected_entities(args)
    )


def _remove_copies(
    spark: SparkSession, deployment: Deployment, args: Namespace
) -> DataFrame:
    """Deduplicate rows that were appended by more than one load."""
    return repair.deduplicate_table(deployment.destination, STORED_TABLES[args.table])


def _compact(spark: SparkSession, deployment: Deployment, args: Namespace) -> None:
    """Compact warehouse tables fragmented by many small loads."""
    warehouse = open_warehouse(spark, deployment.destination)
    map_concurrently(
        spark,
        lambda name: repair.compact(warehouse, STORED_TABLES[name], args.file_bytes),
        args.tables,
    )


def _unused_files(spark: SparkSession, deployment: Deployment, args: Namespace) -> None:
    """Print the warehouse files that are no longer referenced by any table."""
    for url in open_warehouse(spark, deployment.destination).unused_files():
        print(url)


def _drift(spark: SparkSession, deployment: Deployment, args: Namespace) -> DataFrame:
    """List the records that differ between the stored model and a full reload."""
    return detect_model_drift(deployment.inputs, deployment.destination)


def _show(spark: SparkSession, deployment: Deployment, args: Namespace) -> DataFrame:
    """Show a stored table, or export it with --output."""
    return deployment.destination.read(STORED_TABLES[args.table])


def _create_views(spark: SparkSession, deployment: Deployment, args: Namespace) -> None:
    """Create views in the Spark catalog over the current snapshot of each warehouse table."""
    create_views(
        open_warehouse(spark, deployment.destination),
        args.schema,
        list(STORED_TABLES.values()),
    )


def _publish(spark: SparkSession, deployment: Deployment, args: Namespace) -> DataFrame:
    """Build a derived table and write it to the destination, overwriting the previous version."""
    return PUBLISH_JOBS[args.name](spark, deployment.inputs, deployment.destination)


def _report(spark: SparkSession, deployment: Deployment, args: Namespace) -> DataFrame:
    """Run a report on the sources and the audit log."""
    return REPORTS[args.name](spark, deployment.inputs)


def _step(spark: SparkSession, deployment: Deployment, args: Namespace) -> DataFrame:
    """Run a single refresh step on the sources to preview its output, without modifying the destination."""
    return STEPS[args.name](spark, deployment.inputs)


def _selected_entities(args: Namespace) -> list[Entity]:
    return [entity for entity in ENTITIES if entity.name in args.tables]


def _load_options(deployment: Deployment, args: Namespace) -> LoadOptions:
    if args.lookback_minutes is None:
        return deployment.load_options
    return replace(
        deployment.load_options, lookback=timedelta(minutes=args.lookback_minutes)
    )


def _report_loads(
    spark: SparkSession, outcomes: Sequence[TableOutcome], args: Namespace
) -> None:
    _write_or_show(outcome_report(spark, outcomes), args)
    require_success([outcome.load for outcome in outcomes])


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=60)


def _get_help_text(job: Callable) -> str:
    return inspect.getdoc(job).partition("\n")[0].replace("``", "").replace("%", "%%")
