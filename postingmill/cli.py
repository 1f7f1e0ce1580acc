"""Command-line interface with one subcommand per job."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from postingmill import schemas, scratch
from postingmill.functions import filters
from postingmill.functions.taxonomy import Taxonomy
from postingmill.operators import categories, quality
from postingmill.operators.named_sql import run_sql
from postingmill.session import build_session
from postingmill.sources.database import Database
from postingmill.sources.landing import LandingZone
from postingmill.sources.store import PostingStore
from postingmill.streaming import loader
from postingmill.workflows import export, ingest, load, repair, upsert
from postingmill.workflows.dashboard import PANELS, Dashboard

Arguments = argparse.Namespace
CommandResult = DataFrame | dict | None

_PATH_OPTIONS = {
    "zone": "root of the landing zone",
    "store": "root of the stored tables",
    "deliveries": "Parquet table of fetched postings",
    "events": "Parquet table of arrival events",
    "panels": "where the dashboard is published",
    "data": "dataset folder",
    "url": "JDBC URL of the database",
}


def _land(spark: SparkSession, args: Arguments) -> CommandResult:
    """Write fetched postings to the landing zone as page files."""
    deliveries_df = spark.read.parquet(args.deliveries)
    return {
        "files_written": ingest.land_pages(deliveries_df, LandingZone(spark, args.zone))
    }


def _create_tables(spark: SparkSession, args: Arguments) -> None:
    """Create the jobs and job_skills tables if they do not exist."""
    PostingStore(spark, args.store).create()


def _load(spark: SparkSession, args: Arguments) -> CommandResult:
    """Append new postings from the landing zone to the stored tables."""
    return args.job(
        LandingZone(spark, args.zone), PostingStore(spark, args.store)
    ).counts()


def _load_events(spark: SparkSession, args: Arguments) -> CommandResult:
    """Load the objects referenced by arrival events."""
    events_df = spark.read.schema(schemas.ARRIVAL_EVENTS).parquet(args.events)
    zone = LandingZone(spark, args.zone)
    store = PostingStore(spark, args.store)
    return load.load_from_events(zone, store, events_df)


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Load page files as they arrive or are overwritten."""
    zone = LandingZone(spark, args.zone)
    store = PostingStore(spark, args.store)
    loader.load_arriving_pages(zone, store, args.poll_interval, args.batch_pages)


def _upsert(spark: SparkSession, args: Arguments) -> CommandResult:
    """Upsert the latest delivery of each job into the store."""
    deliveries_df = spark.read.schema(schemas.DELIVERIES).parquet(args.deliveries)
    merged_df = upsert.upsert_latest(PostingStore(spark, args.store), deliveries_df)
    return merged_df.groupBy("action").count()


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the stored tables into a few large files per month."""
    store = PostingStore(spark, args.store)
    if args.small_files_only:
        store.merge_small_files()
    else:
        store.compact()


def _repair(spark: SparkSession, args: Arguments) -> CommandResult:
    """Repair stored rows that violate the loader's rules and quarantine unfixable ones."""
    return (
        repair.repair_tables(PostingStore(spark, args.store)).groupBy("status").count()
    )


def _build_job_filter(args: Arguments) -> filters.JobFilter:
    default_filter = filters.JobFilter.as_of(args.today)
    start = args.start or default_filter.start
    end = args.end or default_filter.end
    return filters.JobFilter(start, end, args.keyword, args.min_salary, args.max_salary)


def _load_taxonomy(spark: SparkSession, rules_path: str | None) -> Taxonomy:
    if rules_path is None:
        return Taxonomy()
    return Taxonomy.from_table(
        spark.read.schema(schemas.SKILL_RULES).parquet(rules_path)
    )


def _load_category_descriptions(
    spark: SparkSession, args: Arguments, taxonomy: Taxonomy
) -> DataFrame:
    if args.categories is None:
        return taxonomy.descriptions(spark)
    return spark.read.schema(schemas.SKILL_CATEGORIES).parquet(args.categories)


def _dashboard(spark: SparkSession, args: Arguments) -> CommandResult:
    """Publish all dashboard panels for a filter and show the selected panel."""
    job_filter = _build_job_filter(args)
    taxonomy = _load_taxonomy(spark, args.rules)
    tables = PostingStore(spark, args.store).posted_between(
        job_filter.start, job_filter.end
    )
    dashboard = Dashboard(spark, args.panels)
    dashboard.refresh(
        *tables,
        job_filter,
        taxonomy,
        _load_category_descriptions(spark, args, taxonomy),
    )
    panel_df = dashboard.panel(args.panel)
    return panel_df.orderBy("position") if "position" in panel_df.columns else panel_df


def _rule_impact(spark: SparkSession, args: Arguments) -> CommandResult:
    """Show how new rules would move skills and postings between categories."""
    job_filter = _build_job_filter(args)
    old_taxonomy = _load_taxonomy(spark, args.old_rules)
    new_taxonomy = _load_taxonomy(spark, args.rules)
    store = PostingStore(spark, args.store)
    jobs_df, job_skills_df = store.posted_between(job_filter.start, job_filter.end)
    skills_df = categories.skills_for_jobs(
        jobs_df.filter(job_filter.condition()), job_skills_df
    )
    impact_df = categories.rule_impact(
        skills_df,
        old_taxonomy,
        new_taxonomy,
        _load_category_descriptions(spark, args, new_taxonomy),
    )
    return impact_df.orderBy("old_cat", "new_cat")


def _check(spark: SparkSession, args: Arguments) -> CommandResult:
    """Run the standard data quality checks on the stored tables."""
    store = PostingStore(spark, args.store)
    return args.job(store.jobs(), store.job_skills())


def _sql(spark: SparkSession, args: Arguments) -> CommandResult:
    """Run SQL with named parameters against the jobs and job_skills views."""
    store = PostingStore(spark, args.store)
    return run_sql(
        store.jobs(), store.job_skills(), args.statement, dict(args.parameters or [])
    )


def _build_database(spark: SparkSession, args: Arguments) -> Database:
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    return Database(spark, args.url, properties)


def _export(spark: SparkSession, args: Arguments) -> CommandResult:
    """Append stored rows to a relational database, skipping those already present."""
    store = PostingStore(spark, args.store)
    return export.export_tables(
        _build_database(spark, args), store.jobs(), store.job_skills()
    )


def _import(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the store with the jobs and job_skills tables from a relational database."""
    database = _build_database(spark, args)
    PostingStore(spark, args.store).replace(
        database.read("jobs"), database.read("job_skills")
    )


def _query(spark: SparkSession, args: Arguments) -> CommandResult:
    """Run a predefined query against a dataset directory."""
    return args.query(spark, args.data)


def _resolve_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(import_module(f"postingmill.plans.{module_name}"), function_name)
    except (ImportError, AttributeError):
        raise argparse.ArgumentTypeError(f"there is no query {name}") from None


def _parse_duration(text: str) -> timedelta:
    amount, unit = text.split()
    return timedelta(**{unit.removesuffix("s") + "s": float(amount)})


def _make_key_value_parser(
    converter: Callable[[str], object],
) -> Callable[[str], tuple[str, object]]:
    def parse_key_value(argument: str) -> tuple[str, object]:
        name, value = argument.split("=", 1)
        try:
            return name, converter(value)
        except ArithmeticError as error:
            raise ValueError(value) from error

    return parse_key_value


def _add_report_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--keyword", default=filters.DEFAULT_KEYWORD)
    parser.add_argument(
        "--today", type=date.fromisoformat, default=datetime.now(UTC).date()
    )
    parser.add_argument(
        "--start", type=date.fromisoformat, help="default: 30 days before today"
    )
    parser.add_argument("--end", type=date.fromisoformat, help="default: today")
    parser.add_argument("--min-salary", type=int, default=filters.DEFAULT_MIN_SALARY)
    parser.add_argument("--max-salary", type=int, default=filters.DEFAULT_MAX_SALARY)
    parser.add_argument(
        "--rules", help="Parquet table of category rules; default: the built-in ones"
    )
    parser.add_argument("--categories", help="Parquet table of category descriptions")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="postingmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in path_options:
            subparser.add_argument(
                f"--{option}", required=True, help=_PATH_OPTIONS[option]
            )
        subparser.add_argument("--output", help="new Parquet folder for a result table")
        subparser.add_argument(
            "--show", type=int, default=50, help="rows to print without --output"
        )
        return subparser

    def add_job_flag(container, flag: str, job: Callable, text: str) -> None:
        container.add_argument(
            flag, dest="job", action="store_const", const=job, help=text
        )

    add_command("land", _land, "deliveries", "zone")
    add_command("create-tables", _create_tables, "store")

    subparser = add_command("load", _load, "zone", "store")
    mode_group = subparser.add_mutually_exclusive_group()
    add_job_flag(
        mode_group,
        "--latest-folder",
        load.load_latest_folder,
        "load only the newest folder",
    )
    add_job_flag(
        mode_group,
        "--verify",
        load.backfill,
        "verify the keys of both tables afterwards",
    )
    subparser.set_defaults(job=load.load_landing_zone)

    add_command("load-events", _load_events, "events", "zone", "store")
    subparser = add_command("stream", _stream, "zone", "store")
    subparser.add_argument(
        "--poll-interval",
        type=_parse_duration,
        help="such as '1 minute'; without it, catch up and stop",
    )
    subparser.add_argument("--batch-pages", type=int, default=loader.BATCH_PAGES)
    add_command("upsert", _upsert, "deliveries", "store")
    subparser = add_command("compact", _compact, "store")
    subparser.add_argument(
        "--small-files-only",
        action="store_true",
        help="leave months with large files as they are",
    )
    add_command("repair", _repair, "store")

    subparser = add_command("dashboard", _dashboard, "store", "panels")
    _add_report_options(subparser)
    subparser.add_argument(
        "--panel", choices=PANELS, default="listing_kpis", help="the panel to show"
    )

    subparser = add_command("rule-impact", _rule_impact, "store")
    _add_report_options(subparser)
    subparser.add_argument(
        "--old-rules", help="the rules to compare with; default: the built-in ones"
    )

    subparser = add_command("check", _check, "store")
    add_job_flag(
        subparser,
        "--audit",
        quality.integrity_audit,
        "count the violations of each rule instead",
    )
    subparser.set_defaults(job=quality.standing_checks)

    subparser = add_command("sql", _sql, "store")
    subparser.add_argument("statement")
    for flag, converter in {
        "--text": str,
        "--date": date.fromisoformat,
        "--number": Decimal,
    }.items():
        subparser.add_argument(
            flag,
            dest="parameters",
            action="append",
            type=_make_key_value_parser(converter),
            metavar="NAME=VALUE",
        )

    for name, handler in {"export": _export, "import": _import}.items():
        subparser = add_command(name, handler, "store", "url")
        subparser.add_argument(
            "--properties", type=Path, help="JSON file of connection properties"
        )

    subparser = add_command("query", _query, "data")
    subparser.add_argument(
        "query", type=_resolve_query, help="such as market.company_profiles"
    )
    return parser


def run(spark: SparkSession, args: Arguments) -> None:
    """Execute a parsed command and write or print its result."""
    result = args.handler(spark, args)
    if isinstance(result, dict):
        print(json.dumps(result))
    elif result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.show, truncate=80)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in its own Spark session."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("postingmill").setLevel(logging.INFO)
    with build_session() as spark:
        try:
            run(spark, args)
        finally:
            scratch.clear(spark)
