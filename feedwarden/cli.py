"""The command line: ``python -m feedwarden <command>``. Each command runs one job."""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from feedwarden.operators.checks import Level, default_suite
from feedwarden.operators.metrics import profile
from feedwarden.operators.nested import MAX_MAP_KEYS
from feedwarden.operators.verification import verify
from feedwarden.plans import history
from feedwarden.plans.expectations import forecast_sizes
from feedwarden.plans.ledger import audit, compact_ledger, flat_validations, open_ledger
from feedwarden.plans.nesting import LETTER_MAP_COLUMN, flatten_files, nest_files
from feedwarden.plans.quality import ResultArchive, assess_movies
from feedwarden.plans.records import generate_records, query_and_store, run_sql
from feedwarden.plans.suites import suites_from_rules
from feedwarden.plans.validation import ValidationJob
from feedwarden.schemas import FEED_SCHEMA, METRIC_SCHEMA
from feedwarden.sources.formats import read_files, write_files

_FORMATS = ("avro", "csv", "json", "orc", "parquet")
_LEDGER_REPORTS = {
    "audit": audit,
    "failure-rates": history.failure_rates,
    "forecast": forecast_sizes,
    "incidents": history.incidents,
    "metrics": history.metric_series,
    "monthly": history.completeness_by_month,
    "schema-changes": history.schema_changes,
    "validations": flat_validations,
}


def _write_or_show(result: DataFrame, options: Namespace) -> None:
    """Write the whole result if an output folder was given, or else print its first rows."""
    if options.output:
        write_files(result, "parquet", options.output)
    else:
        result.show(options.show, truncate=False)


def _profile(spark: SparkSession, options: Namespace) -> None:
    """Measure the size of a table and the completeness of its columns."""
    _write_or_show(
        profile(read_files(spark, options.format, options.paths)).select(
            METRIC_SCHEMA.names
        ),
        options,
    )


def _verify(spark: SparkSession, options: Namespace) -> int:
    """Verify a table with the default suite; the exit code is 1 if it fails."""
    table = read_files(spark, options.format, options.paths)
    verification = verify(table, default_suite(options.amount)).computed()
    _write_or_show(verification.report(), options)
    return int(verification.status().first().status == Level.ERROR)


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run SQL on a table, which goes by the name input."""
    table = read_files(spark, options.format, options.paths)
    _write_or_show(run_sql(spark, options.query, input=table), options)


def _movies(spark: SparkSession, options: Namespace) -> None:
    """Count, profile and verify a film catalog in JSON Lines."""
    assessment = assess_movies(spark, options.folder)
    assessment.schema.show(options.show, truncate=False)
    _write_or_show(assessment.overview(), options)
    if options.archive:
        ResultArchive(spark, options.archive).append(assessment.verification)


def _validate(spark: SparkSession, options: Namespace) -> int:
    """Validate and record every feed's next numbered batch; the exit code is 1 if one is held."""
    job = ValidationJob(
        spark,
        options.ledger,
        options.feeds and read_files(spark, "csv", options.feeds, FEED_SCHEMA),
        root=options.root,
        suites=options.rules
        and suites_from_rules(read_files(spark, "parquet", options.rules)),
        listing=options.listing and read_files(spark, "parquet", options.listing),
        ledger_locations=options.ledger_locations,
        format_folders_only=options.format_folders_only,
    )
    launches = job.catch_up() if options.catch_up else [job.launch()]
    for launch in launches:
        print(f"{launch.run_timestamp.isoformat()}: {launch.batches} validated")
        for hold in launch.held:
            print(f"  held {hold.location}: {hold.cause}", *hold.unreadable.values())
    return int(any(launch.held for launch in launches))


def _ledger(spark: SparkSession, options: Namespace) -> None:
    """Report on the history in a ledger."""
    _write_or_show(
        _LEDGER_REPORTS[options.report](open_ledger(spark, options.ledger).read()),
        options,
    )


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Rewrite a ledger with one row per validated batch."""
    kept = compact_ledger(spark, options.ledger)
    _write_or_show(
        kept.selectExpr("count(*) AS kept", "sum(dropped) AS dropped"), options
    )


def _nest(spark: SparkSession, options: Namespace) -> None:
    """Add a nested name to the users in Avro files and append them to a dataset."""
    nest_files(spark, options.paths, options.dataset)


def _flatten(spark: SparkSession, options: Namespace) -> None:
    """Flatten a nested Avro dataset and widen one of its maps."""
    wide = flatten_files(spark, options.dataset, options.map_column, options.most_keys)
    for listing in (wide.schema_before, wide.schema_after):
        listing.show(options.show, truncate=False)
    _write_or_show(wide.table, options)


def _records(spark: SparkSession, options: Namespace) -> None:
    """Generate records, query them, store them as Parquet and query the copy."""
    _write_or_show(
        query_and_store(generate_records(spark, options.count), options.folder), options
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="feedwarden")
    commands = parser.add_subparsers(required=True, metavar="command")

    emits = argparse.ArgumentParser(add_help=False)
    emits.add_argument(
        "--show", type=int, default=100, help="rows to print (default: 100)"
    )
    emits.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    reads = argparse.ArgumentParser(add_help=False, parents=[emits])
    reads.add_argument("format", choices=_FORMATS)
    reads.add_argument("paths", nargs="+", help="files or folders")

    def command(
        run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        about = run.__doc__
        added = commands.add_parser(
            name, parents=parents, help=about, description=about
        )
        added.set_defaults(run=run)
        return added

    command(_profile, reads)
    command(_verify, reads).add_argument(
        "--amount", default="salary", help="must not be negative"
    )
    command(_sql, reads).add_argument("--query", required=True)

    movies = command(_movies, emits)
    movies.add_argument("folder")
    movies.add_argument(
        "--archive", help="append the results to JSON datasets in this folder"
    )

    validate = command(_validate)
    validate.add_argument("ledger", help="the ledger's folder")
    validate.add_argument(
        "feeds", nargs="?", help="a CSV file with location,datatype,validation_type"
    )
    validate.add_argument(
        "--ledger-locations",
        action="store_true",
        help="also advance locations that only the ledger knows, as without a feeds file",
    )
    validate.add_argument(
        "--rules", help="a Parquet table of suites, one row per constraint"
    )
    validate.add_argument(
        "--listing", help="a Parquet table of the files, to spare listing them"
    )
    validate.add_argument(
        "--root", help="the folder that the locations are relative to"
    )
    validate.add_argument(
        "--catch-up", action="store_true", help="launch until no feed advances"
    )
    validate.add_argument(
        "--format-folders-only", action="store_true", help="look only in csv/ or avro/"
    )

    ledger = command(_ledger, emits)
    ledger.add_argument("report", choices=_LEDGER_REPORTS)
    ledger.add_argument("ledger", help="the ledger's folder")
    command(_compact, emits).add_argument("ledger", help="the ledger's folder")

    nest = command(_nest)
    nest.add_argument("paths", nargs="+", help="files or folders")
    nest.add_argument("dataset")

    flatten = command(_flatten, emits)
    flatten.add_argument("dataset")
    flatten.add_argument(
        "--map-column", default=LETTER_MAP_COLUMN, help="by its flattened name"
    )
    flatten.add_argument(
        "--most-keys", type=int, default=MAX_MAP_KEYS, help="refuse more"
    )

    records = command(_records, emits)
    records.add_argument("folder")
    records.add_argument("--count", type=int, default=100)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command in the active Spark session, or in a new one, and return its exit code."""
    options = _build_parser().parse_args(arguments)
    return options.run(SparkSession.builder.getOrCreate(), options) or 0
