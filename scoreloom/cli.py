"""Daily customer extracts, labels and deliveries on Spark."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import UTC, date, datetime
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from scoreloom.catalog import discover_jobs
from scoreloom.plans.daily import run_daily_pipeline
from scoreloom.plans.database import refresh_database_labels
from scoreloom.plans.erasure import erase_keys
from scoreloom.plans.labels import (
    union_label_tables,
    compare_category_counts,
    open_label_tables,
    refresh_labels,
)
from scoreloom.plans.normalize import normalize_extracts
from scoreloom.plans.receipt import VALID_STATUSES, reconcile
from scoreloom.runtime import build_session, materialize
from scoreloom.settings import Settings
from scoreloom.sources.csv_files import read_column_list, write_wide_csv
from scoreloom.sources.database import Database, DatabaseTables
from scoreloom.sources.encrypted_files import Secret
from scoreloom.sources.extracts import ExtractSet
from scoreloom.sources.folders import (
    Folder,
    read_first_line,
    read_small_file,
    temporary_scratch,
)
from scoreloom.sources.tables import SOURCE_TABLES, ParquetTables, Tables, read_lookup
from scoreloom.sources.text_files import read_lines
from scoreloom.streaming.labels import LabelStream
from scoreloom.streaming.scores import (
    CurrentScoresStream,
    KeySetStream,
    ScoreIngestStream,
)
from scoreloom.streaming.votes import (
    VoteToScoreLagStream,
    CurrentVotesStream,
    HourlyVotesStream,
    VoteSessionStream,
)

STREAMS = {
    "ingest-scores": ScoreIngestStream,
    "key-sets": KeySetStream,
    "current-scores": CurrentScoresStream,
    "current-votes": CurrentVotesStream,
    "hourly-votes": HourlyVotesStream,
    "vote-sessions": VoteSessionStream,
    "answer-lags": VoteToScoreLagStream,
    "labels": LabelStream,
}

_OPTIONS = {
    "data": "folder of the input tables, each <name>.parquet",
    "inbox": "folder of incoming files",
    "work": "folder for the tables and files that the command keeps",
    "outbox": "folder that the recipient watches",
    "key-file": "file whose first line is the passphrase",
    "header-file": "header file to deliver with the extracts",
    "columns": "CSV file whose header lists the extract's columns",
    "code-dictionary": "CSV file, Parquet file or stored table of codes and their labels",
    "keep-list": "CSV or Parquet file of the interest codes to label",
    "code-columns": "CSV or Parquet file of the column that each code stands for",
    "labels": "folder of the reporting tables, to refresh them from the delivered files",
    "requests": "CSV or Parquet file with the foreign_key of each customer to erase",
    "names": "JSON file of the database's own names, by table and by table.column",
    "database": "JDBC address of the database",
    "user": "database user",
    "password-file": "file whose first line is the database password",
    "save": "new Parquet folder for the whole result, or a CSV folder if it ends in .csv",
    "every": "time between batches, such as '5 minutes'",
}

_MAX_DISPLAY_ROWS = 50
_PARSERS = {
    int: int,
    float: float,
    Fraction: Fraction,
    date: date.fromisoformat,
    type(None): str,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the process exit code."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, job in discover_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig()
    logging.getLogger("scoreloom").setLevel(logging.INFO)
    settings = Settings(
        **{field.name: getattr(args, field.name) for field in fields(Settings)}
    )
    spark = build_session()
    with temporary_scratch(spark):
        return args.command(spark, args, settings) or 0


def _daily(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    """Build and export the daily extract; deliver its coded form or the coded files in --inbox."""
    tables = _load_tables(spark, args, from_database=SOURCE_TABLES)
    report = run_daily_pipeline(
        spark,
        tables,
        run_date=settings.run_date,
        tenant=settings.tenant,
        inbox=args.inbox,
        work=args.work,
        outbox=args.outbox,
        key_file=args.key_file,
        header_file=args.header_file,
        code_columns=tables["code_columns"] if args.code_columns else None,
        targets=(
            open_label_tables(Folder(spark, args.labels), tables) if args.labels else ()
        ),
        settings=settings,
    )
    _output_result(report, args)


def _labels(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    """Refresh both reporting tables, stored under --work or in --database, from coded extracts."""
    tables = _load_tables(spark, args)
    inbox = Folder(spark, args.inbox)
    work_dir = Folder(spark, args.work)
    if args.database:
        database = _open_database(spark, args)
        extracts = ExtractSet.from_folder(inbox, settings)
        _output_result(
            refresh_database_labels(database, extracts, tables, work_dir, args.slices),
            args,
        )
        return
    targets = open_label_tables(work_dir, tables)
    previous_labels = union_label_tables(targets)
    refresh_labels(inbox, targets, work_dir / "bad_lines", settings)
    _output_result(
        compare_category_counts(previous_labels, union_label_tables(targets)), args
    )


def _reconcile(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> int:
    """Validate a delivery against its manifest; exit with 1 if a file is missing or corrupt."""
    secret = Secret.from_key_file(spark, args.key_file, settings.key_digest)
    report = materialize(reconcile(Folder(spark, args.outbox), secret, settings))
    if report.isEmpty():
        raise SystemExit(f"There is no manifest in {args.outbox}")
    is_valid = report.status.isin(*VALID_STATUSES)
    _output_result(report.orderBy(is_valid, "enc_name"), args)
    return int(not report.filter(~is_valid).isEmpty())


def _archive(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    """Save a folder of text files as a table in the extract_lines format used by file reports."""
    _output_result(read_lines(Folder(spark, args.inbox).require().files()), args)


def _normalize(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    """Copy extracts from --inbox to --work, stripping BOMs and normalizing CRLF line endings."""
    _output_result(
        normalize_extracts(
            Folder(spark, args.inbox), Folder(spark, args.work), settings
        ),
        args,
    )


def _erase(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    """Erase customers from copies of the tables and --inbox extracts; store the copies in --work."""
    requests = read_lookup(spark, args.requests, "backfill_requests")
    archive_dir = Folder(spark, args.inbox)
    output_dir = Folder(spark, args.work)
    _output_result(
        erase_keys(
            requests, _load_tables(spark, args), archive_dir, output_dir, settings
        ),
        args,
    )


def _job(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    """Run any job by name, and show or save its result."""
    job = discover_jobs()[args.name]
    job_params = inspect.signature(job).parameters
    kwargs = {"settings": settings} if "settings" in job_params else {}
    for parameter, option in (("out_dir", "work"), ("extract_dir", "inbox")):
        if path := getattr(args, option):
            if parameter not in job_params:
                raise SystemExit(f"{args.name} takes no --{option}")
            kwargs[parameter] = path
    for name, _, raw_value in (assignment.partition("=") for assignment in args.set):
        parse = (
            _PARSERS.get(type(job_params[name].default)) if name in job_params else None
        )
        if parse is None:
            raise SystemExit(f"{args.name} has no simple parameter {name!r}")
        kwargs[name] = parse(raw_value)
    _output_result(job(spark, args.data, **kwargs), args)


def _stream(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    """Ingest new files from --inbox, either once or at the trigger interval given by --every."""
    landing_dir = Folder(spark, args.inbox)
    work_dir = Folder(spark, args.work)
    job = STREAMS[args.name](landing_dir, work_dir, _load_tables(spark, args), settings)
    job.keeps_history = not args.discard_history
    if args.every:
        job.start(processingTime=args.every).awaitTermination()
    else:
        job.catch_up()


def _load_tables(
    spark: SparkSession, args: argparse.Namespace, from_database: Sequence[str] = ()
) -> Tables:
    """Load the tables in ``--data``, applying any overrides from other options."""
    tables = ParquetTables(spark, args.data)
    if getattr(args, "columns", None):
        tables["extract_columns"] = read_column_list(spark, args.columns)
    for name in ("code_dictionary", "keep_list", "code_columns"):
        if path := getattr(args, name, None):
            tables[name] = read_lookup(spark, path, name)
    if from_database and args.database:
        db_tables = DatabaseTables(_open_database(spark, args), args.slices)
        tables.update({name: db_tables[name] for name in from_database})
    return tables


def _open_database(spark: SparkSession, args: argparse.Namespace) -> Database:
    password = (
        read_first_line(spark, args.password_file).decode()
        if args.password_file
        else ""
    )
    name_mapping = json.loads(read_small_file(spark, args.names)) if args.names else {}
    return Database(spark, args.database, args.user or "", password, name_mapping)


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    """Save the full result, or show a preview with a notice if it is truncated."""
    if args.save is None:
        preview = materialize(result.limit(_MAX_DISPLAY_ROWS + 1))
        preview.show(_MAX_DISPLAY_ROWS, truncate=False)
        if preview.count() > _MAX_DISPLAY_ROWS:
            print("Use --save for the whole result.")
    elif args.save.endswith(".csv"):
        write_wide_csv(result, args.save)
    else:
        result.write.parquet(args.save)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="scoreloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="List the jobs.").set_defaults(command=None)

    settings_parser = argparse.ArgumentParser(add_help=False)
    group = settings_parser.add_argument_group(
        "settings", "described in scoreloom.Settings"
    )
    group.add_argument(
        "--run-date", type=date.fromisoformat, default=datetime.now(UTC).date()
    )
    for field in fields(Settings):
        if field.name != "run_date":
            group.add_argument(
                f"--{field.name.replace('_', '-')}",
                type=field.type,
                default=field.default,
            )

    def add_command(
        name: str, handler, required: Sequence[str], optional: Sequence[str] = ()
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, parents=[settings_parser]
        )
        subparser.set_defaults(command=handler)
        for option in (*required, *optional):
            subparser.add_argument(
                f"--{option}", required=option in required, help=_OPTIONS[option]
            )
        if "database" in optional:
            subparser.add_argument(
                "--slices", type=int, default=8, help="parallel reads of a table"
            )
        return subparser

    lookup_options = ["code-dictionary", "keep-list"]
    db_options = ["database", "user", "password-file", "names"]
    folder_options = ["data", "inbox", "work"]
    delivery_options = ["outbox", "key-file"]
    daily_options = [
        "inbox",
        "columns",
        "code-columns",
        "labels",
        "save",
        *lookup_options,
        *db_options,
    ]
    add_command(
        "daily",
        _daily,
        ["data", "work", *delivery_options, "header-file"],
        daily_options,
    )
    add_command(
        "labels", _labels, folder_options, ["save", *lookup_options, *db_options]
    )
    add_command("reconcile", _reconcile, delivery_options, ["save"])
    add_command("archive", _archive, ["inbox", "save"])
    add_command("normalize", _normalize, ["inbox", "work"], ["save"])
    add_command("erase", _erase, [*folder_options, "requests"], ["save"])
    stream_parser = add_command(
        "stream", _stream, folder_options, [*lookup_options, "every"]
    )
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--discard-history",
        action="store_true",
        help="remove this run's superseded table folders",
    )
    job_parser = add_command("job", _job, ["data"], ["inbox", "work", "save"])
    job_parser.add_argument(
        "name", choices=discover_jobs(), metavar="name", help="see the command 'list'"
    )
    job_parser.add_argument(
        "--set", action="append", default=[], help="a parameter, such as days=14"
    )
    return parser
