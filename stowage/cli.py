"""Command-line interface for loads, exports, table maintenance and scheduled jobs."""

from __future__ import annotations

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

import stowage
from stowage.catalog import get_table, parse_table_name
from stowage.errors import StowageError
from stowage.formats import FILE_FORMATS
from stowage.jobs import discover_jobs, stories, streams, typed_rows, words
from stowage.ml.text import area_under_roc
from stowage.sinks import staging
from stowage.sinks.merge import OUTCOME
from stowage.sinks.options import SaveMode
from stowage.sqltext import quote
from stowage.streaming.json_files import MAX_FILE_AGE_DAYS

DEFAULT_WORD_COUNT_OUTPUT = "wordcount_dataset.wordcount_output"

Command = Callable[[SparkSession, Namespace], None]
Argument = tuple[str, dict[str, Any]]

_commands: dict[Command, tuple[Argument, ...]] = {}


def _argument(name: str, help_text: str, **kwargs: Any) -> Argument:
    return name, {"help": help_text, **kwargs}


def _flag(name: str, help_text: str) -> Argument:
    return _argument(name, help_text, action="store_true")


def _register_command(*arguments: Argument) -> Callable[[Command], Command]:
    """Register a function as a subcommand of the same name, using its docstring as help text."""

    def register(handler: Command) -> Command:
        _commands[handler] = arguments
        return handler

    return register


_TABLE_ARG = _argument("table", "a table's name")
_FOLDER_ARG = _argument("folder", "the output folder, which must not exist")
_WORDS_TABLE_ARG = _argument(
    "--source", "the table of words and their counts", default="corpus_words"
)
_SOURCE_ARGS = (
    _argument("source", "a table, a name prefix that ends in *, or a query"),
    _argument("--where", "a SQL condition on the source's rows"),
    _argument("--columns", "the columns to read", nargs="+"),
    _argument(
        "--since", "read partitions from this UTC time on", type=datetime.fromisoformat
    ),
    _argument(
        "--until", "read partitions before this UTC time", type=datetime.fromisoformat
    ),
)


def _read_source(spark: SparkSession, args: Namespace) -> DataFrame:
    period_kwargs = (
        {"period": (args.since, args.until)} if args.since or args.until else {}
    )
    return stowage.load(
        spark, args.source, where=args.where, columns=args.columns, **period_kwargs
    )


def _ensure_database(spark: SparkSession, table: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote(parse_table_name(spark, table)[0])}"
    )


def _parse_partitioning(args: Namespace) -> stowage.TimePartitioning | None:
    expiration_ms = args.partition_expiration_ms
    if args.partition_field or args.partition_unit:
        return stowage.TimePartitioning(
            args.partition_field,
            args.partition_unit or "DAY",
            None if expiration_ms is None else timedelta(milliseconds=expiration_ms),
            args.require_partition_filter,
        )
    if expiration_ms is not None or args.require_partition_filter:
        raise StowageError(
            "rules for partitions need --partition-field or --partition-unit"
        )
    return None


@_register_command(
    *_SOURCE_ARGS, _argument("--rows", "how many rows to show", type=int, default=20)
)
def show(spark: SparkSession, args: Namespace) -> None:
    """Show the first rows of a source."""
    _read_source(spark, args).show(args.rows, truncate=False)


@_register_command(
    *_SOURCE_ARGS,
    _TABLE_ARG,
    _argument(
        "--mode", "what to do if the table exists", choices=[m.value for m in SaveMode]
    ),
    _argument("--partition-field", "the date or timestamp column to partition by"),
    _argument(
        "--partition-unit",
        "HOUR, DAY, MONTH or YEAR; without a field, of the load time",
    ),
    _argument("--partition-expiration-ms", "how long a partition lives", type=int),
    _flag(
        "--require-partition-filter", "refuse reads that do not restrict the partitions"
    ),
    _argument("--partition", "the id of the one partition to write"),
    _argument("--cluster-by", "the columns to sort the rows by", nargs="+"),
    _argument("--required", "the fields that may not be null", nargs="*"),
    _argument("--stage-as", "load by way of staged files", choices=staging.FORMATS),
    _flag("--never-create", "fail if the table is missing"),
    _flag("--allow-field-addition", "let an append bring new columns"),
    _flag("--allow-field-relaxation", "let an append make required fields optional"),
)
def copy(spark: SparkSession, args: Namespace) -> None:
    """Write the rows of a source to a table."""
    stowage.write_table(
        _read_source(spark, args),
        args.table,
        args.mode or SaveMode.ERROR_IF_EXISTS,
        partitioning=_parse_partitioning(args),
        partition=args.partition,
        cluster_by=args.cluster_by,
        required=args.required,
        staging=args.stage_as and stowage.Staging(format=args.stage_as),
        create=not args.never_create,
        allow_field_addition=args.allow_field_addition,
        allow_field_relaxation=args.allow_field_relaxation,
    )


@_register_command(
    *_SOURCE_ARGS,
    _FOLDER_ARG,
    _argument(
        "--format", "the format of the files", choices=FILE_FORMATS, default="csv"
    ),
    _flag("--header", "start each CSV file with the column names"),
    _flag("--single-file", "write one file; only for small results"),
)
def export(spark: SparkSession, args: Namespace) -> None:
    """Export the rows of a source to files."""
    options = {"single_file": args.single_file, "header": args.header}
    stowage.export_files(_read_source(spark, args), args.folder, args.format, **options)


@_register_command(
    *_SOURCE_ARGS,
    _TABLE_ARG,
    _argument("--keys", "the columns that identify a row", nargs="+", required=True),
    _argument(
        "--version",
        "the columns in which a later row is greater",
        nargs="+",
        required=True,
    ),
)
def merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert a source into a table, keeping the latest row per key, and show change counts."""
    changes_df = stowage.merge_latest(
        _read_source(spark, args), args.table, args.keys, args.version
    )
    changes_df.groupBy(OUTCOME).count().show()


@_register_command(
    _TABLE_ARG,
    _FOLDER_ARG,
    _argument(
        "--rows-per-file", "the most rows in one file", type=int, default=1_000_000
    ),
)
def backup(spark: SparkSession, args: Namespace) -> None:
    """Back up a full table to a directory of CSV files."""
    stowage.export_table(spark, args.table, args.folder, args.rows_per_file)


@_register_command(_argument("folder", "a folder that backup wrote"), _TABLE_ARG)
def restore(spark: SparkSession, args: Namespace) -> None:
    """Restore a backup into a new table."""
    stowage.restore_table(spark, args.folder, args.table)


@_register_command(_TABLE_ARG)
def describe(spark: SparkSession, args: Namespace) -> None:
    """Print a table's schema, definition and statistics."""
    table = get_table(spark, args.table)
    print(table.schema.treeString())
    print(table.definition)
    print(stowage.table_statistics(spark, args.table))


@_register_command(_TABLE_ARG)
def expire(spark: SparkSession, args: Namespace) -> None:
    """Drop a table's expired partitions and print their IDs."""
    print(*stowage.expire_partitions(spark, args.table), sep="\n")


@_register_command(_TABLE_ARG)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table's small files and recluster its data."""
    stowage.compact_partitions(spark, args.table)


@_register_command(_argument("view", "a materialized view's name"))
def refresh(spark: SparkSession, args: Namespace) -> None:
    """Refresh a materialized view by rerunning its query."""
    stowage.refresh_materialized_view(spark, args.view)


@_register_command(
    _argument("database", "the database that holds stored query results")
)
def expire_results(spark: SparkSession, args: Namespace) -> None:
    """Drop expired materialized query results and print their names."""
    print(*stowage.drop_expired_results(spark, args.database), sep="\n")


@_register_command(
    _argument(
        "output", "the table to create", nargs="?", default=DEFAULT_WORD_COUNT_OUTPUT
    ),
    _WORDS_TABLE_ARG,
)
def word_count(spark: SparkSession, args: Namespace) -> None:
    """Aggregate word counts into a new table."""
    _ensure_database(spark, args.output)
    words.store_word_counts(spark, args.source, args.output)


@_register_command(_FOLDER_ARG, _WORDS_TABLE_ARG)
def word_ranking(spark: SparkSession, args: Namespace) -> None:
    """Export word counts as CSV files, most frequent first."""
    words.export_word_ranking(spark, args.source, args.folder)


@_register_command(
    _FOLDER_ARG,
    _argument("--word", "the word to look up", default="spark"),
    _WORDS_TABLE_ARG,
)
def word_lookup(spark: SparkSession, args: Namespace) -> None:
    """Export the total count for one word as a single CSV file."""
    words.export_word_total(spark, args.source, args.word, args.folder)


@_register_command(_TABLE_ARG, _FOLDER_ARG)
def wide_decimals(spark: SparkSession, args: Namespace) -> None:
    """Export a table's row_id, wide_min and wide_max at full precision as a single CSV file."""
    typed_rows.export_wide_decimals(spark, args.table, args.folder)


@_register_command(
    _argument("folder", "the landing folder"),
    _argument("database", "the database of the table"),
    _TABLE_ARG,
    _argument(
        "staging_folder", "a shared folder for staged batches and the checkpoint"
    ),
    _argument(
        "--schema", "the fields of the records", default=streams.INPUT_FILE_SCHEMA
    ),
    _argument(
        "--interval", 'keep running, and look for files this often, such as "1 minute"'
    ),
    _argument(
        "--archive", "a folder outside the landing folder to move finished files to"
    ),
    _argument(
        "--memory-days",
        "how long to remember taken files",
        type=int,
        default=MAX_FILE_AGE_DAYS,
    ),
)
def ingest_json(spark: SparkSession, args: Namespace) -> None:
    """Incrementally append JSON files that have landed since the last run to a table."""
    _ensure_database(spark, quote(args.database, args.table))
    locations = args.folder, args.database, args.table, args.staging_folder
    retention = {"archive": args.archive, "memory_days": args.memory_days}
    streams.ingest_json(
        spark, *locations, schema=args.schema, interval=args.interval, **retention
    )


@_register_command(
    _argument("stories", "a table with id, text and score"),
    _argument("model_folder", "where to save the model"),
    _argument("output", "a new table for the verdict on each story"),
)
def train_classifier(spark: SparkSession, args: Namespace) -> None:
    """Train a story popularity classifier and print its ROC AUC on the held-out set."""
    stories_df = stowage.read_table(spark, args.stories)
    stories.train_and_test(
        stories_df, args.model_folder, args.output, f"{args.output}_test_hits"
    )
    print(area_under_roc(stowage.read_table(spark, args.output, where="held_out")))


@_register_command(
    _argument("stories", "a table with id and text"),
    _argument("model_folder", "a model that train-classifier saved"),
    _argument("output", "a new table for the verdict on each story"),
)
def score_stories(spark: SparkSession, args: Namespace) -> None:
    """Score stories with a saved model."""
    stories_df = stowage.read_table(spark, args.stories)
    stowage.write_table(
        stories.score_with_model(stories_df, args.model_folder), args.output
    )


def _run_job(spark: SparkSession, args: Namespace) -> None:
    result_df = args.job(spark, args.data_dir)
    if args.output:
        stowage.export_files(result_df, args.output, "parquet")
    else:
        result_df.show(truncate=60)


def _add_job_parsers(run_parser: ArgumentParser) -> None:
    subparsers = run_parser.add_subparsers(metavar="job", required=True)
    for name, job in discover_jobs().items():
        summary = job.__doc__.splitlines()[0].replace("%", "%%")
        job_parser = subparsers.add_parser(name, help=summary, description=job.__doc__)
        job_parser.set_defaults(run=_run_job, job=job)
        job_parser.add_argument(
            "data_dir", help="the folder with one <table>.parquet per table"
        )
        job_parser.add_argument(
            "--output", help="a new folder for the result; else it is shown"
        )


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(prog="stowage", description=stowage.__doc__)
    parser.add_argument(
        "--parquet",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "PATH"),
        help="let this run read Parquet files under a table name; may be repeated",
    )
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for handler, arguments in _commands.items():
        name = handler.__name__.replace("_", "-")
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        for arg_name, kwargs in arguments:
            command_parser.add_argument(arg_name, **kwargs)
    _add_job_parsers(
        subparsers.add_parser(
            "run", help="Run one of the jobs over a folder of tables."
        )
    )
    return parser


@contextmanager
def _spark_session() -> Iterator[SparkSession]:
    """Yield the active SparkSession, or a new one that is cleaned up and stopped on exit."""
    if active_session := SparkSession.getActiveSession():
        yield active_session
        return
    with stowage.get_session("stowage") as spark:
        try:
            yield spark
        finally:
            stowage.drop_scratch(spark)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. Invalid arguments fail before Spark starts."""
    args = build_parser().parse_args(argv)
    with _spark_session() as spark:
        for name, path in args.parquet:
            spark.read.parquet(path).createOrReplaceTempView(name)
        try:
            args.run(spark, args)
        except (StowageError, AnalysisException) as exc:
            print(f"stowage: {exc}", file=sys.stderr)
            return 1
    return 0
