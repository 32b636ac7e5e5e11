"""Command-line interface. Run `python -m reelscope <command> --help` for the usage of each job."""

import argparse
import datetime
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelscope.operators.extraction import DEFAULT_CRAWL_LIMITS, CrawlLimits
from reelscope.plans import (
    dashboard,
    database,
    enrich,
    export,
    extract,
    feed,
    load,
    maintain,
    refresh,
    serving,
)
from reelscope.plans.result import JobResult
from reelscope.queries.catalog import named_queries
from reelscope.schemas import STORED_TABLES
from reelscope.session import build_session
from reelscope.sources.database import Database
from reelscope.sources.folder import DataFolder
from reelscope.sources.store import Store
from reelscope.streaming import launch

# The URL may contain a password, so it is kept off the command line.
DATABASE_URL_VARIABLE = "REELSCOPE_JDBC_URL"

_MAX_DISPLAY_ROWS = 50
_TABLES = {spec.name: spec for spec in STORED_TABLES}


def adopt(spark: SparkSession, data_dir: str, tables_dir: str) -> Store:
    """Initialise a store from the tables in a plain data folder, without copying them."""
    return DataFolder(spark, data_dir).start_store(tables_dir)


def locate(spark: SparkSession, root: str) -> Store:
    """Show the folder and file paths of a store's current datasets."""
    return Store.open(spark, root)


def run_query(
    spark: SparkSession,
    query: str,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime.date | None = None,
) -> Store | DataFrame:
    """Show the result of a named query, or publish it as Parquet."""
    query_fn = named_queries()[query]
    if "as_of" in inspect.signature(query_fn).parameters:
        query_fn = partial(
            query_fn, as_of=as_of or datetime.datetime.now(datetime.UTC).date()
        )
    result_df = query_fn(spark, data_dir)
    return (
        result_df
        if output_dir is None
        else Store.open(spark, output_dir).publish({query: result_df})
    )


COMMANDS: dict[str, Callable] = {
    "adopt": adopt,
    "locate": locate,
    "extract": extract.extract,
    "validate": extract.validate,
    "first-load": load.first_load,
    "ingest": load.ingest,
    "load-table": load.load_table,
    "enrich": enrich.enrich,
    "import-words": enrich.import_word_list,
    "apply-scores": enrich.apply_score_updates,
    "roll-up": enrich.refresh_video_means,
    "audit": maintain.audit,
    "repair": maintain.repair,
    "delete": maintain.delete,
    "compact": maintain.compact,
    "superseded": maintain.superseded_files,
    "changes": feed.write_changes,
    "apply-changes": feed.apply_changes,
    "export": export.export,
    "import": export.import_export,
    "dashboard": dashboard.refresh_dashboard,
    "serve": serving.write_serving_tables,
    "lookup": serving.lookup,
    "refresh": refresh.full_refresh,
    "database-ingest": database.ingest_into_database,
    "database-copy": database.copy_from_database,
    "stream": launch.run_stream,
    "query": run_query,
}

_MULTI_VALUE_OPTION = {"nargs": "+", "default": (), "help": "any of these, else all"}
_PUBLISH_DATE_OPTION = {
    "type": datetime.date.fromisoformat,
    "help": "of the video's publication, in UTC and inclusive",
}

# argparse settings, keyed by job parameter name.
_OPTIONS = {
    "data_dir": {"help": "folder of <table>.parquet, or a store"},
    "pages_dir": {"help": "folder of the four page tables"},
    "tables_dir": {"help": "folder or store of the four stored tables"},
    "export_dir": {"help": "folder that an export was written to"},
    "old_dir": {"help": "folder or store of the earlier state of the tables"},
    "old_version": {"type": int, "help": "a version of that store, else its newest"},
    "changes_dir": {"help": "store that changes were written to"},
    "changes_version": {
        "type": int,
        "help": "which of its sets of changes, else the newest",
    },
    "serving_dir": {"help": "store that the tables were laid out in for lookups"},
    "shards": {
        "type": int,
        "help": "folders per month that the channels are dealt over, else chosen by size",
    },
    "min_files": {
        "type": int,
        "default": maintain.MIN_SMALL_FILES,
        "help": "small files that are worth merging",
    },
    **dict.fromkeys(
        ("channel_names", "duration_buckets", "sentiment_labels", "video_ids"),
        _MULTI_VALUE_OPTION,
    ),
    **dict.fromkeys(("date_from", "date_to"), _PUBLISH_DATE_OPTION),
    "quarantine_dir": {"help": "store that keeps the rows set aside"},
    "output_dir": {"help": "where to publish the result"},
    "root": {"help": "any store"},
    "lexicon_path": {"help": "table of token, valence and kind"},
    "words_path": {"help": "text file with a word, a tab and a valence per line"},
    "filters_path": {"help": "table of saved dashboard filters"},
    "updates_path": {"help": "table of scores from another scorer"},
    "requests_path": {"help": "table of removal requests"},
    "as_of": {
        "type": datetime.date.fromisoformat,
        "help": "the day to which lifecycle reports count ages, else today",
    },
    "interval": {"help": "keep running with a batch this often, such as '5 minutes'"},
    "max_comments": {
        "type": int,
        "default": DEFAULT_CRAWL_LIMITS.comments_per_video,
        "help": "per video",
    },
    "retry_rejected": {"action": "store_true", "help": "check rejected crawls again"},
    "table": {"choices": list(_TABLES)},
    "stream": {"choices": list(launch.STREAMS)},
    "query": {
        "choices": sorted(named_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}


def _add_options(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.name == "caps":
        subparser.add_argument(
            "--max-videos",
            type=int,
            default=DEFAULT_CRAWL_LIMITS.videos_per_channel,
            help="per channel",
        )
        subparser.add_argument(
            "--max-comments",
            type=int,
            default=DEFAULT_CRAWL_LIMITS.comments_per_video,
            help="per video",
        )
        subparser.add_argument(
            "--channel-ids", nargs="+", default=(), help="stage only these channels"
        )
    elif parameter.name == "database":
        subparser.epilog = f"The JDBC URL is read from the environment variable {DATABASE_URL_VARIABLE}."
        subparser.add_argument(
            "--text-type",
            default=Database.text_type,
            help="the database's type for long text",
        )
        subparser.add_argument(
            "--table-names",
            nargs="+",
            default=(),
            help="such as video_comments=comments",
        )
    elif parameter.name != "spark":
        flag = "--" + parameter.name.replace("_", "-")
        subparser.add_argument(
            flag,
            required=parameter.default is parameter.empty,
            **_OPTIONS[parameter.name],
        )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its options from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="reelscope", description="Video engagement analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in inspect.signature(job).parameters.values():
            _add_options(subparser, parameter)
    return parser


def _resolve_argument(
    name: str, options: argparse.Namespace, spark: SparkSession
) -> object:
    match name:
        case "spark":
            return spark
        case "caps":
            return CrawlLimits(
                options.max_videos, options.max_comments, tuple(options.channel_ids)
            )
        case "table":
            return _TABLES[options.table]
        case "database":
            if DATABASE_URL_VARIABLE not in os.environ:
                raise SystemExit(
                    f"Set {DATABASE_URL_VARIABLE} to the JDBC URL of the database."
                )
            table_names = dict(pair.split("=", 1) for pair in options.table_names)
            return Database(
                spark,
                os.environ[DATABASE_URL_VARIABLE],
                text_type=options.text_type,
                names=table_names,
            )
        case _:
            return getattr(options, name)


def _print_result(result: DataFrame | Store | JobResult) -> None:
    if isinstance(result, DataFrame):
        result.show(_MAX_DISPLAY_ROWS, truncate=60)
        return
    job_result = result if isinstance(result, JobResult) else JobResult(result)
    summary = {
        "version": job_result.store.version,
        "folders": job_result.store.folders,
        "reports": job_result.reports,
    }
    print(json.dumps(summary, indent=2, ensure_ascii=False, default=str))


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Jobs print their reports and published folders as JSON; queries print rows."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reelscope").setLevel(logging.INFO)
    spark = build_session(f"reelscope {options.command}")
    job = COMMANDS[options.command]
    _print_result(
        job(
            **{
                name: _resolve_argument(name, options, spark)
                for name in inspect.signature(job).parameters
            }
        )
    )
