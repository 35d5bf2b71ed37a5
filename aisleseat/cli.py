"""Command-line interface."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from aisleseat.jobs.basket_analysis import run_basket_analysis
from aisleseat.jobs.deliveries import DeliveryError
from aisleseat.jobs.sentiment import LINEAR_SENTIMENT, TREE_SENTIMENT
from aisleseat.jobs.topic_contrast import run_topic_contrast
from aisleseat.operators.staging import DEFAULT_PARALLELISM
from aisleseat.plans.catalog import all_queries
from aisleseat.plans.classifiers import (
    sentiment_retraining_job,
    train_sentiment_classifier,
)
from aisleseat.plans.ingest import incremental_itemsets, post_archive_upsert
from aisleseat.session import build_session
from aisleseat.sources.csv_records import CsvError
from aisleseat.sources.tables import stream_table
from aisleseat.streaming.daily_ratings import DailyRatings
from aisleseat.streaming.daily_terms import DailyTopTerms
from aisleseat.streaming.file_baskets import FileBaskets
from aisleseat.streaming.latest_posts import LatestPosts
from aisleseat.streaming.pair_rules import PairRules
from aisleseat.streaming.sentiment_monitor import SentimentMonitor
from aisleseat.streaming.topic_updates import TopicUpdates

CLASSIFIERS = {
    "linear-sentiment": (
        LINEAR_SENTIMENT,
        "report on a tuned logistic sentiment classifier",
    ),
    "tree-sentiment": (
        TREE_SENTIMENT,
        "report on a tuned decision-tree sentiment classifier",
    ),
}
REPORTS = {
    "topic-contrast": (
        run_topic_contrast,
        "report the topics of the best and the worst airline",
    ),
    "basket-analysis": (
        run_basket_analysis,
        "report the leading itemsets and rules of orders",
    ),
}

# Maps each stream name to its job class and source table.
STREAMS = {
    "daily-ratings": (DailyRatings, "airline_posts"),
    "daily-terms": (DailyTopTerms, "incoming_posts"),
    "latest-posts": (LatestPosts, "incoming_posts"),
    "sentiment-monitor": (SentimentMonitor, "incoming_posts"),
    "topic-updates": (TopicUpdates, "incoming_posts"),
    "pair-rules": (PairRules, "order_lines"),
    "file-baskets": (FileBaskets, "order_files"),
}

_ARGUMENTS = {
    "input_csv": "a CSV file with a header line, or a folder of them",
    "output_dir": "the folder for the report; it must not exist yet",
    "data_dir": "the folder that holds the tables, each as <name>.parquet",
    "state_dir": "the folder in shared storage where the job keeps its tables",
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    if args.command == "query" and args.store:
        if "store" not in inspect.signature(all_queries()[args.name]).parameters:
            parser.error(f"{args.name} stores nothing; use --output to keep its result")
    try:
        args.run(build_session(f"aisleseat {args.command}"), args)
    except (FileExistsError, CsvError, DeliveryError) as error:
        parser.exit(1, f"error: {error}\n")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        parser.exit(
            1, f"error: {error.getMessageParameters()['path']} does not exist\n"
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "aisleseat", description="Post and basket analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, run: Callable, summary: str, *paths: str, names: Sequence[str] = ()
    ):
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=run)
        if names:
            subparser.add_argument(
                "name", choices=names, metavar="name", help="one of %(choices)s"
            )
        for path in paths:
            subparser.add_argument(path, help=_ARGUMENTS[path])
        return subparser

    def add_tuning_args(subparser: argparse.ArgumentParser) -> None:
        help_text = "how many settings are tried at once (default: %(default)s)"
        subparser.add_argument(
            "--parallelism", type=int, default=DEFAULT_PARALLELISM, help=help_text
        )

    def add_report_command(
        name: str, run: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, run, summary, "input_csv", "output_dir")
        help_text = "take every line as a record, even one that ends inside quotes"
        subparser.add_argument(
            "--line-by-line", dest="multiline", action="store_false", help=help_text
        )
        return subparser

    for name, (_, summary) in CLASSIFIERS.items():
        add_tuning_args(add_report_command(name, _run_classifier, summary))
    for name, (_, summary) in REPORTS.items():
        add_report_command(name, _run_report, summary)
    dir_args = ("data_dir", "state_dir")
    add_command(
        "archive-posts",
        _archive_posts,
        "merge the post exports into the archive",
        *dir_args,
    )
    add_tuning_args(
        add_command(
            "retrain",
            _run_retraining,
            "retrain on the post exports; keep the better",
            *dir_args,
        )
    )
    refresh = add_command(
        "refresh-itemsets", _refresh_itemsets, "apply new order exports", *dir_args
    )
    refresh.add_argument(
        "--delivery", type=int, help="fail unless this is their number, from 1"
    )
    stream = add_command(
        "stream",
        _run_stream,
        "start or resume a stream",
        *dir_args,
        names=list(STREAMS),
    )
    stream.add_argument(
        "--every", help="keep running, with a batch every '1 minute' for example"
    )
    query = add_command(
        "query", _run_query, "run one query", "data_dir", names=list(all_queries())
    )
    query.add_argument("--output", help="write all rows to this new Parquet folder")
    query.add_argument(
        "--store", help="keep the tables or models that the query writes here"
    )
    subparsers.add_parser("list", help="list the ready-made queries")
    return parser


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    job, _ = REPORTS[args.command]
    job(spark, args.input_csv, args.output_dir, multiline=args.multiline)


def _run_classifier(spark: SparkSession, args: argparse.Namespace) -> None:
    job, _ = CLASSIFIERS[args.command]
    job = replace(job, search=replace(job.search, parallelism=args.parallelism))
    job.run(spark, args.input_csv, args.output_dir, multiline=args.multiline)


def _run_retraining(spark: SparkSession, args: argparse.Namespace) -> None:
    posts = sentiment_retraining_job(
        spark, args.data_dir, store=args.state_dir, parallelism=args.parallelism
    )
    posts.select("family", "buckets", "penalty", "promoted").limit(1).show()


def _archive_posts(spark: SparkSession, args: argparse.Namespace) -> None:
    posts = post_archive_upsert(spark, args.data_dir, store=args.state_dir)
    posts.groupBy("action").count().show()


def _refresh_itemsets(spark: SparkSession, args: argparse.Namespace) -> None:
    changes = incremental_itemsets(
        spark, args.data_dir, store=args.state_dir, delivery=args.delivery
    )
    changes.groupBy("status").count().show()


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    job_class, table = STREAMS[args.name]
    options = {}
    if job_class is SentimentMonitor:
        options["train"] = partial(train_sentiment_classifier, spark, args.data_dir)
    job = job_class(spark, args.state_dir, **options)
    stream_df = stream_table(spark, args.data_dir, table)
    if args.every:
        job.start(stream_df, processingTime=args.every).awaitTermination()
    else:
        job.catch_up(stream_df).show()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    options = {"store": args.store} if args.store else {}
    result = all_queries()[args.name](spark, args.data_dir, **options)
    if args.output:
        result.write.parquet(args.output, mode="errorifexists")
    else:
        result.show(truncate=60)
