"""Tests for streaming jobs across multiple micro-batches, including recovery from failures."""

import random
import shutil
from collections import Counter
from datetime import date, datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import size

from aisleseat.functions.arrays import join_as_string
from aisleseat.functions.ratings import SENTIMENTS
from aisleseat.operators.topics import TopicSettings
from aisleseat.plans import streams, streams_sql
from aisleseat.plans.classifiers import train_sentiment_classifier
from aisleseat.plans.inputs_sql import CREATED_AT
from aisleseat.sources.tables import read_table, stream_table
from aisleseat.streaming.daily_ratings import DailyRatings
from aisleseat.streaming.daily_terms import DailyTopTerms
from aisleseat.streaming.file_baskets import FileBaskets
from aisleseat.streaming.latest_posts import LatestPosts
from aisleseat.streaming.pair_rules import PairRules
from aisleseat.streaming.sentiment_monitor import SentimentMonitor
from aisleseat.streaming.topic_updates import TopicUpdates
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    write_rows,
    write_tables,
)

TWO_TOPICS = TopicSettings(topics=2, iterations=4, document_prior=1.1, term_prior=1.01)


class Feed:
    """A streaming source table with one file per batch, and a state directory for its consumer."""

    def __init__(self, spark, base_dir, table):
        self.spark, self.table = spark, table
        self.data_dir = f"{base_dir}/data"
        self.state_dir = f"{base_dir}/state"
        self._files = 0

    def deliver(self, rows):
        self._files += 1
        write_rows(
            f"{self.data_dir}/{self.table}.parquet/{self._files}.parquet",
            self.table,
            rows,
        )

    def stream(self):
        return stream_table(self.spark, self.data_dir, self.table, files_per_batch=1)

    def run_with_a_crash(self, job_factory, crash_after, batches=None):
        """Run three batches, crashing the second after its upsert to ``crash_after``, then resuming."""
        first, second, third = batches or self._shuffled_thirds()
        self.deliver(first)
        job_factory(self.spark, self.state_dir).catch_up(self.stream())

        self.deliver(second)
        failing_job = job_factory(self.spark, self.state_dir)
        table = getattr(failing_job, crash_after)
        original_upsert = table.upsert

        def upsert_then_fail(*args):
            original_upsert(*args)
            raise RuntimeError("made-up crash")

        table.upsert = upsert_then_fail
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            failing_job.catch_up(self.stream())

        self.deliver(third)
        resumed_job = job_factory(self.spark, self.state_dir)
        resumed_job.catch_up(self.stream())
        return resumed_job

    def _shuffled_thirds(self):
        rows = random.Random(6).sample(
            EDGE_CASE_TABLES[self.table], len(EDGE_CASE_TABLES[self.table])
        )
        return rows[0::3], rows[1::3], rows[2::3]


def test_daily_ratings(spark, tmp_path):
    feed = Feed(spark, tmp_path, "airline_posts")
    job = feed.run_with_a_crash(DailyRatings, "ratings")
    assert_matches_sql(
        job.result(), feed.data_dir, streams_sql.STREAM_DAILY_AIRLINE_RATINGS
    )


def test_daily_top_terms(spark, tmp_path):
    feed = Feed(spark, tmp_path, "incoming_posts")
    job = feed.run_with_a_crash(DailyTopTerms, "seen")
    assert_matches_sql(job.result(), feed.data_dir, streams_sql.STREAM_DAILY_TOP_TERMS)
    quarantine_sql = f"""
        SELECT tweet_id, text, if(created_at IS NULL, 'no_valid_time', 'stale') AS reason
        FROM (SELECT *, {CREATED_AT} AS created_at FROM incoming_posts)
        WHERE created_at IS NULL OR received_at > created_at + INTERVAL 1 DAY"""
    quarantined_df = job.set_aside.read().select("tweet_id", "text", "reason")
    assert_matches_sql(quarantined_df, feed.data_dir, quarantine_sql)


def test_latest_posts(spark, tmp_path):
    feed = Feed(spark, tmp_path, "incoming_posts")
    job = feed.run_with_a_crash(LatestPosts, "posts")
    assert_matches_sql(job.result(), feed.data_dir, streams_sql.STREAM_POST_UPSERT)


def test_file_baskets(spark, tmp_path):
    feed = Feed(spark, tmp_path, "order_files")
    job = feed.run_with_a_crash(FileBaskets, "origins")
    formatted_df = job.result().select(
        "order_id",
        join_as_string("items").alias("basket"),
        size("items").alias("n_products"),
        "n_files",
    )
    assert_matches_sql(
        formatted_df, feed.data_dir, streams_sql.STREAM_ORDER_FILE_BASKETS
    )
    statuses = Counter(row.status for row in job.quarantine.read().collect())
    assert statuses == {"bad_header": 6, "bad_width": 2, "no_order": 1, "bad_number": 8}


def test_pair_rules_with_orders_split_across_batches(spark, tmp_path):
    feed = Feed(spark, tmp_path, "order_lines")
    job = feed.run_with_a_crash(PairRules, "items")
    assert_matches_sql(job.result(), feed.data_dir, streams_sql.STREAM_PAIR_RULES)


def test_pair_rules_are_recomputed_only_for_newly_frequent_products(spark, tmp_path):
    def make_lines(orders, *products):
        return [
            {"order_id": order, "product_id": item}
            for order in orders
            for item in products
        ]

    feed = Feed(spark, tmp_path, "order_lines")
    job = PairRules(spark, feed.state_dir)
    steps = [
        (
            make_lines(range(1000), 1)
            + make_lines(range(10), 2, 3)
            + make_lines([0], 8, 9),
            1,
        ),
        (
            make_lines(range(5, 40), 2)
            + make_lines(range(990, 1020), 1, 3)
            + make_lines([1], 8),
            1,
        ),
        (make_lines(range(1, 7), 8, 9), 3),
    ]
    for batch, expected_next_version in steps:
        feed.deliver(batch)
        rules = job.catch_up(feed.stream())
        assert_matches_sql(rules, feed.data_dir, streams_sql.STREAM_PAIR_RULES)
        assert job.watched.next_version() == expected_next_version
    assert (8, 9, 7) in {row[:3] for row in job.result().collect()}


def test_sentiment_monitor_trains_once_and_matches_batch_scoring(
    spark, tmp_path, small_dir
):
    trained_models = []

    def train():
        trained_models.append(train_sentiment_classifier(spark, small_dir))
        return trained_models[-1]

    feed = Feed(spark, tmp_path, "incoming_posts")
    job = feed.run_with_a_crash(partial(SentimentMonitor, train=train), "counts")
    (classifier,) = trained_models

    posts = read_table(spark, feed.data_dir, feed.table).dropna(
        subset=["text", "airline"]
    )
    hourly_predictions = {}
    for row in classifier.classify(posts).collect():
        hourly_predictions.setdefault(
            (row.airline, f"{row.received_at:%Y-%m-%d %H}"), []
        ).append(row.prediction)
    expected = []
    for key, predictions in hourly_predictions.items():
        negative, neutral, positive = map(predictions.count, SENTIMENTS)
        rating = (negative + 2.5 * neutral + 5 * positive) / len(predictions)
        expected.append((*key, len(predictions), negative, neutral, positive, rating))
    assert_same_rows(job.result().collect(), expected)


def test_streaming_topic_model_detects_new_term(spark, tmp_path):
    def make_posts(day, *texts):
        """Generate twenty synthetic posts for each text."""
        return [
            {
                "tweet_id": 100 * day + index,
                "text": text,
                "received_at": datetime(2025, 4, day),
            }
            for index, text in enumerate(texts * 20)
        ]

    batches = [
        make_posts(7, "meal wine tray", "late delay gate"),
        make_posts(14, "meal wine tray", "late strike strike"),
        make_posts(1, "late strike strike") + make_posts(15, "no", None),
    ]
    feed = Feed(spark, tmp_path, "incoming_posts")
    job = feed.run_with_a_crash(
        partial(TopicUpdates, settings=TWO_TOPICS), "history", batches
    )

    model, week = job.latest_model()
    weights = {row.term: sum(row.counts) for row in model.counts.collect()}
    assert week == date(2025, 4, 14)
    assert (weights["gate"], weights["meal"], weights["strike"]) == pytest.approx(
        (10, 30, 80)
    )
    rows = job.result().collect()
    assert {(row.week_start, row.term) for row in rows if row.is_new} == {
        (week, "strike")
    }
    assert "strike" in {row.term for row in rows if row.rank == 1}


@pytest.mark.parametrize("cut", [1, 3])
def test_topic_updates_deduplicate_posts_within_and_across_batches(
    spark, tmp_path, cut
):
    rows = [
        {
            "tweet_id": tweet_id,
            "text": "delay delay",
            "received_at": datetime(2025, 4, day),
        }
        for tweet_id, day in [(1, 7), (1, 15), (2, 8)]
    ]
    feed = Feed(spark, tmp_path, "incoming_posts")
    job = TopicUpdates(spark, feed.state_dir, TWO_TOPICS)
    for batch in filter(None, [rows[:cut], rows[cut:]]):
        feed.deliver(batch)
        job.catch_up(feed.stream())
    (row,) = job.latest_model()[0].counts.collect()
    assert (row.freq, sum(row.counts)) == (4, pytest.approx(4))


def test_late_order_line_does_not_scan_unaffected_files(spark, tmp_path, as_if_large):
    """Corrupt the files between the affected order IDs so that reading their rows would fail."""
    job = PairRules(spark, str(tmp_path))
    lines = spark.range(40_000).selectExpr(
        "id AS order_id", "explode(array(1L, 2L)) AS product_id"
    )
    job.apply(lines, 0)
    files = sorted((tmp_path / "baskets").glob("*/*.parquet"))
    assert len(files) == 4
    for file in files[1:3]:
        with open(file, "r+b") as handle:
            handle.write(b"junk" * 100)

    late_lines = [(5, 3), *((order, 1) for order in range(39_990, 40_100))]
    job.apply(
        spark.createDataFrame(late_lines, "order_id bigint, product_id bigint"), 1
    )
    assert (2, 1, 40_000, 1.0, 40_100) in job.result().collect()


def test_running_stream_ingests_new_files(spark, tmp_path):
    feed = Feed(spark, tmp_path, "incoming_posts")
    feed.deliver(EDGE_CASE_TABLES["incoming_posts"][:100])
    job = LatestPosts(spark, feed.state_dir)
    query = job.start(feed.stream(), processingTime="100 milliseconds")
    try:
        query.processAllAvailable()
        write_rows(
            tmp_path / "late.parquet",
            feed.table,
            EDGE_CASE_TABLES["incoming_posts"][100:],
        )
        shutil.move(tmp_path / "late.parquet", f"{feed.data_dir}/{feed.table}.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    _, expected = run_sql(feed.data_dir, streams_sql.STREAM_POST_UPSERT)
    assert_same_rows(job.catch_up(feed.stream()).collect(), expected)


def test_streaming_query_resumes_from_saved_state(spark, tmp_path):
    feed = Feed(spark, tmp_path, "incoming_posts")
    write_tables(feed.data_dir, {"airline_posts": EDGE_CASE_TABLES["airline_posts"]})
    valid_posts = [
        p for p in EDGE_CASE_TABLES[feed.table] if None not in (p["text"], p["airline"])
    ]
    for num_batches in (1, 2):
        feed.deliver(EDGE_CASE_TABLES[feed.table])
        hourly_df = streams.stream_sentiment_monitor(
            spark, feed.data_dir, store=feed.state_dir
        )
        assert sum(row.posts for row in hourly_df.collect()) == num_batches * len(
            valid_posts
        )
