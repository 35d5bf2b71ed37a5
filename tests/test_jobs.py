"""Tests for the report jobs and the CLI, using small synthetic CSV files."""

import csv

import pytest

from aisleseat.cli import main
from aisleseat.jobs.basket_analysis import QUARANTINE_DIR
from aisleseat.jobs.post_archive import PostArchive
from aisleseat.jobs.sentiment import LINEAR_SENTIMENT, NO_CLASS, TREE_SENTIMENT
from aisleseat.jobs.topic_contrast import run_topic_contrast
from aisleseat.plans import label_quality_sql, ratings_sql, streams_sql
from aisleseat.sources.tables import LABELLED_POSTS
from aisleseat.streaming.daily_ratings import DailyRatings
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    read_report_lines,
    run_sql,
)

POSTS = [
    *[("Blue", "negative", 'awful, "awful"\nflight delay')] * 90,
    *[("AeroMax", "neutral", "schedule flight")] * 60,
    *[("Aero", "positive", "great great\r\nflight")] * 50,
    ("Aero", "Positive", "great flight"),
    ("Aero", "negative", ""),
    ("Aero", "", "quiet flight"),
]


@pytest.fixture
def posts_csv(tmp_path):
    with open(tmp_path / "posts.csv", "w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, LABELLED_POSTS.names)
        writer.writeheader()
        for tweet_id, post in enumerate(POSTS):
            values = dict(zip(["airline", "airline_sentiment", "text"], post))
            writer.writerow({"tweet_id": tweet_id, **values})
    return file.name


@pytest.mark.parametrize(
    ("job", "tuned"),
    [(LINEAR_SENTIMENT, ["buckets", "penalty"]), (TREE_SENTIMENT, ["buckets"])],
)
def test_sentiment_job_reports_holdout_metrics(spark, posts_csv, tmp_path, job, tuned):
    rows = job.run(spark, posts_csv, f"{tmp_path}/report").collect()
    metrics = {row[:3]: row.value for row in rows}
    assert len(metrics) == len(rows) == 4 * 4 + 4 * 4 + 5 + len(tuned)

    matrix = [
        [int(metrics["cell", label, pred]) for pred in range(4)] for label in range(4)
    ]
    holdout_count = sum(map(sum, matrix))
    accuracy = metrics["accuracy", NO_CLASS, NO_CLASS]
    assert holdout_count / 201 == pytest.approx(1 - job.holdout.train_share, abs=0.1)
    assert (
        accuracy
        == sum(matrix[label][label] for label in range(4)) / holdout_count
        > 0.95
    )
    for label, cells in enumerate(matrix):
        recall = cells[label] / sum(cells) if any(cells) else None
        assert metrics["recall", label, NO_CLASS] == recall

    lines = read_report_lines(tmp_path / "report")
    matrix_lines = [" ".join(map(str, cells)) for cells in matrix]
    assert lines[:6] == [
        "Confusion Matrix:",
        *matrix_lines,
        f"Accuracy = {accuracy:.6f}",
    ]
    assert {"Class 0: 'negative'", "Class 3: 'Positive'"} < set(lines)
    assert [line.split(":")[0] for line in lines[-len(tuned) :]] == [
        f"Chosen {n}" for n in tuned
    ]


def test_topic_job_reports_best_rated_airline_first(spark, posts_csv, tmp_path):
    rows = sorted(run_topic_contrast(spark, posts_csv, f"{tmp_path}/report").collect())
    assert {row[:4] for row in rows} == {
        ("best", "Aero", 5.0, 4),
        ("worst", "Blue", 1.0, 2),
    }
    assert {row.term for row in rows if row.side == "worst"} == {"flight", "delay"}

    expected = []
    for row in rows:
        heading = f"Topics of the {row.side}-rated airline, {row.airline}"
        expected += [f"{heading} (mean rating {row.avg_rating:.6f})"] * (
            row[4:6] == (0, 1)
        )
        expected += ["TOPIC:"] * (row.rank == 1) + [f"{row.term}\t{row.weight}"]
        expected += [""] * (row.rank == row.vocabulary_size)
    assert len(rows) == 10 * 4 + 10 * 2
    assert read_report_lines(tmp_path / "report") == expected


def test_basket_job_reports_itemsets_then_rules(spark, tmp_path):
    lines = ["note,product_id,order_id", "a,10,1", "b,9,1", "c,10,1", "d,10,2", "e,,3"]
    (tmp_path / "lines.csv").write_text("\n".join(lines))
    main(["basket-analysis", f"{tmp_path}/lines.csv", f"{tmp_path}/report"])
    assert read_report_lines(tmp_path / "report") == [
        "Most frequent itemsets (products,baskets)",
        "[10],2",
        "[9],1",
        "[9,10],1",
        "Most confident rules (antecedent,consequent,baskets,confidence)",
        "[9],10,1,1.000000",
        "[10],9,1,0.500000",
    ]


@pytest.mark.parametrize(
    ("records", "itemsets", "rules"),
    [
        (["A1,1", "A2,10", "A3,2"], ["[1],1", "[2],1", "[10],1"], []),
        (["7,7", "007,007"], ["[007],1", "[7],1"], []),
        (
            ['1,"tea, ""green"""', "1,milk", "2,milk", "3,milk", "4,milk"],
            ["[milk],4", '[milk|tea, "green"],1', '[tea, "green"],1'],
            ['[tea, "green"],milk,1,1.000000'],
        ),
    ],
    ids=["text orders", "padded numbers", "text products"],
)
def test_basket_job_preserves_string_and_zero_padded_ids(
    spark, tmp_path, records, itemsets, rules
):
    (tmp_path / "lines.csv").write_text("\n".join(["order_id,product_id", *records]))
    main(["basket-analysis", f"{tmp_path}/lines.csv", f"{tmp_path}/report"])
    lines = read_report_lines(tmp_path / "report")
    assert [line for line in lines if not line.startswith("Most ")] == itemsets + rules


def test_records_without_order_id_are_quarantined_and_counted(spark, tmp_path):
    (tmp_path / "lines.csv").write_text('order_id,product_id\n,1\n"",2\n5,3\n')
    main(
        [
            "basket-analysis",
            "--line-by-line",
            f"{tmp_path}/lines.csv",
            f"{tmp_path}/report",
        ]
    )
    _, itemset, _, note = read_report_lines(tmp_path / "report")
    assert (itemset, note) == ("[3],1", "Records set aside for lack of an order id: 2")
    (quarantine_file,) = (tmp_path / "report" / QUARANTINE_DIR).glob("*.csv")
    assert quarantine_file.read_text().split() == ["order_id,product_id", ",1", ",2"]


def test_topic_job_parses_input_once(spark, posts_csv, tmp_path, stored_plans):
    result = run_topic_contrast(spark, posts_csv, f"{tmp_path}/report")
    assert (
        sum("from_csv" in plan for plan in [*stored_plans, get_physical_plan(result)])
        == 1
    )


@pytest.mark.parametrize(
    "command",
    ["linear-sentiment", "tree-sentiment", "topic-contrast", "basket-analysis"],
)
def test_job_rejects_invalid_paths_and_missing_columns(
    spark, tmp_path, capsys, command
):
    (tmp_path / "other.csv").write_text("text,order_id\nlate,1\n")
    for args, expected_error in [
        ([f"{tmp_path}/other.csv"], "required: output_dir"),
        ([f"{tmp_path}/other.csv", str(tmp_path)], "already exists"),
        ([f"{tmp_path}/other.csv", f"{tmp_path}/report"], "has no column"),
        ([f"{tmp_path}/absent.csv", f"{tmp_path}/report"], "absent.csv does not exist"),
    ]:
        with pytest.raises(SystemExit) as exc_info:
            main([command, *args])
        assert exc_info.value.code != 0 and expected_error in capsys.readouterr().err
    assert [path.name for path in tmp_path.iterdir()] == ["other.csv"]


def test_cli_lists_queries_and_writes_results(spark, small_dir, tmp_path, capsys):
    main(["list"])
    assert "airline_ratings: Rank all airlines" in capsys.readouterr().out
    main(["query", "airline_ratings", small_dir, "--output", f"{tmp_path}/out"])
    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert_matches_sql(output_df, small_dir, ratings_sql.AIRLINE_RATINGS)


def test_stateful_jobs_persist_tables_in_given_directory(
    spark, small_dir, tmp_path, capsys
):
    main(["stream", "daily-ratings", small_dir, f"{tmp_path}/ratings"])
    ratings_df = DailyRatings(spark, f"{tmp_path}/ratings").result()
    assert_matches_sql(ratings_df, small_dir, streams_sql.STREAM_DAILY_AIRLINE_RATINGS)

    main(["archive-posts", small_dir, f"{tmp_path}/archive"])
    assert not PostArchive(spark, f"{tmp_path}/archive").read().isEmpty()

    main(["refresh-itemsets", small_dir, f"{tmp_path}/itemsets", "--delivery", "1"])
    assert "kept" in capsys.readouterr().out


def test_query_writes_to_store_and_never_overwrites(spark, small_dir, tmp_path):
    main(["query", "post_ratings", small_dir, "--store", f"{tmp_path}/rated"])
    ratings_df = spark.read.parquet(f"{tmp_path}/rated")
    assert ratings_df.columns == LABELLED_POSTS.names
    assert dict(ratings_df.dtypes)["airline_sentiment"] == "double"

    args = [
        "query",
        "gold_classification_report",
        small_dir,
        "--store",
        f"{tmp_path}/report",
    ]
    main(args)
    for bad_args in (
        args,
        ["query", "airline_ratings", small_dir, "--store", f"{tmp_path}/none"],
    ):
        with pytest.raises(SystemExit):
            main(bad_args)
    _, lines = run_sql(small_dir, label_quality_sql.GOLD_CLASSIFICATION_REPORT)
    assert read_report_lines(tmp_path / "report") == [line for _, line in sorted(lines)]
