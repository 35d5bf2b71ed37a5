"""Tests for the retraining job, using synthetic posts where one word determines the label."""

from datetime import datetime

import pytest

from aisleseat.jobs import retraining
from aisleseat.jobs.retraining import RetrainingJob
from aisleseat.operators.classifiers import Logistic, Tree
from aisleseat.operators.tuning import GridSearch, weighted_f1
from aisleseat.plans.classifiers import sentiment_retraining_job
from aisleseat.sources.tables import LABELLED_POSTS, LANDED_FILES
from tests.support import assert_same_rows, write_tables

OLD_WORDS = [("awful", "negative"), ("schedule", "neutral"), ("great", "positive")]
NEW_WORDS = [("grim", "negative"), ("timetable", "neutral"), ("superb", "positive")]


def _make_posts(tweet_ids, labelled_words):
    keys = ("tweet_id", "text", "airline_sentiment")
    return [
        dict(zip(keys, (tweet_id, *labelled_words[tweet_id % 3])))
        for tweet_id in tweet_ids
    ]


def _make_export(file_id, posts):
    records = [
        [str(post.get(name, "")) for name in LABELLED_POSTS.names] for post in posts
    ]
    text = "\n".join(map(",".join, [LABELLED_POSTS.names, *records, ["broken"]]))
    return dict(
        zip(LANDED_FILES.names, (file_id, "made-up.csv", datetime(2025, 4, 1), text))
    )


def test_retraining_promotes_only_better_models_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        retraining, "LINEAR_SEARCH", GridSearch((Logistic(),), weighted_f1)
    )
    monkeypatch.setattr(retraining, "TREE_SEARCH", GridSearch((Tree(10),), weighted_f1))
    store = tmp_path / "store"

    def run(*files):
        write_tables(
            tmp_path,
            {"airline_posts": _make_posts(range(60), OLD_WORDS), "post_files": files},
        )
        return sentiment_retraining_job(
            spark, str(tmp_path), store=str(store)
        ).collect()

    def predict_with_active_model():
        posts = spark.createDataFrame(NEW_WORDS, "text string, truth string")
        scored = RetrainingJob(spark, str(store)).model_in_use().classify(posts)
        return scored.select("truth", "prediction", "probability").collect()

    first_export = _make_export(1, _make_posts(range(50, 200), NEW_WORDS))
    with monkeypatch.context() as patch:
        patch.setattr(retraining, "write_settings", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run(first_export)
    assert RetrainingJob(spark, str(store)).model_in_use() is None

    rows = run(first_export)
    test_rows = [row for row in rows if row.split == "test"]
    assert len(rows) == 200 and 15 < len(test_rows) < 45
    assert {row.action for row in test_rows} == {"inserted"}
    assert {row[-4:] for row in rows} == {("linear", 1000, 0.01, True)}
    assert all(row.new_prediction == row.airline_sentiment for row in rows)
    assert any(row.old_prediction != row.airline_sentiment for row in test_rows)
    predictions = predict_with_active_model()
    paths_before = set(store.rglob("*"))
    assert all(row.truth == row.prediction for row in predictions)

    assert_same_rows(run(first_export), rows)
    assert set(store.rglob("*")) == paths_before

    # The active model already scores perfectly, so retraining on similar data cannot improve on it.
    rows = run(first_export, _make_export(2, _make_posts(range(200, 260), NEW_WORDS)))
    assert len(rows) == 260 and not any(row.promoted for row in rows)
    assert predict_with_active_model() == predictions
    assert RetrainingJob(spark, str(store)).archive.quarantine.read().count() == 2
