import threading
from collections import Counter, defaultdict
from datetime import UTC, datetime
from itertools import product

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql.functions import col, explode, lit, sequence

from aisleseat.functions.ratings import SENTIMENT_RATINGS, SENTIMENTS
from aisleseat.operators.classifiers import (
    Logistic,
    TextClassifier,
    Tree,
    fit_classifier,
    out_of_fold_predictions,
)
from aisleseat.operators.comparisons import backtest, compare_learners
from aisleseat.operators.features import Holdout, prepare_examples
from aisleseat.operators.tuning import GridSearch, cross_validate, margin_auc
from aisleseat.plans import classifiers
from tests import brute_force
from tests.support import assert_same_rows, max_partition_size, table_rows

# Synthetic posts whose label is determined by a single word.
LABEL_BY_TEXT = {
    "awful flight": "negative",
    "schedule flight": "neutral",
    "great flight": "positive",
}


def _labelled(data_dir, classes=None):
    posts = [
        post
        for post in table_rows(data_dir, "airline_posts")
        if post["text"] is not None
    ]
    if classes:
        return [post for post in posts if post["airline_sentiment"] in classes]
    return [post for post in posts if post["airline_sentiment"] is not None]


def _feature_matrix(posts):
    matrix = np.zeros((len(posts), 1000))
    for row, post in zip(matrix, posts):
        for bucket, count in brute_force.bucket_counts(post["text"]).items():
            row[bucket] = count
    return matrix


def _gini(labels):
    return 1 - sum(
        (count / len(labels)) ** 2 for count in Counter(labels.tolist()).values()
    )


def _gini_decrease(labels, left_mask):
    return _gini(labels) - sum(
        mask.mean() * _gini(labels[mask]) for mask in (left_mask, ~left_mask)
    )


@pytest.mark.parametrize("learner", [Logistic(), Tree()])
def test_save_and_load_preserve_predictions(spark, tmp_path, learner):
    rows = [
        row
        for row, copies in zip(LABEL_BY_TEXT.items(), (30, 20, 10))
        for _ in range(copies)
    ]
    examples = prepare_examples(
        spark.createDataFrame(rows, "text string, mood string"), "mood"
    )
    fitted = fit_classifier(examples, learner)
    fitted.save(spark, f"{tmp_path}/classifier")
    loaded = TextClassifier.load(spark, f"{tmp_path}/classifier")

    texts = [*LABEL_BY_TEXT, "FLIGHT, the great!", "", "unheard words"]
    posts = spark.createDataFrame([(text,) for text in texts], "text string")
    scored = loaded.classify(posts).collect()
    assert scored == fitted.classify(posts).collect()
    assert (loaded.learner, loaded.classes) == (learner, SENTIMENTS)
    assert [row.prediction for row in scored[:3]] == list(LABEL_BY_TEXT.values())
    assert scored[3].probabilities == scored[2].probabilities
    assert all(sum(row.probabilities) == pytest.approx(1) for row in scored)


@pytest.mark.parametrize("learner", [Logistic(), Tree()])
@pytest.mark.parametrize(
    ("labels", "trained_on", "expected"),
    [("aa", "a", ("a", 1.0)), ("aab", "b", ("b", 1.0)), ("aab", "none", ("a", 0.5))],
)
def test_handles_empty_or_single_class_training_set(
    spark, learner, labels, trained_on, expected
):
    posts = spark.createDataFrame(
        [("late", label) for label in labels], "text string, mood string"
    )
    examples = prepare_examples(posts, "mood")
    classifier = fit_classifier(examples.where(col("mood") == trained_on), learner)
    scored = classifier.classify(posts).select("prediction", "probability")
    assert set(scored.collect()) == {expected}


def test_out_of_fold_predictions_have_no_data_leakage(spark):
    """Each text is a unique word, so only data leakage could give better-than-chance accuracy."""
    posts = spark.range(200).selectExpr(
        "concat('word', id) AS text", "string(id % 2) AS mood"
    )
    examples = prepare_examples(posts, "mood", Holdout())
    scored = out_of_fold_predictions(examples, [Logistic()]).collect()
    assert len(scored) == 200
    assert np.mean([row.prediction == row.mood for row in scored]) < 0.7


@pytest.mark.parametrize(("options", "expected"), [({}, 2), ({"parallelism": 3}, 3)])
def test_grid_search_respects_parallelism_limit(spark, monkeypatch, options, expected):
    barrier = threading.Barrier(expected, timeout=60)
    thread_ids = set()

    def fake_fit(examples, learner):
        thread_ids.add(threading.get_ident())
        barrier.wait()
        return TextClassifier(learner, examples.classes, (), None)

    monkeypatch.setattr("aisleseat.operators.classifiers.fit_classifier", fake_fit)
    posts = spark.createDataFrame(
        list(LABEL_BY_TEXT.items()), "text string, mood string"
    )
    search = GridSearch((Logistic(),) * 3, margin_auc, **options)
    cross_validate(prepare_examples(posts, "mood", Holdout()), search)
    assert len(thread_ids) == expected


def test_fold_scores_match_independent_fits(spark, small_dir):
    posts = spark.read.parquet(f"{small_dir}/airline_posts.parquet")
    posts = posts.dropna(subset=["text", "airline_sentiment"])
    search = GridSearch((Logistic(10), Logistic(1000)), margin_auc)
    examples = prepare_examples(
        posts, "airline_sentiment", Holdout(), buckets=search.buckets
    )
    cv_result = cross_validate(examples, search)
    scores = {row.buckets: row for row in cv_result.scores.collect()}

    fold_classifier = fit_classifier(examples.where(col("fold") == 0), Logistic(1000))
    scored = fold_classifier.predict(examples.rows.where("fold = 1")).collect()
    expected = brute_force.auc([(row.margins[1], row.label > 0) for row in scored])
    assert scores[1000].fold_scores[1] == pytest.approx(expected, abs=1e-4)
    best = max(scores.values(), key=lambda row: row.mean_score)
    assert [row.buckets for row in scores.values() if row.chosen] == [best.buckets]
    assert cv_result.classifier.model.numFeatures == best.buckets


@pytest.mark.parametrize(
    ("query", "train_share", "margin"),
    [
        (classifiers.linear_sentiment_predictions, 0.8, 0.05),
        (classifiers.tree_sentiment_predictions, 0.7, 0.05),
        (classifiers.complaint_reason_classifier, 0.8, 0.2),
    ],
)
def test_holdout_predictions_beat_majority_baseline(
    spark, medium_dir, query, train_share, margin
):
    result = query(spark, medium_dir)
    rows, label = result.collect(), result.columns[1]
    posts = _labelled(medium_dir, ["negative"] if label == "negativereason" else None)
    assert_same_rows(
        [row[:2] for row in rows], [(post["tweet_id"], post[label]) for post in posts]
    )
    assert all(row.prediction is not None and 0 < row.probability <= 1 for row in rows)
    assert all((row.split == "unlabelled") == (row[label] is None) for row in rows)

    split_counts = Counter(row.split for row in rows if row[label] is not None)
    assert split_counts["train"] / split_counts.total() == pytest.approx(
        train_share, abs=0.03
    )
    test = [row for row in rows if row.split == "test"]
    majority_count = max(Counter(row[label] for row in test).values())
    assert sum(
        row.prediction == row[label] for row in test
    ) > majority_count + margin * len(test)


@pytest.mark.parametrize(
    ("query", "settings"),
    [(classifiers.linear_grid_search, 6), (classifiers.tree_grid_search, 3)],
)
def test_grid_search_selects_highest_mean_score(spark, medium_dir, query, settings):
    rows = query(spark, medium_dir).collect()
    assert len({row[:-4] for row in rows}) == len(rows) == settings
    for *_, fold0_score, fold1_score, mean_score, _ in rows:
        assert mean_score == pytest.approx((fold0_score + fold1_score) / 2)
    (chosen,) = [row for row in rows if row.chosen]
    assert chosen[-2] == max(row[-2] for row in rows) > 0.55
    assert chosen.buckets > 10


def test_exported_coefficients_minimise_objective(spark, training_dir):
    posts = _labelled(training_dir, SENTIMENTS)
    features = np.column_stack([np.ones(len(posts)), _feature_matrix(posts)])
    y_true = np.array(
        [[post["airline_sentiment"] == name for name in SENTIMENTS] for post in posts]
    )
    weights, occurrences = np.full((2, 1001, 3), np.nan)
    for row in classifiers.linear_model_coefficients(spark, training_dir).collect():
        index = row.bucket + 1, SENTIMENTS.index(row.airline_sentiment)
        weights[index], occurrences[index] = row.coefficient, row.occurrences
    assert (occurrences == features.T @ y_true).all()

    stddev = features.std(axis=0, ddof=1)[:, None]
    probabilities = np.exp(features @ weights)
    probabilities /= probabilities.sum(axis=1, keepdims=True)
    gradient = (
        features.T @ (probabilities - y_true) / len(posts) + 0.01 * stddev**2 * weights
    )
    assert np.abs(gradient / np.where(stddev > 0, stddev, 1)).max() < 1e-4
    assert weights[0].sum() == pytest.approx(0, abs=1e-9)
    assert not weights[1:][stddev[1:, 0] == 0].any()


def test_exported_tree_node_stats_match_training_data(spark, training_dir):
    posts = _labelled(training_dir)
    features = _feature_matrix(posts)
    labels = np.array([p["airline_sentiment"] for p in posts])
    nodes = sorted(classifiers.tree_model_nodes(spark, training_dir).collect())
    node_masks = {1: np.ones(len(posts), bool)}
    for node in nodes:
        mask = node_masks.pop(node.node)
        assert node.row_count == mask.sum()
        assert node.impurity == pytest.approx(_gini(labels[mask]))
        assert (labels[mask] == node.prediction).sum() == max(
            Counter(labels[mask]).values()
        )
        if node.bucket is not None:
            left_mask = features[:, node.bucket] <= node.threshold
            node_masks |= {
                2 * node.node: mask & left_mask,
                2 * node.node + 1: mask & ~left_mask,
            }
            assert _gini_decrease(labels[mask], left_mask[mask]) > 0
    assert not node_masks
    splits = (
        counts <= threshold
        for counts in features.T
        for threshold in np.unique(counts)[:-1]
    )
    best_gain = max(_gini_decrease(labels, left_mask) for left_mask in splits)
    assert (
        _gini_decrease(labels, features[:, nodes[0].bucket] <= nodes[0].threshold)
        >= 0.95 * best_gain
    )
    assert 3 <= nodes[-1].node < 64


def test_both_models_beat_majority_baseline_on_shared_test_set(spark, medium_dir):
    rows = classifiers.classifier_comparison_by_airline(spark, medium_dir).collect()
    post_counts = Counter(post["airline"] for post in _labelled(medium_dir))
    del post_counts[None]
    assert len(rows) == 3 * len(post_counts)
    assert {row.airline: row.posts for row in rows} == post_counts
    assert len({(row.airline, row.test_rows) for row in rows}) == len(post_counts)
    n_correct = Counter()
    for row in rows:
        n_correct[row.model] += row.test_rows * (row.accuracy or 0)
    n_test = sum(row.test_rows for row in rows) / 3
    assert (
        min(n_correct["linear"], n_correct["tree"])
        > n_correct["majority"] + 0.05 * n_test
    )


def test_monthly_backtest_trains_on_prior_months(spark, medium_dir):
    months = defaultdict(Counter)
    for post in _labelled(medium_dir):
        if "/" not in (post["tweet_created"] or "/"):
            created = datetime.strptime(post["tweet_created"], "%Y-%m-%d %H:%M:%S %z")
            months[f"{created.astimezone(UTC):%Y-%m}"][post["airline_sentiment"]] += 1
    rows = sorted(classifiers.classifier_monthly_backtest(spark, medium_dir).collect())
    assert [row.test_month for row in rows] == sorted(months)[1:]
    for row in rows:
        train_counts = sum(
            (months[month] for month in months if month < row.test_month), Counter()
        )
        test_counts = months[row.test_month]
        assert (row.train_rows, row.test_rows) == (
            train_counts.total(),
            test_counts.total(),
        )
        assert (
            row.baseline_accuracy
            == test_counts[train_counts.most_common(1)[0][0]] / test_counts.total()
        )
        assert row.accuracy > row.baseline_accuracy + 0.05


def test_incoming_posts_are_scored_once_per_id_and_text(spark, medium_dir):
    rows = classifiers.score_incoming_posts(spark, medium_dir).collect()
    feed = {
        (post["tweet_id"], post["text"])
        for post in table_rows(medium_dir, "incoming_posts")
    }
    assert_same_rows(
        [row[:2] for row in rows], [post for post in feed if post[1] is not None]
    )
    for row in rows:
        assert sum(row[3:]) == pytest.approx(1)
        assert row[f"p_{row.prediction}"] == max(row[3:])
    train_counts = Counter(
        post["airline_sentiment"] for post in _labelled(medium_dir, SENTIMENTS)
    )
    for label, count in Counter(row.prediction for row in rows).items():
        assert count / len(rows) == pytest.approx(
            train_counts[label] / train_counts.total(), abs=0.15
        )


def test_predicted_ratings_separate_best_and_worst_airlines(spark, medium_dir):
    ratings = defaultdict(list)
    for post in _labelled(medium_dir, SENTIMENTS):
        ratings[post["airline"]].append(SENTIMENT_RATINGS[post["airline_sentiment"]])
    rows = classifiers.predicted_airline_ratings(spark, medium_dir).collect()
    expected = [
        (name, len(vals), sum(vals) / len(vals))
        for name, vals in ratings.items()
        if name
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    for source in ("predicted", "labelled"):
        rows.sort(key=lambda row: (-row[f"{source}_rating"], row.airline))
        assert [row[f"{source}_rank"] for row in rows] == list(range(1, len(rows) + 1))
    assert rows[0].predicted_rating > rows[-1].predicted_rating + 1


def test_top_words_match_buckets_and_predict_sentiment(spark, medium_dir):
    rows = sorted(classifiers.sentiment_telling_words(spark, medium_dir).collect())
    assert [row[:2] for row in rows] == list(product(SENTIMENTS, range(1, 21)))
    posts = [
        (set(brute_force.words(p["text"])), p)
        for p in _labelled(medium_dir, SENTIMENTS)
    ]
    for row in rows:
        assert brute_force.bucket(row.top_word) == row.bucket
        is_class = np.array([post["airline_sentiment"] == row[0] for _, post in posts])
        has_word = np.array([row.top_word in words for words, _ in posts])
        assert row.rank > 5 or is_class[has_word].mean() > is_class.mean() + 0.1


def test_high_confidence_predictions_are_more_accurate(spark, medium_dir):
    bins = sorted(classifiers.classifier_calibration(spark, medium_dir).collect())
    assert bins[0].coverage == 1
    assert bins[-1].covered_accuracy == bins[-1].accuracy > bins[0].covered_accuracy
    assert all(0 <= row.mean_probability - row.min_probability <= 0.1 for row in bins)


def test_suspect_labels_disagree_with_gold_labels_more_often(spark, medium_dir):
    def disagreement_rate(posts):
        gold_posts = [
            post for post in posts if post["airline_sentiment_gold"] is not None
        ]
        return np.mean(
            [p["airline_sentiment_gold"] != p["airline_sentiment"] for p in gold_posts]
        )

    suspects = classifiers.suspect_labels(spark, medium_dir).collect()
    assert disagreement_rate(suspects) > 2 * disagreement_rate(
        _labelled(medium_dir, SENTIMENTS)
    )


@pytest.mark.parametrize(
    "query",
    [classifiers.linear_sentiment_predictions, classifiers.tree_sentiment_predictions],
)
def test_edge_case_posts_are_preserved_and_scored(spark, odd_dir, query):
    rows = query(spark, odd_dir).collect()
    posts = [
        (post["tweet_id"], post["airline_sentiment"]) for post in _labelled(odd_dir)
    ]
    classes = {label for _, label in posts}
    assert_same_rows([row[:2] for row in rows], posts)
    assert {row.prediction for row in rows} <= classes
    assert all(1 / len(classes) <= row.probability <= 1 for row in rows)
    assert len({row[3:] for row in rows}) <= len(
        {post["text"] for post in _labelled(odd_dir)}
    )


def test_airlines_without_test_rows_have_null_metrics(spark):
    rows = [
        (f"airline {n}", *post) for n in range(10) for post in LABEL_BY_TEXT.items()
    ]
    posts = spark.createDataFrame(rows, "airline string, text string, mood string")
    holdout = Holdout(train_share=0.5, key="airline")
    examples = prepare_examples(posts, "mood", holdout, keep=["airline"])
    comparison = compare_learners(examples, {"linear": Logistic()}, "airline").collect()
    metrics = {
        (row.model, row.posts, row.test_rows, row.accuracy) for row in comparison
    }
    assert len(comparison) == 20
    assert metrics == {
        ("linear", 3, 0, None),
        ("linear", 3, 3, 1.0),
        ("majority", 3, 0, None),
        ("majority", 3, 3, 1 / 3),
    }


def test_backtest_has_no_lookahead_under_concept_drift(spark):
    january = [("2025-01", "sick", "negative"), ("2025-01", "fine", "positive")] * 5
    drifted = [("2025-04", "sick", "positive")] * 30 + [(None, "sick", "positive")] * 30
    posts = spark.createDataFrame(
        january + drifted, "month string, text string, mood string"
    )
    result = backtest(
        prepare_examples(posts, "mood", keep=["month"]), Logistic(), "month"
    )
    assert result.collect() == [("2025-04", 10, 30, 0.0, 0.0, 0.0)]


def test_tree_trains_on_all_rows_with_bounded_partition_size(spark, monkeypatch):
    """As dense vectors, these posts would take 240 MB in their single input partition."""
    input_sizes = []
    original_fit = DecisionTreeClassifier.fit

    def spy_fit(estimator, df):
        input_sizes.append((df.count(), max_partition_size(df)))
        return original_fit(estimator, df)

    monkeypatch.setattr(DecisionTreeClassifier, "fit", spy_fit)
    base_df = spark.createDataFrame(
        list(LABEL_BY_TEXT.items()), "text string, mood string"
    )
    posts = base_df.withColumn("copy", explode(sequence(lit(1), lit(20_000)))).coalesce(
        1
    )
    tree = fit_classifier(prepare_examples(posts, "mood"), Tree())
    ((total_rows, max_partition_rows),) = input_sizes
    assert total_rows == 60_000 and max_partition_rows <= 50_000
    assert (
        dict(tree.classify(base_df).select("text", "prediction").collect())
        == LABEL_BY_TEXT
    )
