import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from aisleseat.operators import features as feature_operators
from aisleseat.operators.features import Holdout, prepare_examples
from aisleseat.operators.ratings import ContrastSide, contrast_corpus
from aisleseat.operators.vocabulary import build_vocabulary, count_vectors
from aisleseat.plans import classifiers, features
from tests import brute_force
from tests.support import assert_same_rows, table_rows


def _read_posts_with_text(data_dir):
    return [
        post
        for post in table_rows(data_dir, "airline_posts")
        if post["text"] is not None
    ]


def _assert_proportion(flags, probability):
    stddev = math.sqrt(len(flags) * probability * (1 - probability))
    assert abs(sum(flags) - len(flags) * probability) <= 5 * stddev


def test_reference_murmur3_matches_known_values():
    assert brute_force.murmur3(b"Hello, world!", seed=1234) % 2**32 == 0xFAF6CDB3
    assert brute_force.bucket("delay") == 699


def test_posts_are_encoded_as_label_indices_and_bucket_counts(spark, data_dir):
    posts = [
        post
        for post in _read_posts_with_text(data_dir)
        if post["airline_sentiment"] is not None
    ]
    class_counts = Counter(post["airline_sentiment"] for post in posts)
    classes = sorted(class_counts, key=lambda label: (-class_counts[label], label))
    expected = []
    for post in posts:
        counts = brute_force.bucket_counts(post["text"])
        entries = " ".join(f"{bucket}:{counts[bucket]}" for bucket in sorted(counts))
        expected.append(
            (post["tweet_id"], classes.index(post["airline_sentiment"]), entries)
        )
    assert_same_rows(
        features.labelled_hashed_features(spark, data_dir).collect(), expected
    )


def test_hash_buckets_are_profiled_for_each_feature_size(spark, data_dir):
    counts = Counter(
        word
        for post in _read_posts_with_text(data_dir)
        for word in brute_force.words(post["text"])
    )
    buckets = defaultdict(list)
    for word in sorted(counts, key=lambda word: (-counts[word], word)):
        for n_buckets in (10, 100, 1000):
            buckets[n_buckets, brute_force.bucket(word, n_buckets)].append(word)
    expected = []
    for key, words in buckets.items():
        total = sum(counts[word] for word in words)
        expected.append((*key, len(words), total, words[0], counts[words[0]] / total))
    assert_same_rows(features.hash_bucket_profile(spark, data_dir).collect(), expected)


def test_splits_and_folds_have_expected_proportions(spark, medium_dir):
    result = features.holdout_split(spark, medium_dir)
    rows = sorted(result.collect(), key=lambda row: row.tweet_id)
    posts = [
        [post[name] for name in result.columns[:4]]
        for post in _read_posts_with_text(medium_dir)
    ]
    assert_same_rows([row[:4] for row in rows], posts)
    for half in (rows[: len(rows) // 2], rows[len(rows) // 2 :]):
        _assert_proportion([row.linear_split == "train" for row in half], 0.8)
        _assert_proportion([row.tree_split == "train" for row in half], 0.7)
        _assert_proportion([row.fold for row in half if row.tree_split == "train"], 0.5)


@pytest.mark.parametrize("model", ["linear", "tree"])
def test_reported_split_matches_classifier_split(spark, odd_dir, model):
    splits = features.holdout_split(spark, odd_dir).dropna(subset=["airline_sentiment"])
    predictions = getattr(classifiers, f"{model}_sentiment_predictions")(spark, odd_dir)
    assert_same_rows(
        splits.select("tweet_id", "airline_sentiment", f"{model}_split").collect(),
        predictions.select("tweet_id", "airline_sentiment", "split").collect(),
    )


def test_row_level_split_is_independent_of_partitioning_on_skewed_data(spark):
    def collect_splits(n_partitions):
        posts = (
            spark.range(6000)
            .repartition(n_partitions)
            .selectExpr("id * sign(id % 3) AS post")
        )
        posts = posts.selectExpr("post", "'late' AS text", "'negative' AS mood")
        examples = prepare_examples(
            posts, "mood", Holdout(train_share=0.8), keep=["post"]
        )
        return sorted(examples.rows.select("post", "split", "fold").collect())

    rows = collect_splits(1)
    assert rows == collect_splits(4) == collect_splits(8)
    for subset in (rows[:2000], rows[2000:]):
        _assert_proportion([row.split == "train" for row in subset], 0.8)
        _assert_proportion([row.fold for row in subset if row.split == "train"], 0.5)


def test_keyed_split_is_independent_of_partitioning(spark):
    holdout = Holdout(train_share=0.5, key="id")
    input_dfs = spark.range(300), spark.range(300).repartition(7)
    first, second = (
        df.select("id", holdout.split(), holdout.fold()) for df in input_dfs
    )
    assert sorted(first.collect()) == sorted(second.collect())


def test_row_level_split_assigns_duplicate_rows_independently(spark):
    duplicates = spark.range(4000).select(
        lit("late").alias("text"), lit("negative").alias("mood")
    )
    rows = prepare_examples(duplicates, "mood", Holdout(train_share=0.7)).rows.collect()
    _assert_proportion([row.split == "train" for row in rows], 0.7)
    _assert_proportion([row.fold for row in rows if row.split == "train"], 0.5)


def test_rejects_high_cardinality_label_column(spark, monkeypatch):
    monkeypatch.setattr(feature_operators, "MAX_CLASSES", 5)
    posts = spark.range(6).selectExpr("'late' AS text", "string(id) AS mood")
    with pytest.raises(ValueError, match="not a class column"):
        prepare_examples(posts, "mood")


def test_count_vectors_skip_out_of_vocabulary_terms(spark):
    rows = [
        (1, ["great", "crew", "great", "flight"]),
        (2, ["lovely", "flight", "great"]),
        (3, []),
    ]
    documents = spark.createDataFrame(rows, "id int, terms array<string>")
    vocabulary = build_vocabulary(documents, max_terms=2)
    assert sorted(vocabulary.collect()) == [("flight", 1, 2, 2), ("great", 0, 3, 2)]
    vectors = dict(count_vectors(documents, vocabulary, ["id"]).collect())
    assert vectors == {1: [(0, 2), (1, 1)], 2: [(0, 1), (1, 1)], 3: []}


def test_contrast_corpus_matches_airline_substrings_unless_exact(spark):
    names = ["Aero", "AeroMax", "aero", "Aero / Blue", None]
    posts = spark.createDataFrame([(name,) for name in names], "airline string")
    sides = [ContrastSide("best", "Aero", 4.0), ContrastSide("worst", "Blue", 1.0)]
    assert contrast_corpus(posts, sides, exact=True).collect() == [("Aero", "best")]
    assert sorted(contrast_corpus(posts, sides).collect()) == [
        ("Aero", "best"),
        ("Aero / Blue", "best"),
        ("Aero / Blue", "worst"),
        ("AeroMax", "best"),
    ]
