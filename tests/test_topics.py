import random
import tracemalloc
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from aisleseat.operators import topic_exchange, topic_math, topic_passes
from aisleseat.operators.topic_analysis import match_topics, select_topic_settings
from aisleseat.operators.topics import (
    FOCUSED_TOPICS,
    TopicModel,
    TopicSettings,
    fit_topics,
)
from aisleseat.plans import topics
from aisleseat.plans.inputs_sql import CREATED_AT, TERMS
from tests import brute_force
from tests.support import assert_same_rows, run_sql, table_rows

FOOD = ["meal", "wine", "tray"]
DELAYS = ["late", "delay", "gate"]
BAGGAGE_TERMS = ["lost", "suitcase", "belt"]
TWO_TOPIC_SETTINGS = TopicSettings(
    topics=2, iterations=4, document_prior=1.1, term_prior=1.01
)


def _generate_documents(corpus, *vocabularies, count=60):
    """Generate synthetic single-topic documents, plus one empty document."""
    rng = random.Random(corpus)
    document_vocabularies = (vocabularies[n % len(vocabularies)] for n in range(count))
    documents = [
        rng.choices(terms, k=rng.randrange(8, 20)) for terms in document_vocabularies
    ]
    return [(corpus, terms) for terms in [*documents, []]]


def _create_documents_df(spark, documents):
    return spark.createDataFrame(documents, "corpus string, terms array<string>")


def _collect_topic_counts(model):
    return {(row.corpus, row.term): row.counts for row in model.counts.collect()}


def _assert_counts_close(actual, expected):
    assert actual.keys() == expected.keys()
    for key in expected:
        np.testing.assert_allclose(actual[key], expected[key], rtol=1e-7)


def _run_reference_em_iteration(counts, documents, settings):
    """Run one expectation-maximisation (EM) iteration on a single corpus, token by token."""
    smoothed = {
        key: np.array(row) + settings.term_prior - 1 for key, row in counts.items()
    }
    totals = sum(smoothed.values())
    result = dict.fromkeys(counts, 0)
    for corpus, terms in documents:
        mixture = np.ones(settings.topics)
        for _ in range(settings.document_passes):
            posteriors = [smoothed[corpus, term] / totals * mixture for term in terms]
            posteriors = [posterior / posterior.sum() for posterior in posteriors]
            mixture = sum(posteriors) + settings.document_prior - 1
        for term, posterior in zip(terms, posteriors):
            result[corpus, term] = result[corpus, term] + posterior
    return result


def _load_tokenized_posts(data_dir, table="airline_posts"):
    posts = [post for post in table_rows(data_dir, table) if post["text"] is not None]
    return [(post, brute_force.terms(post["text"])) for post in posts]


@pytest.fixture(scope="module")
def planted_model(spark):
    documents = _generate_documents("a", FOOD, DELAYS) + _generate_documents(
        "b", DELAYS, BAGGAGE_TERMS
    )
    return fit_topics(_create_documents_df(spark, documents), TWO_TOPIC_SETTINGS)


def test_recovers_ground_truth_topics_in_each_corpus(planted_model):
    labels = planted_model.topic_labels(3).collect()
    actual = [(row.corpus, sorted(row.top_terms.split())) for row in labels]
    assert_same_rows(
        actual, zip("aabb", map(sorted, [FOOD, DELAYS, DELAYS, BAGGAGE_TERMS]))
    )


def test_em_iteration_matches_reference_implementation(spark):
    long_document = [("a", FOOD * 4000)]
    documents = (
        _generate_documents("a", FOOD, DELAYS + FOOD)
        + long_document
        + _generate_documents("a", BAGGAGE_TERMS)
    )
    settings = TopicSettings(topics=3, iterations=1)
    model = fit_topics(_create_documents_df(spark, documents), settings)
    refined = model.refined(_create_documents_df(spark, documents), iterations=1)
    _assert_counts_close(
        _collect_topic_counts(refined),
        _run_reference_em_iteration(_collect_topic_counts(model), documents, settings),
    )
    assert refined.settings.iterations == 2


def test_join_and_broadcast_strategies_produce_same_model(spark, request, monkeypatch):
    initial_df = _create_documents_df(
        spark,
        _generate_documents("a", FOOD, DELAYS)
        + _generate_documents("b", BAGGAGE_TERMS)
        + [("bare", [])],
    )
    new_df = _create_documents_df(
        spark,
        _generate_documents("a", BAGGAGE_TERMS + FOOD, count=9) + [("unknown", FOOD)],
    )

    def fit_and_evaluate(documents):
        model = fit_topics(documents, replace(TWO_TOPIC_SETTINGS, iterations=3))
        scored_rows = (
            model.assign(new_df).drop("mixture").collect()
            + model.perplexity(new_df).collect()
        )
        return (
            _collect_topic_counts(model),
            _collect_topic_counts(model.updated(new_df, retained=0.5)),
            scored_rows,
        )

    broadcast_results = fit_and_evaluate(initial_df)
    request.getfixturevalue("as_if_large")
    monkeypatch.setattr(topic_passes, "DOCUMENTS_PER_BLOCK", 16)
    monkeypatch.setattr(topic_exchange, "ITERATIONS_PER_CHECKPOINT", 2)
    join_results = fit_and_evaluate(initial_df.repartition(3))
    _assert_counts_close(join_results[0], broadcast_results[0])
    _assert_counts_close(join_results[1], broadcast_results[1])
    assert_same_rows(join_results[2], broadcast_results[2])


def _build_uniform_model_rows(terms, n_topics):
    """Build model rows for corpus ``a`` in which every term occurs once in each topic."""
    counts = np.ones((len(terms) + 1, n_topics))
    counts[-1] = len(terms)
    return pa.table(
        {
            "corpus": ["a"] * len(counts),
            "term": [*terms, topic_math.ALL_TERMS],
            "counts": topic_math.to_list_array(counts),
            "vocabulary_size": [len(terms)] * len(counts),
        }
    )


def test_block_does_not_allocate_token_by_topic_matrix():
    """A full token-by-topic matrix would take 58 MB for this input."""
    term_lists = pa.array([FOOD * 40] * 3000)
    block = pa.table({"terms": term_lists, "held_out": term_lists})
    model = _build_uniform_model_rows(FOOD, 20)
    math = TopicSettings(topics=20).math
    tracemalloc.start()
    try:
        counts = math.expected_counts(block, model)
        (score,) = math.held_out_likelihood(block, model).to_pylist()
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 15_000_000
    np.testing.assert_allclose(counts[:-1], 6000)
    assert score["log_likelihood"] == pytest.approx(-360_000 * np.log(3))


def test_block_receives_only_required_model_rows():
    block = pa.table(
        {"corpus": ["a"], "terms": [["wine", "lost"]], "held_out": [["gate"]]}
    )
    assert topic_math.model_indices_for_block(
        _build_uniform_model_rows(FOOD + DELAYS, 2), block
    ).tolist() == [1, 5, 6]


def test_shard_count_scales_without_changing_model(spark, request, monkeypatch):
    documents = _create_documents_df(
        spark, _generate_documents("a", FOOD, [f"term{n}" for n in range(60)])
    )
    expected = _collect_topic_counts(
        fit_topics(documents, replace(TWO_TOPIC_SETTINGS, iterations=2))
    )
    request.getfixturevalue("as_if_large")
    monkeypatch.setattr(topic_exchange, "SLAB_ROWS_PER_SHARD", 10)
    corpus = topic_passes.Corpus(documents)
    _assert_counts_close(
        _collect_topic_counts(
            fit_topics(corpus, replace(TWO_TOPIC_SETTINGS, iterations=2))
        ),
        expected,
    )
    assert corpus.encoded._terms.select("shard").distinct().count() > 4


def test_saved_model_assigns_topics_to_new_documents(spark, planted_model, tmp_path):
    planted_model.save(f"{tmp_path}/model")
    loaded_model = TopicModel.load(spark, f"{tmp_path}/model")
    documents = _create_documents_df(
        spark,
        [
            ("a", FOOD + BAGGAGE_TERMS),
            ("a", DELAYS),
            ("a", BAGGAGE_TERMS),
            ("other", FOOD),
        ],
    )
    food, delays, *unknown = assignments = loaded_model.assign(documents).collect()
    assert assignments == planted_model.assign(documents).collect()
    assert [row.known_terms for row in assignments] == [3, 3, 0, 0]
    assert {food.top_topic, delays.top_topic} == {0, 1} and food.top_share > 0.9
    assert {(row.mixture, row.top_topic, row.top_share) for row in unknown} == {
        (None, None, None)
    }


def test_update_decays_existing_counts_and_adds_new_terms(spark, planted_model):
    before = _collect_topic_counts(planted_model)
    after = _collect_topic_counts(
        planted_model.updated(
            _create_documents_df(spark, [("a", ["meal", "soup"] * 5)]), 0.5
        )
    )
    assert sum(after["a", "gate"]) == pytest.approx(sum(before["a", "gate"]) / 2)
    assert sum(after["a", "meal"]) == pytest.approx(sum(before["a", "meal"]) / 2 + 5)
    assert np.argmax(after["a", "soup"]) == np.argmax(before["a", "meal"])


def test_only_topics_in_both_corpora_are_marked_shared(planted_model):
    rows = match_topics(planted_model, "a", "b").collect()
    assert len(rows) == 4
    for row in rows:
        is_delay_topic = row.top_terms.split()[0] in DELAYS
        assert row.is_shared == is_delay_topic
        assert row.similarity == pytest.approx(float(is_delay_topic), abs=0.1)


def test_held_out_perplexity_selects_true_topic_count(spark):
    documents = _generate_documents("a", FOOD, DELAYS, count=100)
    train_df = _create_documents_df(spark, documents[:70])
    test_df = _create_documents_df(spark, documents[70:])
    rows = select_topic_settings(
        train_df, test_df, (1, 2), (1, 4), TWO_TOPIC_SETTINGS
    ).collect()
    results = {(row.topics, row.iterations): row for row in rows}
    assert [key for key, row in results.items() if row.chosen] == [(2, 4)]
    assert results[1, 4].perplexity == pytest.approx(6, rel=0.05)
    assert results[2, 4].perplexity == pytest.approx(3, rel=0.05)


def test_priors_must_be_above_one():
    with pytest.raises(ValueError, match="priors"):
        TopicSettings(document_prior=1.0)


def test_topic_term_table_is_complete_and_ranked(spark, corpus_dir):
    freq = Counter(
        term for _, terms in _load_tokenized_posts(corpus_dir) for term in terms
    )
    table = (
        topics.corpus_topic_model(spark, corpus_dir)
        .toPandas()
        .sort_values(["topic", "rank"])
    )
    assert sorted(set(table.topic)) == list(range(10))
    for _, topic in table.groupby("topic"):
        assert dict(zip(topic.term, topic.freq)) == freq
        assert list(topic["rank"]) == list(range(1, len(freq) + 1))
        assert (
            topic.weight.is_monotonic_decreasing
            and topic.weight.sum() == pytest.approx(1)
        )
    for term, weights in table.groupby("term").weight:
        assert weights.min() < freq[term] / freq.total() < weights.max()


def test_dominant_topics_predict_complaint_reasons(spark, medium_dir):
    rows = topics.post_topic_mixtures(spark, medium_dir).collect()
    expected = [
        (p["tweet_id"], p["negativereason"], len(t))
        for p, t in _load_tokenized_posts(medium_dir)
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    reasons_by_topic = defaultdict(Counter)
    for row in rows:
        assert (row.top_topic is None) == (row.top_share is None) == (row.n_terms == 0)
        if row.n_terms and row.negativereason:
            reasons_by_topic[row.top_topic][row.negativereason] += 1
    reason_totals = sum(reasons_by_topic.values(), Counter())
    n_correct = sum(max(counts.values()) for counts in reasons_by_topic.values())
    assert n_correct > max(reason_totals.values()) + 0.15 * reason_totals.total()


def test_stricter_tolerance_does_not_change_dominant_topics(spark, medium_dir):
    documents = _create_documents_df(
        spark,
        [("posts", terms) for _, terms in _load_tokenized_posts(medium_dir) if terms],
    )
    model = fit_topics(documents, FOCUSED_TOPICS)
    strict_model = TopicModel(model.counts, replace(FOCUSED_TOPICS, tolerance=1e-10))
    actual, expected = (m.assign(documents).toPandas() for m in (model, strict_model))
    assert (actual.top_topic == expected.top_topic).all()
    np.testing.assert_allclose(actual.top_share, expected.top_share, atol=1e-5)


def test_topics_are_fitted_separately_per_airline(spark, corpus_dir):
    freq = defaultdict(Counter)
    document_counts = Counter()
    for post, terms in _load_tokenized_posts(corpus_dir):
        freq[post["airline"]].update(terms)
        document_counts[post["airline"]] += 1
    table = topics.topics_per_airline(spark, corpus_dir).toPandas().sort_values("rank")
    assert set(table.airline) == {
        name for name in freq if name is not None and freq[name]
    }
    for airline, rows in table.groupby("airline"):
        airline_freq = freq[airline]
        assert set(zip(rows.documents, rows.vocabulary_size)) == {
            (document_counts[airline], len(airline_freq))
        }
        assert len(rows) == 10 * min(10, len(airline_freq)) and set(rows.term) <= set(
            airline_freq
        )
        assert max(airline_freq[term] for term in rows.term) == max(
            airline_freq.values()
        )
        assert rows.groupby("topic").weight.is_monotonic_decreasing.all()


def test_topic_post_counts_sum_to_airline_totals(spark, corpus_dir):
    totals = Counter(
        post["airline"] for post, terms in _load_tokenized_posts(corpus_dir) if terms
    )
    totals.pop(None, None)
    table = topics.airline_topic_ratings(spark, corpus_dir).toPandas()
    assert len(table) == 10 * len(totals)
    assert dict(table.groupby("airline").posts.sum()) == totals
    assert dict(zip(table.airline, table.airline_total)) == totals
    assert (table.avg_rating.isna() == (table.rated == 0)).all()
    assert len(set(zip(table.topic, table.top_terms))) == 10


def test_incoming_posts_are_assigned_topics_from_historical_posts(spark, corpus_dir):
    vocabulary = {
        term for _, terms in _load_tokenized_posts(corpus_dir) for term in terms
    }
    expected = {
        (post["tweet_id"], post["text"], n_known, len(terms) - n_known)
        for post, terms in _load_tokenized_posts(corpus_dir, "incoming_posts")
        for n_known in [sum(term in vocabulary for term in terms)]
    }
    rows = topics.incoming_post_topics(spark, corpus_dir).collect()
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(
        (row[4:] == (None, None, None)) == (row.known_terms == 0) for row in rows
    )
    labels = {(row.top_topic, row.top_terms) for row in rows if row.known_terms}
    assert 1 < len(labels) == len(dict(labels))


def test_every_best_and_worst_airline_topic_has_a_match(spark, corpus_dir):
    matches = topics.contrast_topic_matching(spark, corpus_dir).collect()
    rows = {(row.side, row.topic): row for row in matches}
    assert len(rows) == 20
    for row in rows.values():
        match = rows["worst" if row.side == "best" else "best", row.match_topic]
        assert (
            row.match_terms == match.top_terms
            and 0 <= row.similarity <= match.similarity <= 1
        )
        assert not row.is_shared or match.match_topic == row.topic


def test_coherence_is_mean_npmi_of_top_term_pairs(spark, corpus_dir):
    documents = [set(terms) for _, terms in _load_tokenized_posts(corpus_dir)]

    def compute_npmi(*pair):
        p_first, p_second, p_joint = (
            np.mean([terms.issuperset(subset) for terms in documents])
            for subset in (pair[:1], pair[1:], pair)
        )
        return (
            np.log(p_joint / p_first / p_second) / -np.log(p_joint) if p_joint else -1
        )

    rows = topics.topic_coherence(spark, corpus_dir).collect()
    assert sorted(row.topic for row in rows) == list(range(10))
    for row in rows:
        pairs = combinations(row.top_terms.split(), 2)
        assert row.coherence == pytest.approx(
            np.mean([compute_npmi(*pair) for pair in pairs])
        )


def test_weekly_topic_shares_account_for_all_posts(spark, corpus_dir):
    table = topics.weekly_topic_shares(spark, corpus_dir).toPandas()
    _, weekly_counts = run_sql(
        corpus_dir,
        f"""SELECT date_trunc('week', {CREATED_AT})::DATE AS monday, count(*) FROM airline_posts
            WHERE len({TERMS}) > 0 AND monday IS NOT NULL GROUP BY monday""",
    )
    assert dict(table.groupby("week_start").posts.sum()) == dict(weekly_counts)
    np.testing.assert_allclose(table.groupby("week_start").share.sum(), 1)


def test_all_topic_counts_are_scored_on_the_same_held_out_terms(spark, small_dir):
    rows = topics.topic_count_selection(spark, small_dir).collect()
    vocabulary = {
        term for _, terms in _load_tokenized_posts(small_dir) for term in terms
    }
    (chosen,) = [row for row in rows if row.chosen]
    assert {row.scored_terms for row in rows} == {chosen.scored_terms}
    assert (
        1
        < chosen.perplexity
        == min(row.perplexity for row in rows)
        < len(vocabulary) / 2
    )


def test_iteration_collects_one_matrix_regardless_of_partition_count(
    spark, monkeypatch
):
    settings = TopicSettings(topics=20, iterations=1)
    n_terms = 10_000
    terms_expr = f"array(concat('w', id), concat('w', id * 7 % {n_terms})) terms"
    documents = spark.range(n_terms, numPartitions=8).selectExpr(
        "'a' corpus", terms_expr
    )
    expected = _collect_topic_counts(fit_topics(documents.coalesce(1), settings))
    collected = []
    original_to_arrow = type(documents).toArrow

    def spy_to_arrow(df):
        collected.append(original_to_arrow(df))
        return collected[-1]

    monkeypatch.setattr(type(documents), "toArrow", spy_to_arrow)
    _assert_counts_close(
        _collect_topic_counts(fit_topics(documents, settings)), expected
    )
    assert max(table.nbytes for table in collected) < 2 * n_terms * settings.topics * 8
