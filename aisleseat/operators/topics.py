"""Latent Dirichlet allocation (LDA) topic models, fitted by expectation-maximisation (EM).

*Documents* are rows with a non-null ``corpus`` name and a non-null ``terms`` array. Each corpus
gets its own model, and all models are fitted in the same passes over the data. Spark ML's ``LDA``
does not support this, and cannot return the full topic-term matrix without collecting it.

A model is a DataFrame with one row per corpus and term, so the vocabulary size needs no cap.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    desc,
    exp,
    explode,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    try_divide,
    zeroifnull,
    zip_with,
)
from pyspark.sql.types import StructType

from aisleseat.functions.draws import DEFAULT_SEED, hash_uniform
from aisleseat.operators.joins import join_lookup
from aisleseat.operators.ordering import number_rows, top_rows
from aisleseat.operators.staging import SizedDataFrame, materialize_with_size
from aisleseat.operators.topic_math import ALL_TERMS, LdaBlockUpdater
from aisleseat.operators.topic_passes import (
    Corpus,
    corpus_totals,
    run_em_iterations,
    map_blocks,
    build_state,
)
from aisleseat.sources.text_files import read_settings, write_settings

_COUNTS_SCHEMA = "corpus string, term string, freq bigint, counts array<double>"
_ITERATIONS_PER_CHECK = 2


@dataclass(frozen=True)
class TopicSettings:
    """LDA hyperparameters.

    ``document_passes`` is the number of updates to a document's topic mixture per iteration.
    During inference, mixtures are updated until they change by less than ``tolerance`` occurrences.
    """

    topics: int = 10
    iterations: int = 10
    document_prior: float = 6.0
    term_prior: float = 1.1
    document_passes: int = 4
    tolerance: float = 1e-6
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if min(self.topics, self.iterations, self.document_passes) < 1:
            raise ValueError(
                "topics, iterations and document_passes must be at least 1"
            )
        if min(self.document_prior, self.term_prior) <= 1:
            raise ValueError("both priors must be above 1")
        if self.tolerance <= 0:
            raise ValueError("tolerance must be positive")

    @property
    def math(self) -> LdaBlockUpdater:
        return LdaBlockUpdater(
            self.topics,
            self.document_prior,
            self.term_prior,
            self.document_passes,
            self.tolerance,
        )


# Uses the conventional document prior of 50 / topics + 1. The prior dominates the few terms in a
# short post, so mixtures stay nearly uniform and topics resemble each other.
BROAD_TOPICS = TopicSettings()

# A lower document prior assumes one or two topics per post, which gives more distinct topics.
FOCUSED_TOPICS = TopicSettings(document_prior=1.3)


@dataclass(frozen=True)
class TopicModel:
    """A fitted LDA model. ``counts`` holds the ``freq`` and topic counts per corpus and term."""

    counts: DataFrame
    settings: TopicSettings

    def weight_vectors(self) -> DataFrame:
        """Return ``weights`` per corpus and term: the term's share of each topic's occurrences."""
        weights = zip_with("counts", "totals", lambda count, total: count / total)
        return join_lookup(self.counts, self._totals, ["corpus"]).select(
            "corpus", "vocabulary_size", "term", "freq", weights.alias("weights")
        )

    def term_weights(self) -> DataFrame:
        """Return one row per corpus, ``topic`` and term. ``weight`` sums to 1 within a topic."""
        exploded_weights = posexplode_outer("weights").alias("topic", "weight")
        return self.weight_vectors().select("*", exploded_weights).drop("weights")

    def ranked_terms(self) -> DataFrame:
        """Return all ``term_weights`` with their ``rank`` within the topic."""
        order_by = [desc("weight"), "term"]
        return number_rows(
            self.term_weights(), "rank", order_by, ["corpus", "topic"], start=1
        )

    def top_terms(self, n: int = 10) -> DataFrame:
        """Return the ``n`` highest-weighted terms per topic, with their ``rank``."""
        return top_rows(
            self.term_weights(), n, [desc("weight"), "term"], ["corpus", "topic"]
        )

    def topic_labels(self, n: int = 10) -> DataFrame:
        """Concatenate the top ``n`` terms per corpus and topic into a ``top_terms`` string."""
        sorted_terms = sort_array(collect_list(struct("rank", "term")))["term"]
        by_topic = self.top_terms(n).groupBy("corpus", "topic")
        return by_topic.agg(array_join(sorted_terms, " ").alias("top_terms"))

    def assign(self, documents: DataFrame) -> DataFrame:
        """Infer each document's mixture over its corpus's topics, without updating the model.

        Adds ``known_terms``, ``mixture``, ``top_topic`` and ``top_share``. Out-of-vocabulary terms
        are skipped; if no terms remain, the last three columns are null.
        """
        added_fields = StructType.fromDDL("known_terms int, mixture array<double>")
        schema = StructType([*documents.schema, *added_fields])
        mixtures = map_blocks(
            documents, self._state, self.settings.math.mixtures, schema
        )
        top_share = array_max("mixture")
        top_topic = (array_position("mixture", top_share) - 1).cast("int")
        return mixtures.withColumns({"top_topic": top_topic, "top_share": top_share})

    def perplexity(self, documents: DataFrame) -> DataFrame:
        """Return one row with the ``perplexity`` and ``scored_terms`` count for unseen documents.

        Terms at even positions are used to infer the mixture, and terms at odd positions are held
        out for scoring. Scoring the terms used for inference would always favour more topics.
        """
        split_documents = documents.select(
            "corpus",
            F.filter("terms", lambda _, i: i % 2 == 0).alias("terms"),
            F.filter("terms", lambda _, i: i % 2 == 1).alias("held_out"),
        )
        schema = "scored_terms bigint, log_likelihood double"
        block_totals = map_blocks(
            split_documents, self._state, self.settings.math.held_out_likelihood, schema
        )
        scored_terms = zeroifnull(F.sum("scored_terms"))
        perplexity = exp(-try_divide(F.sum("log_likelihood"), scored_terms))
        return block_totals.agg(
            scored_terms.alias("scored_terms"), perplexity.alias("perplexity")
        )

    def refined(self, documents: DataFrame | Corpus, iterations: int) -> TopicModel:
        """Return the model after additional EM iterations on its original training documents."""
        counts = _learn(Corpus.of(documents), self._state, self.settings, iterations)
        total_iterations = self.settings.iterations + iterations
        return TopicModel(counts, replace(self.settings, iterations=total_iterations))

    def updated(
        self, documents: DataFrame, retained: float, tolerance: float = 0.02
    ) -> TopicModel:
        """Train incrementally on new documents, scaling the existing counts by ``retained``.

        Topic ids are preserved, and new terms are added to the vocabulary. Training converges when
        the occurrences reassigned per iteration are at most ``tolerance`` times the number of new
        occurrences.
        """
        corpus = Corpus(documents)
        num_topics = self.settings.topics
        decayed_counts = transform("counts", lambda count: count * retained)
        history_counts = self.counts.withColumn("counts", decayed_counts)
        counts = (
            history_counts.alias("past")
            .join(
                _init_random_counts(corpus, self.settings).alias("new"),
                ["corpus", "term"],
                "full",
            )
            .select(
                "corpus",
                "term",
                (zeroifnull("past.freq") + zeroifnull("new.freq")).alias("freq"),
                coalesce("past.counts", "new.counts").alias("counts"),
            )
        )
        history = build_state(history_counts, num_topics)
        num_occurrences = corpus.vocabulary.agg(zeroifnull(F.sum("freq"))).first()[0]
        while True:
            previous_counts = counts
            state = build_state(counts, num_topics)
            counts = _learn(
                corpus, state, self.settings, _ITERATIONS_PER_CHECK, history
            )
            if (
                _count_reassigned_occurrences(previous_counts, counts)
                <= tolerance * num_occurrences * _ITERATIONS_PER_CHECK
            ):
                return replace(self, counts=counts)

    def save(self, path: str) -> None:
        """Save the model, including its vocabulary, to a new directory."""
        self.counts.write.parquet(f"{path}/counts", mode="errorifexists")
        write_settings(
            self.counts.sparkSession, asdict(self.settings), f"{path}/settings"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TopicModel:
        settings = TopicSettings(**read_settings(spark, f"{path}/settings"))
        return cls(
            spark.read.schema(_COUNTS_SCHEMA).parquet(f"{path}/counts"), settings
        )

    @cached_property
    def _state(self) -> SizedDataFrame:
        return build_state(self.counts, self.settings.topics)

    @cached_property
    def _totals(self) -> SizedDataFrame:
        totals = corpus_totals(self.counts, self.settings.topics)
        return materialize_with_size(totals.withColumnRenamed("counts", "totals"))


def fit_topics(
    documents: DataFrame | Corpus, settings: TopicSettings = BROAD_TOPICS
) -> TopicModel:
    """Fit one model per corpus, each over its complete vocabulary.

    Random initialization depends only on the terms and the seed, so the result is independent of
    how the documents are partitioned.
    """
    corpus = Corpus.of(documents)
    initial_state = build_state(_init_random_counts(corpus, settings), settings.topics)
    return TopicModel(
        _learn(corpus, initial_state, settings, settings.iterations), settings
    )


def _learn(
    corpus: Corpus,
    initial_state: SizedDataFrame,
    settings: TopicSettings,
    iterations: int,
    history: SizedDataFrame | None = None,
) -> DataFrame:
    state = run_em_iterations(corpus, initial_state, settings.math, iterations, history)
    return state.where(col("term") != ALL_TERMS).drop("vocabulary_size")


def _count_reassigned_occurrences(before: DataFrame, after: DataFrame) -> float:
    """Count the occurrences that moved to a different topic between two count tables."""
    previous = before.withColumnRenamed("counts", "former")
    joined = after.join(previous.hint("merge"), ["corpus", "term"])
    deltas = joined.select(
        explode(zip_with("counts", "former", lambda new, old: new - old))
    )
    return deltas.agg(zeroifnull(F.sum(F.abs("col")))).first()[0] / 2


def _init_random_counts(corpus: Corpus, settings: TopicSettings) -> DataFrame:
    """Split each term's frequency across topics using random, roughly equal weights.

    Sampling per occurrence would average out in a large corpus and make all topics identical.
    """
    weights = {
        f"draw_{topic}": hash_uniform("term", f"topic {topic}", settings.seed) + 0.5
        for topic in range(settings.topics)
    }
    scale = col("freq") / sum(map(col, weights))
    counts = array(*(col(name) * col("scale") for name in weights)).alias("counts")
    weighted_terms = corpus.vocabulary.withColumns(weights).withColumn("scale", scale)
    return weighted_terms.select("corpus", "term", "freq", counts)
