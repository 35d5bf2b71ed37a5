import base64
import random
from collections import Counter, defaultdict

import pytest

from aisleseat.llm import language, queries
from aisleseat.llm.language import learn_profiles
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
    documents,
    prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, table_rows

LABELLED = [(i, prose(i, lang=lang), lang) for lang in SYLLABLES for i in range(10)]


def _ranks(texts, profile_size):
    counts = Counter()
    for text in texts:
        for word in "".join(
            c.lower()[0] if c.isalpha() else " " for c in text or ""
        ).split():
            counts.update(word)
            for n in (2, 3):
                counts.update(f" {word} "[i : i + n] for i in range(len(word) + 3 - n))
    ranked_ngrams = sorted(
        counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram)
    )
    return {ngram: rank for rank, ngram in enumerate(ranked_ngrams[:profile_size])}


def _reference_detect_language(text, profiles, penalty, profile_size):
    doc_ranks = _ranks([text], profile_size)
    if not doc_ranks:
        return "und", 0.0, 0.0

    def distance(ranks):
        return sum(
            abs(ranks[ngram] - doc_ranks[ngram]) if ngram in ranks else penalty
            for ngram in doc_ranks
        )

    (nearest, lang), (second_nearest, _), *_ = sorted(
        (distance(profiles[x]), x) for x in profiles
    )
    return lang, 1 - nearest / second_nearest, 1 - nearest / (penalty * len(doc_ranks))


def test_detects_language_of_held_out_documents(spark, medium_dir):
    true_langs = {
        row["doc_id"]: row["lang"] for row in table_rows(medium_dir, "documents")
    }
    rows = queries.predicted_languages(spark, medium_dir).collect()
    is_correct = [
        row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out
    ]
    assert len(rows) == len(true_langs) and len(is_correct) > len(rows) / 4
    assert sum(is_correct) > 0.98 * len(is_correct)
    assert all(0 <= row.score <= 1 for row in rows)


def test_distances_match_reference_on_edge_cases(spark):
    rows = LABELLED + EDGE_CASE_DOCUMENTS
    texts_by_lang = defaultdict(list)
    for _, text, lang, *_ in rows:
        texts_by_lang[lang].append(text)
    profiles = {lang: _ranks(texts_by_lang[lang], 80) for lang in SYLLABLES}
    docs_df = with_clashing_columns(documents(spark, rows))
    actual = (
        learn_profiles(docs_df, language_size=80, document_size=50)
        .identify(docs_df)
        .collect()
    )
    assert_same_rows(
        actual,
        [
            (row[0], *_reference_detect_language(row[1], profiles, 80, 50))
            for row in rows
        ],
    )


def test_uses_full_text_and_breaks_ties_alphabetically(spark):
    relabelled_rows = [
        (doc_id, text, "zz") for doc_id, text, lang in LABELLED if lang == "bb"
    ]
    profiles = learn_profiles(documents(spark, LABELLED + relabelled_rows))
    mixed_language_text = prose(0, 50_000, "aa") + " " + prose(0, 200_000, "cc")
    assert profiles.guess(mixed_language_text.encode())[0] == "cc"
    assert profiles.guess(prose(99, lang="bb").encode())[:2] == ("bb", 0.0)


def test_drops_unknown_scripts_and_unselected_languages(spark):
    profiles = learn_profiles(documents(spark, LABELLED))
    texts = [prose(50), prose(51, lang="bb"), "ka", "привет мир", "1 2 3", None]
    docs_df = with_clashing_columns(documents(spark, enumerate(texts)))
    filtered_df = profiles.keep_recognised(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes and {
        row.doc_id for row in filtered_df.collect()
    } == {0, 1, 2}
    assert [
        row.doc_id for row in profiles.keep_recognised(docs_df, ["bb"]).collect()
    ] == [1]


def test_drops_gibberish_and_unknown_latin_script_languages_but_keeps_short_texts(
    spark, medium_dir
):
    labelled_df = queries.read_corpus_table(spark, medium_dir, "documents")
    texts = [row["text"] for row in table_rows(medium_dir, "documents")]
    rng = random.Random(0)
    clean = texts + [
        " ".join(text.split()[:num_words])
        for text in texts[:50]
        for num_words in (2, 5, 20)
    ]
    # Synthetic samples: a hex dump, base64, random keystrokes, Polish and Finnish.
    unknown = [
        rng.randbytes(400).hex(),
        base64.b64encode(rng.randbytes(600)).decode(),
        " ".join("".join(rng.choices("asdfghjklqwertyuiop", k=6)) for _ in range(80)),
        "Wczoraj wieczorem poszliśmy z przyjaciółmi do małej restauracji przy rynku.",
        "Eilen illalla menimme ystävien kanssa pieneen ravintolaan, jossa on hyvää kalakeittoa.",
    ]
    filtered_df = learn_profiles(labelled_df).keep_recognised(
        documents(spark, enumerate(clean + unknown))
    )
    assert {row.doc_id for row in filtered_df.collect()} == set(range(len(clean)))


def test_language_with_one_training_text_does_not_require_perfect_fit(spark):
    profiles = learn_profiles(documents(spark, [(1, prose(1, 2), "aa")]))
    assert profiles.keep_recognised(documents(spark, [(2, prose(2))])).count() == 1


def test_without_labels_predicts_undetermined_and_keeps_texts_with_words(spark):
    docs_df = documents(spark, [(1, "some words"), (2, "42")])
    profiles = learn_profiles(docs_df)
    assert {row[1:] for row in profiles.identify(docs_df).collect()} == {
        ("und", 0.0, 0.0)
    }
    assert [row.doc_id for row in profiles.keep_recognised(docs_df).collect()] == [1]


def test_rejects_column_with_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_PROFILE_ENTRIES", 100)
    with pytest.raises(ValueError, match="too many"):
        learn_profiles(documents(spark, LABELLED), language_size=50)
