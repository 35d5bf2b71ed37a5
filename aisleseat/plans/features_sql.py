"""DuckDB SQL equivalents of the queries in ``features`` that do not use hashing."""

from aisleseat.plans.inputs_sql import WHITESPACE_TOKENS, TERMS, TOKENS, WORDS

_VOCABULARY_CTES = f"""
documents AS (
    SELECT row_number() OVER (ORDER BY tweet_id, text) - 1 AS doc_index, tweet_id, {TERMS} AS terms
    FROM airline_posts WHERE text IS NOT NULL),
cells AS (
    SELECT doc_index, term, count(*) AS n
    FROM (SELECT doc_index, unnest(terms) AS term FROM documents) GROUP BY ALL),
vocabulary AS (
    SELECT term, row_number() OVER (ORDER BY sum(n) DESC, term) - 1 AS term_id,
           sum(n)::BIGINT AS freq, count(*) AS documents
    FROM cells GROUP BY term)"""

CLASSIFIER_TOKENS = f"""
SELECT tweet_id, len(tokens)::INT AS n_tokens, len(kept)::INT AS n_words,
       coalesce(array_to_string(kept, ' '), '') AS words
FROM (SELECT tweet_id, {TOKENS} AS tokens, {WORDS} AS kept
      FROM airline_posts WHERE text IS NOT NULL)"""

TOPIC_TOKENS = f"""
SELECT tweet_id, len(pieces)::INT AS n_pieces, len(kept)::INT AS n_terms,
       coalesce(array_to_string(kept, ' '), '') AS terms
FROM (SELECT tweet_id, {WHITESPACE_TOKENS} AS pieces, {TERMS} AS kept
      FROM airline_posts WHERE text IS NOT NULL)"""

TOPIC_VOCABULARY = f"WITH {_VOCABULARY_CTES} SELECT * FROM vocabulary"

TERM_COUNT_VECTORS = f"""
WITH {_VOCABULARY_CTES}
SELECT doc_index, tweet_id, (SELECT count(*) FROM vocabulary) AS vocabulary_size,
       coalesce(string_agg(term_id || ':' || n, ' ' ORDER BY term_id), '') AS entries
FROM documents LEFT JOIN cells USING (doc_index) LEFT JOIN vocabulary USING (term)
GROUP BY doc_index, tweet_id"""

INCOMING_VOCABULARY_COVERAGE = f"""
WITH {_VOCABULARY_CTES},
feed AS MATERIALIZED (
    SELECT row_number() OVER () AS post, received_at::DATE AS received_on, airline, {TERMS} AS terms
    FROM incoming_posts WHERE text IS NOT NULL AND airline IS NOT NULL)
SELECT received_on, airline, count(DISTINCT post) AS posts, count(term) AS occurrences,
       count(term_id) AS known_occurrences, count(term_id) / nullif(count(term), 0) AS coverage,
       count(DISTINCT term) FILTER (term_id IS NULL) AS unknown_terms,
       count(DISTINCT post) - count(DISTINCT post) FILTER (term_id IS NOT NULL) AS empty_vectors
FROM feed
LEFT JOIN (SELECT post, unnest(terms) AS term FROM feed) USING (post)
LEFT JOIN vocabulary USING (term)
GROUP BY received_on, airline"""

SENTIMENT_LABEL_INDEX = """
SELECT airline_sentiment,
       (row_number() OVER (ORDER BY count(*) DESC, airline_sentiment) - 1)::INT AS label,
       count(*) AS posts, count(*) / sum(count(*)) OVER () AS share
FROM airline_posts WHERE text IS NOT NULL AND airline_sentiment IS NOT NULL
GROUP BY airline_sentiment"""
