"""Shared DuckDB SQL fragments. Each input table is exposed as a view with the same name."""

from __future__ import annotations

from collections.abc import Sequence

from aisleseat.functions.stop_words import ENGLISH_STOP_WORDS, TOPIC_STOP_WORDS


def _to_sql_list(words: Sequence[str]) -> str:
    return ", ".join(f"'{word}'" for word in words)


RECODED_SENTIMENT = """replace(replace(replace(airline_sentiment,
    'positive', '5.0'), 'neutral', '2.5'), 'negative', '1.0')"""

RATING = f"""CASE WHEN isfinite(try_cast({RECODED_SENTIMENT} AS DOUBLE))
    THEN try_cast({RECODED_SENTIMENT} AS DOUBLE) END"""

CREATED_AT = r"""CASE
    WHEN regexp_full_match(tweet_created, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d [+-]\d{4}')
    THEN try_strptime(tweet_created[1:19], '%Y-%m-%d %H:%M:%S') - to_minutes(
        if(tweet_created[21] = '-', -1, 1)
        * (try_cast(tweet_created[22:23] AS INT) * 60 + try_cast(tweet_created[24:25] AS INT)))
    END"""

TOKENS = "regexp_extract_all(lower(text), '[a-z0-9_]+')"

WORDS = (
    f"list_filter({TOKENS}, lambda w: w NOT IN ({_to_sql_list(ENGLISH_STOP_WORDS)}))"
)

WHITESPACE_TOKENS = r"list_filter(string_split_regex(lower(text), '[ \t\n\x0B\f\r]'), lambda p: p <> '')"

TERMS = rf"""list_filter({WHITESPACE_TOKENS}, lambda t: length(t) >= 4 AND regexp_full_match(t, '\p{{L}}+')
    AND t NOT IN ({_to_sql_list(TOPIC_STOP_WORDS)}))"""

POSTS_CTE = (
    f"posts AS (SELECT *, {RATING} AS rating FROM airline_posts WHERE text IS NOT NULL)"
)

ORDER_FILE_LINES_CTES = r"""
file_lines AS (
    SELECT file_id, file_name, lines[1] AS header, unnest(lines) AS line,
           generate_subscripts(lines, 1)::BIGINT AS line_no
    FROM (SELECT *, string_split(replace(csv_text, E'\r\n', E'\n'), E'\n') AS lines
          FROM order_files)),
judged_lines AS (
    SELECT *, string_split(line, ',') AS f, CASE
        WHEN header <> 'order_id,product_id,add_to_cart_order,reordered' THEN 'bad_header'
        WHEN len(f) <> 4 THEN 'bad_width'
        WHEN f[1] = '' THEN 'no_order'
        WHEN NOT regexp_full_match(line, '[0-9,]*')
            OR try_cast('0' || f[1] AS BIGINT) IS NULL OR try_cast('0' || f[2] AS BIGINT) IS NULL
            OR try_cast('0' || f[3] AS INT) IS NULL OR try_cast('0' || f[4] AS INT) IS NULL
            THEN 'bad_number'
        ELSE 'ok' END AS status
    FROM file_lines WHERE line_no > 1 AND line <> ''),
delivered AS (
    SELECT file_id, file_name, line_no,
           try_cast(f[1] AS BIGINT) AS order_id, try_cast(f[2] AS BIGINT) AS product_id,
           try_cast(f[3] AS INT) AS add_to_cart_order, try_cast(f[4] AS INT) AS reordered
    FROM judged_lines WHERE status = 'ok')"""

PRODUCT_LINES = "SELECT 0, order_id, product_id FROM order_lines"


def build_mining_ctes(
    lines_query: str = PRODUCT_LINES, per_mille: int = 5, min_count: int = 1
) -> str:
    """Build the ``baskets``, ``itemsets`` and ``rules`` CTEs from a (group, basket, item) query.

    The CTEs require a ``WITH RECURSIVE`` clause. ``rules`` has no confidence threshold.
    """
    return f"""
lines(grp, basket, item) AS (SELECT DISTINCT * FROM ({lines_query})),
baskets AS (
    SELECT grp, basket, coalesce(list(item ORDER BY item) FILTER (item IS NOT NULL), []) AS items
    FROM lines GROUP BY ALL),
sizes AS (
    SELECT grp, count(*) AS n, greatest({min_count}, (count(*) * {per_mille} + 999) // 1000) AS need
    FROM baskets GROUP BY grp),
common_lines AS (
    SELECT * FROM lines JOIN sizes USING (grp) WHERE item IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY grp, item) >= need),
held(grp, basket, members) AS (
    SELECT grp, basket, [item] FROM common_lines
    UNION ALL
    SELECT grp, basket, list_append(members, item)
    FROM held JOIN common_lines USING (grp, basket) WHERE item > members[-1]
    QUALIFY count(*) OVER (PARTITION BY grp, members, item) >= need),
itemsets AS (
    SELECT grp, members, n, count(*) AS freq FROM held JOIN sizes USING (grp) GROUP BY ALL),
rules AS (
    SELECT s.grp, a.members, s.consequent, s.n, s.freq, s.freq / a.freq AS confidence,
           c.freq / s.n AS base_rate
    FROM (SELECT *, unnest(members) AS consequent FROM itemsets) s
    JOIN itemsets a ON a.grp = s.grp
        AND a.members = list_filter(s.members, lambda m: m <> s.consequent)
    JOIN itemsets c ON c.grp = s.grp AND c.members = [s.consequent])"""


PRODUCT_PAIRS_CTES = """
bought AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE product_id IS NOT NULL),
products AS (
    SELECT product_id, count(*) AS freq, (SELECT count(DISTINCT order_id) FROM order_lines) AS n
    FROM bought GROUP BY product_id),
pairs AS (
    SELECT c.*, p.n, together / p.freq AS confidence, together * p.n / (p.freq * q.freq) AS lift
    FROM (SELECT a.product_id, b.product_id AS partner_id, count(*) AS together
          FROM bought a JOIN bought b ON a.order_id = b.order_id AND a.product_id <> b.product_id
          GROUP BY ALL) c
    JOIN products p ON p.product_id = c.product_id
    JOIN products q ON q.product_id = c.partner_id)"""
