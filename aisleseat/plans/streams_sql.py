"""DuckDB SQL for the results of the queries in ``streams`` once all input is processed."""

from aisleseat.plans.inputs_sql import (
    CREATED_AT,
    ORDER_FILE_LINES_CTES,
    POSTS_CTE,
    PRODUCT_PAIRS_CTES,
    TERMS,
)

STREAM_DAILY_AIRLINE_RATINGS = f"""
WITH {POSTS_CTE}
SELECT ({CREATED_AT})::DATE AS created_on, airline, count(*) AS posts, count(rating) AS rated,
       avg(rating) AS avg_rating
FROM posts WHERE airline IS NOT NULL AND created_on IS NOT NULL GROUP BY ALL"""

STREAM_DAILY_TOP_TERMS = f"""
WITH fresh AS (
    SELECT DISTINCT tweet_id, airline, tweet_created, text, {CREATED_AT} AS created_at
    FROM incoming_posts
    WHERE text IS NOT NULL AND airline IS NOT NULL
        AND received_at <= created_at + INTERVAL 24 HOUR),
counts AS (
    SELECT *, count(*) AS freq
    FROM (SELECT created_at::DATE AS created_on, airline, unnest({TERMS}) AS term FROM fresh)
    GROUP BY ALL)
SELECT created_on, airline,
       row_number() OVER (PARTITION BY created_on, airline ORDER BY freq DESC, term)::INT AS rank,
       term, freq
FROM counts QUALIFY rank <= 10"""

STREAM_POST_UPSERT = """
SELECT tweet_id, airline, retweet_count, text, count(*) OVER post AS deliveries,
       (epoch_us(received_at) - min(epoch_us(received_at)) OVER post) // 1000000 AS span_seconds
FROM incoming_posts
WINDOW post AS (PARTITION BY tweet_id)
QUALIFY row_number() OVER (
    PARTITION BY tweet_id ORDER BY received_at DESC, retweet_count DESC NULLS LAST,
    text DESC NULLS LAST, airline DESC NULLS LAST) = 1"""

STREAM_PAIR_RULES = f"""
WITH {PRODUCT_PAIRS_CTES}
SELECT product_id AS antecedent, partner_id AS consequent, together AS freq, confidence,
       n AS n_baskets
FROM pairs WHERE together * 200 >= n AND confidence >= 0.3"""

STREAM_ORDER_FILE_BASKETS = f"""
WITH {ORDER_FILE_LINES_CTES}
SELECT order_id,
       coalesce(array_to_string(list_sort(list_distinct(list(product_id))), ','), '') AS basket,
       count(DISTINCT product_id)::INT AS n_products, count(DISTINCT file_name) AS n_files
FROM delivered GROUP BY order_id"""
