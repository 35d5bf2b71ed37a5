"""DuckDB SQL equivalents of the queries in ``ratings``."""

from aisleseat.plans.inputs_sql import CREATED_AT, POSTS_CTE, RECODED_SENTIMENT, TERMS

_MEAN_RATINGS_CTES = f"""{POSTS_CTE},
means AS (
    SELECT airline, count(*) AS posts, count(rating) AS rated, avg(rating) AS avg_rating
    FROM posts GROUP BY airline),
ranked AS (
    SELECT airline, avg_rating, row_number() OVER (ORDER BY avg_rating DESC, airline) AS from_top,
           row_number() OVER (ORDER BY avg_rating, airline) AS from_bottom
    FROM means WHERE airline IS NOT NULL AND avg_rating IS NOT NULL)"""

_CORPUS_CTES = f"""{_MEAN_RATINGS_CTES},
sides AS (
    SELECT 'best' AS side, airline AS pick, avg_rating FROM ranked WHERE from_top = 1
    UNION ALL SELECT 'worst', airline, avg_rating FROM ranked WHERE from_bottom = 1),
corpus AS (SELECT * FROM posts JOIN sides ON contains(airline, pick)),
occurrences AS (SELECT side, pick, avg_rating, unnest({TERMS}) AS term FROM corpus)"""

POST_RATINGS = (
    f"WITH {POSTS_CTE} SELECT tweet_id, airline, airline_sentiment, rating FROM posts"
)

RATING_PREVIEW = f"""
SELECT row_number() OVER (ORDER BY tweet_id, recoded NULLS LAST)::INT AS row_no, tweet_id, recoded
FROM (SELECT tweet_id, {RECODED_SENTIMENT} AS recoded FROM airline_posts WHERE text IS NOT NULL)
QUALIFY row_no <= 20"""

AIRLINE_RATINGS = f"""
WITH {_MEAN_RATINGS_CTES}
SELECT means.*, from_top::INT AS rank, coalesce(from_top = 1, false) AS is_best,
       coalesce(from_bottom = 1, false) AS is_worst
FROM means LEFT JOIN ranked USING (airline)"""

WEEKLY_BEST_AND_WORST = f"""
WITH {POSTS_CTE},
weeks AS (
    SELECT date_trunc('week', {CREATED_AT})::DATE AS week_start, airline, count(*) AS rated,
           avg(rating) AS avg_rating
    FROM posts WHERE airline IS NOT NULL AND rating IS NOT NULL AND week_start IS NOT NULL
    GROUP BY ALL),
picks AS (
    SELECT 'best' AS side, * FROM weeks
    QUALIFY row_number() OVER (PARTITION BY week_start ORDER BY avg_rating DESC, airline) = 1
    UNION ALL
    SELECT 'worst', * FROM weeks
    QUALIFY row_number() OVER (PARTITION BY week_start ORDER BY avg_rating, airline) = 1)
SELECT p.week_start, side, p.airline, p.rated, p.avg_rating, w.avg_rating AS previous_avg_rating
FROM picks p LEFT JOIN weeks w ON w.airline = p.airline AND w.week_start = p.week_start - 7"""

AIRLINE_COMPLAINT_PROFILE = """
SELECT *, posts / sum(posts) OVER (PARTITION BY airline) AS share,
       share / (sum(posts) OVER (PARTITION BY reason) / sum(posts) OVER ()) AS lift,
       row_number() OVER (PARTITION BY airline ORDER BY posts DESC, reason)::INT AS rank
FROM (SELECT airline, coalesce(negativereason, 'Unstated') AS reason, count(*) AS posts
      FROM airline_posts
      WHERE text IS NOT NULL AND airline IS NOT NULL AND airline_sentiment = 'negative'
      GROUP BY ALL)"""

CONTRAST_CORPORA = f"""
WITH {_CORPUS_CTES}
SELECT side,
       row_number() OVER (PARTITION BY side ORDER BY tweet_id, airline, text) - 1 AS doc_index,
       tweet_id, airline, text
FROM corpus"""

CONTRAST_TOP_TERMS = f"""
WITH {_CORPUS_CTES}
SELECT side, pick AS airline, avg_rating,
       row_number() OVER (PARTITION BY side ORDER BY freq DESC, term)::INT AS rank, term, freq
FROM (SELECT *, count(*) AS freq FROM occurrences GROUP BY ALL)
QUALIFY rank <= 10"""

CONTRAST_DISTINCTIVE_TERMS = f"""
WITH {_CORPUS_CTES}
SELECT *, ((best_freq + 1) / (sum(best_freq) OVER () + count(*) OVER ()))
        / ((worst_freq + 1) / (sum(worst_freq) OVER () + count(*) OVER ())) AS ratio
FROM (SELECT term, count(*) FILTER (side = 'best') AS best_freq,
             count(*) FILTER (side = 'worst') AS worst_freq
      FROM occurrences GROUP BY term)"""
