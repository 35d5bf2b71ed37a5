"""DuckDB SQL equivalents of the queries in ``label_quality``."""

_GOLD_LABEL_CTES = """
judged AS (
    SELECT airline, airline_sentiment_gold AS truth, airline_sentiment AS guess,
           airline_sentiment_confidence AS score
    FROM airline_posts WHERE truth IS NOT NULL AND guess IS NOT NULL),
scoped AS (
    SELECT 'all' AS scope, * REPLACE ('' AS airline) FROM judged
    UNION ALL SELECT 'airline', * FROM judged WHERE airline IS NOT NULL),
overall AS (SELECT 'all' AS scope, '' AS airline),
classes AS (SELECT truth AS name FROM judged UNION SELECT guess FROM judged),
matrix AS (
    SELECT label, prediction, count(truth) AS n
    FROM (SELECT name AS label, unnest((SELECT list(name) FROM classes)) AS prediction FROM classes)
    LEFT JOIN judged ON truth = label AND guess = prediction GROUP BY ALL)"""


def _build_metrics_ctes(source_table: str, group_cols: str) -> str:
    return f"""
measures AS (
    SELECT {group_cols}, label, support, coalesce(guesses, 0) AS predicted, hits,
           coalesce(hits / guesses, 0) AS "precision", hits / support AS recall,
           (predicted - hits) / nullif(sum(support) OVER (PARTITION BY {group_cols}) - support, 0) AS fpr,
           2 * hits / (support + predicted) AS f1
    FROM (SELECT {group_cols}, truth AS label, count(*) AS support, count(*) FILTER (truth = guess) AS hits
          FROM {source_table} GROUP BY ALL)
    LEFT JOIN (SELECT {group_cols}, guess AS label, count(*) AS guesses FROM {source_table} GROUP BY ALL)
    USING ({group_cols}, label)),
summary AS (
    SELECT {group_cols}, sum(support)::BIGINT AS n, sum(hits) / sum(support) AS accuracy,
           sum("precision" * support) / sum(support) AS weighted_precision,
           sum(recall * support) / sum(support) AS weighted_recall,
           sum(f1 * support) / sum(support) AS weighted_f1,
           sum(fpr * support) / sum(support) AS weighted_fpr
    FROM measures GROUP BY {group_cols})"""


GOLD_CONFUSION_MATRIX = f"WITH {_GOLD_LABEL_CTES} SELECT * FROM matrix"

GOLD_CLASS_METRICS = f"""
WITH tasks AS (
    SELECT * FROM (
        SELECT 'sentiment' AS task, airline_sentiment_gold AS truth, airline_sentiment AS guess
        FROM airline_posts
        UNION ALL SELECT 'reason', negativereason_gold, negativereason FROM airline_posts)
    WHERE truth IS NOT NULL AND guess IS NOT NULL),
{_build_metrics_ctes("tasks", "task")}
SELECT * FROM measures"""

GOLD_SUMMARY_BY_AIRLINE = f"""
WITH {_GOLD_LABEL_CTES}, {_build_metrics_ctes("scoped", "scope, airline")}
SELECT * REPLACE (coalesce(n, 0) AS n) FROM summary FULL JOIN overall USING (scope, airline)"""

GOLD_AGREEMENT_BY_AIRLINE = f"""
WITH {_GOLD_LABEL_CTES}, {_build_metrics_ctes("scoped", "scope, airline")}
SELECT scope, airline, n, accuracy AS agreement, sum(support * predicted) / (n * n) AS by_chance,
       (agreement - by_chance) / nullif(1 - by_chance, 0) AS kappa
FROM measures JOIN summary USING (scope, airline) GROUP BY scope, airline, n, accuracy"""

GOLD_CLASSIFICATION_REPORT = f"""
WITH {_GOLD_LABEL_CTES}, {_build_metrics_ctes("scoped", "scope, airline")},
figures(part, label, caption, value) AS (
    SELECT unnest([4, 5, 6, 7]), label,
           unnest(['Precision(' || label || ') : ', 'Recall(' || label || ') : ',
                   'FPR(' || label || '): ', 'F1-Score(' || label || '): ']),
           unnest(["precision", recall, fpr, f1])
    FROM measures WHERE scope = 'all'
    UNION ALL
    SELECT unnest([3, 8, 9, 10, 11]), '',
           unnest(['Accuracy = ', 'Weighted precision: ', 'Weighted recall: ',
                   'Weighted F1 score: ', 'Weighted false positive rate: ']),
           unnest([accuracy, weighted_precision, weighted_recall, weighted_f1, weighted_fpr])
    FROM summary WHERE scope = 'all'),
lines(part, label, line) AS (
    SELECT DISTINCT 1, '', 'Confusion Matrix:' FROM matrix
    UNION ALL SELECT 2, label, string_agg(n::TEXT, ' ' ORDER BY prediction)
        FROM matrix GROUP BY label
    UNION ALL SELECT part, label,
        caption || coalesce(value::DECIMAL(14, 13)::DECIMAL(7, 6)::TEXT, 'NaN') FROM figures)
SELECT row_number() OVER (ORDER BY part, label)::INT AS line_no, line FROM lines"""

CONFIDENCE_ROC_AUC = f"""
WITH {_GOLD_LABEL_CTES},
ranked AS (
    SELECT scope, airline, truth = guess AS hit,
           rank() OVER (PARTITION BY scope, airline ORDER BY score)
           + (count(*) OVER (PARTITION BY scope, airline, score) - 1) / 2 AS mid_rank
    FROM scoped WHERE isfinite(score))
SELECT scope, airline, count(*) FILTER (hit) AS positives, count(*) FILTER (NOT hit) AS negatives,
       (sum(mid_rank) FILTER (hit) - positives * (positives + 1) / 2)
       / nullif(positives * negatives, 0) AS auc
FROM ranked FULL JOIN overall USING (scope, airline) GROUP BY scope, airline"""

CONFIDENCE_ROC_CURVE = f"""
WITH {_GOLD_LABEL_CTES}
SELECT *, true_positives / nullif(max(true_positives) OVER (), 0) AS tpr,
       false_positives / nullif(max(false_positives) OVER (), 0) AS fpr,
       true_positives / (true_positives + false_positives) AS "precision"
FROM (SELECT DISTINCT dense_rank() OVER higher AS point_no, score AS threshold,
             count(*) FILTER (truth = guess) OVER higher AS true_positives,
             count(*) FILTER (truth <> guess) OVER higher AS false_positives
      FROM judged WHERE isfinite(score) WINDOW higher AS (ORDER BY score DESC))"""
