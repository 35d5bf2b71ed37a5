"""DuckDB reference SQL for the queries in ``baskets``, written for clarity rather than scale."""

from aisleseat.plans.inputs_sql import PRODUCT_PAIRS_CTES, TERMS, build_mining_ctes

ORDER_BASKETS = """
SELECT order_id,
       coalesce(array_to_string(list_sort(list_distinct(list(product_id))), ','), '') AS basket,
       count(DISTINCT product_id)::INT AS n_products, count(*) AS n_lines
FROM order_lines GROUP BY order_id"""

FREQUENT_ITEMSETS = f"""
WITH RECURSIVE {build_mining_ctes()}
SELECT array_to_string(members, ',') AS itemset, len(members)::INT AS n_products, freq,
       freq / n AS support
FROM itemsets"""

ASSOCIATION_RULES = f"""
WITH RECURSIVE {build_mining_ctes()}
SELECT array_to_string(members, ',') AS antecedent, consequent, freq, freq / n AS support,
       confidence, confidence / base_rate AS lift
FROM rules WHERE confidence >= 0.3"""

NONREDUNDANT_RULES = f"""
WITH RECURSIVE {build_mining_ctes()}
SELECT array_to_string(r.members, ',') AS antecedent, r.consequent, r.freq, r.confidence,
       greatest(r.base_rate, max(s.confidence)) AS simpler_confidence
FROM rules r LEFT JOIN rules s ON s.consequent = r.consequent
    AND len(s.members) < len(r.members) AND list_has_all(r.members, s.members)
WHERE r.confidence >= 0.3
GROUP BY r.members, r.consequent, r.freq, r.confidence, r.base_rate
HAVING r.confidence > simpler_confidence"""

NAMED_PRODUCT_BUNDLES = f"""
WITH RECURSIVE {build_mining_ctes()}
SELECT array_to_string(members, ',') AS itemset, len(members)::INT AS n_products, freq,
       string_agg(coalesce(product_name, 'unlisted'), ' + ' ORDER BY product_id) AS product_names,
       count(DISTINCT aisle)::INT AS n_aisles
FROM (SELECT *, unnest(members) AS product_id FROM itemsets i
      WHERE len(members) > 1 AND NOT EXISTS (
          SELECT 1 FROM itemsets j
          WHERE len(j.members) > len(i.members) AND list_has_all(j.members, i.members)))
LEFT JOIN product_catalog USING (product_id)
GROUP BY members, freq"""

_MATCHING_RULES_CTE = """
firing AS (
    SELECT basket, rules.*
    FROM rules JOIN held USING (grp, members) JOIN baskets USING (grp, basket)
    WHERE NOT list_contains(items, consequent))"""

BASKET_RECOMMENDATIONS = f"""
WITH RECURSIVE {build_mining_ctes()}, {_MATCHING_RULES_CTE}
SELECT *,
       row_number() OVER (PARTITION BY order_id ORDER BY confidence DESC, product_id)::INT AS rank
FROM (SELECT basket AS order_id, consequent AS product_id, count(*) AS n_rules,
             max(confidence) AS confidence
      FROM firing WHERE confidence >= 0.3 GROUP BY basket, consequent)"""

_AISLE_AND_CATEGORY_LINES = """
    SELECT unnest(['aisle', 'category']), order_id, unnest([aisle, category])
    FROM order_lines LEFT JOIN product_catalog USING (product_id)"""

AISLE_AND_CATEGORY_RULES = f"""
WITH RECURSIVE {build_mining_ctes(_AISLE_AND_CATEGORY_LINES)}
SELECT grp AS level, array_to_string(members, '|') AS antecedent, consequent, freq, confidence,
       confidence / base_rate AS lift
FROM rules WHERE confidence >= 0.3"""

PRODUCT_PARTNERS = f"""
WITH {PRODUCT_PAIRS_CTES}
SELECT product_id,
       row_number() OVER (PARTITION BY product_id ORDER BY together DESC, partner_id)::INT AS rank,
       partner_id, together, confidence, lift
FROM pairs QUALIFY rank <= 10"""

PRODUCT_FAMILIES = f"""
WITH RECURSIVE {PRODUCT_PAIRS_CTES},
links AS (SELECT product_id, partner_id FROM pairs WHERE together >= 5 AND lift >= 20),
reach(product_id, relative) AS (
    SELECT product_id, product_id FROM products
    UNION SELECT r.product_id, partner_id FROM reach r JOIN links l ON l.product_id = r.relative),
families AS (
    SELECT product_id, min(relative) AS family_id, count(*) AS family_size FROM reach GROUP BY ALL)
SELECT product_id, family_id, family_size, count(partner_id) AS n_links
FROM families LEFT JOIN links USING (product_id) GROUP BY ALL"""

RULE_THRESHOLD_SWEEP = f"""
WITH RECURSIVE {build_mining_ctes(per_mille=2)}, {_MATCHING_RULES_CTE},
grid AS (SELECT s, unnest([10, 30, 50, 70]) AS c FROM (SELECT unnest([2, 5, 10, 20]) AS s))
SELECT s AS support_per_mille, c AS confidence_percent,
       (SELECT count(*) FROM itemsets WHERE freq * 1000 >= s * n) AS n_itemsets,
       (SELECT count(*) FROM rules WHERE freq * 1000 >= s * n AND confidence >= c / 100) AS n_rules,
       (SELECT count(DISTINCT basket) FROM firing
        WHERE freq * 1000 >= s * n AND confidence >= c / 100) AS orders_reached
FROM grid"""

_MONTHLY_LINES = """
    SELECT date_trunc('month', placed_at)::DATE AS first_day, order_id, product_id
    FROM order_lines JOIN order_headers USING (order_id)"""

_BACKTEST_SPLIT_LINES = f"""
    SELECT first_day = max(first_day) OVER (), order_id, product_id FROM ({_MONTHLY_LINES})"""

RULE_BACKTEST = f"""
WITH RECURSIVE {build_mining_ctes(_BACKTEST_SPLIT_LINES)}
SELECT array_to_string(members, ',') AS antecedent, consequent, confidence AS train_confidence,
       count(basket) AS test_matches,
       count(*) FILTER (list_contains(items, consequent)) AS test_hits,
       test_hits / nullif(test_matches, 0) AS test_confidence
FROM rules LEFT JOIN (SELECT basket, items, unnest(items) AS item FROM baskets WHERE grp)
    ON item = members[1] AND list_has_all(items, members)
WHERE NOT grp AND confidence >= 0.3
GROUP BY members, consequent, confidence"""

MONTHLY_ITEMSET_TRENDS = f"""
WITH RECURSIVE {build_mining_ctes(_MONTHLY_LINES, min_count=5)}
SELECT strftime(i.grp, '%Y-%m') AS order_month, array_to_string(members, ',') AS itemset, freq,
       freq / i.n AS support, count(basket) / earlier.n AS previous_support
FROM itemsets i
LEFT JOIN sizes earlier ON earlier.grp = i.grp - INTERVAL 1 MONTH
LEFT JOIN (SELECT *, unnest(items) AS item FROM baskets) b
    ON b.grp = earlier.grp AND item = members[1] AND list_has_all(items, members)
GROUP BY i.grp, members, freq, i.n, earlier.n"""

_TERM_LINES = "SELECT 0, post, unnest(list_append(terms, NULL)) FROM labelled"

TERM_SENTIMENT_RULES = f"""
WITH RECURSIVE labelled AS MATERIALIZED (
    SELECT row_number() OVER () AS post, airline_sentiment, {TERMS} AS terms,
           count(*) OVER (PARTITION BY airline_sentiment) / count(*) OVER () AS class_share
    FROM airline_posts WHERE text IS NOT NULL AND airline_sentiment IS NOT NULL),
{build_mining_ctes(_TERM_LINES, min_count=5)}
SELECT array_to_string(members, ' ') AS terms, airline_sentiment, count(*) AS freq,
       count(*) / i.freq AS confidence, confidence / class_share AS lift
FROM held JOIN itemsets i USING (grp, members) JOIN sizes USING (grp) JOIN labelled ON post = basket
GROUP BY members, airline_sentiment, i.freq, class_share, need
HAVING count(*) >= need AND confidence >= 0.3"""
