"""DuckDB SQL equivalents of the queries in ``ingest`` that read order exports."""

from aisleseat.plans.inputs_sql import ORDER_FILE_LINES_CTES, build_mining_ctes

ORDER_CSV_LOAD = f"""
WITH {ORDER_FILE_LINES_CTES}
SELECT file_id, line_no, status, order_id, product_id, add_to_cart_order, reordered
FROM judged_lines LEFT JOIN delivered USING (file_id, line_no)"""

_OLD_AND_NEW_LINES = """
    SELECT unnest(['old', 'new']), order_id, product_id FROM order_lines
    UNION ALL SELECT 'new', order_id, product_id FROM delivered"""

INCREMENTAL_ITEMSETS = f"""
WITH RECURSIVE {ORDER_FILE_LINES_CTES}, {build_mining_ctes(_OLD_AND_NEW_LINES)},
either AS (
    SELECT members, CASE WHEN count(*) = 2 THEN 'kept' WHEN min(grp) = 'new' THEN 'entered'
        ELSE 'left' END AS status
    FROM itemsets GROUP BY members),
holders AS (
    SELECT members, status, grp, basket
    FROM (SELECT *, unnest(members) AS item FROM either) JOIN lines USING (item)
    GROUP BY ALL HAVING count(*) = len(members))
SELECT array_to_string(members, ',') AS itemset, count(*) FILTER (grp = 'old') AS old_freq,
       count(*) FILTER (grp = 'new') AS new_freq, status
FROM holders GROUP BY members, status"""
