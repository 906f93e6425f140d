-- uses: feed
, x AS (SELECT unnest(items) AS item FROM cbx), s AS (SELECT item, count(*) AS k FROM x GROUP BY item)
SELECT (SELECT count(*) FROM cbx) AS n_baskets, (SELECT count(DISTINCT itemset) FROM cbx) AS distinct_sets,
       (SELECT count(*) - count(DISTINCT itemset) FROM cbx) AS repeated_sets,
       (SELECT count(*) FROM s) AS items,
       (SELECT count(*) FROM s WHERE k = (SELECT count(*) FROM cbx)) AS universal_items,
       (SELECT max(k) FROM s) / (SELECT count(*) FROM cbx) AS max_item_share
