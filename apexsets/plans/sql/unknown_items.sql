-- uses: feed
, x AS (SELECT unnest(items) AS item, id FROM cbx)
SELECT item, count(*) AS baskets, min(id) AS first_id FROM x WHERE item NOT IN (SELECT item FROM item_catalog) GROUP BY item
