-- uses: feed
, m AS (SELECT n, count(*) AS k FROM maxi GROUP BY n)
SELECT c.n, count(*) AS baskets, count(DISTINCT itemset) AS sets, CAST(coalesce(any_value(m.k), 0) AS BIGINT) AS maximal
FROM cbx c LEFT JOIN m ON m.n = c.n GROUP BY c.n
