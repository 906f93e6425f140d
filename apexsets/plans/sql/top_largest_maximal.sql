-- uses: feed
, t AS (SELECT *, row_number() OVER (ORDER BY n DESC, items ASC) AS rk FROM maxi)
SELECT CAST(rk AS INTEGER) AS rank, itemset, n, (SELECT count(*) FROM cbx WHERE cbx.itemset = t.itemset) AS holders
FROM t WHERE rk <= 100
