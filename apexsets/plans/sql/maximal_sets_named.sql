-- uses: feed
, x AS (SELECT itemset, unnest(items) AS item, unnest(generate_series(1, len(items))) AS pos FROM maxi),
y AS (SELECT x.*, c.name, c.dept FROM x LEFT JOIN item_catalog c USING (item))
SELECT itemset, list(name ORDER BY pos) AS names, list_sort(list_distinct(list(dept) FILTER (WHERE dept IS NOT NULL))) AS depts,
       CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) AS unknown
FROM y GROUP BY itemset
