-- uses: feed
, x AS (SELECT id, n, items, unnest(items) AS item, unnest(generate_series(1, len(items))) AS pos FROM cbx)
SELECT item, id, array_to_string(items[pos + 1:], ' ') AS suffix, n FROM x
