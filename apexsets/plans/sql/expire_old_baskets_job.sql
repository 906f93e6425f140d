-- uses: feed
, kept_sets AS (SELECT DISTINCT items FROM cbx WHERE event_date > (SELECT max(event_date) FROM cbx) - 14),
kept_postings AS (SELECT items, unnest(items) AS item FROM kept_sets),
kept_support AS (SELECT item, count(*) AS s FROM kept_postings GROUP BY item),
kept_probes AS (SELECT items, arg_min(item, (s, item)) AS item FROM kept_postings JOIN kept_support USING (item) GROUP BY items),
inside AS (SELECT DISTINCT a.items FROM kept_probes a JOIN kept_postings b USING (item) WHERE len(b.items) > len(a.items) AND list_has_all(b.items, a.items)),
result_after AS (SELECT items FROM kept_sets ANTI JOIN inside USING (items))
SELECT array_to_string(coalesce(b.items, a.items), ' ') AS itemset, CAST(len(coalesce(b.items, a.items)) AS BIGINT) AS n,
  CASE WHEN a.items IS NULL THEN 'removed' WHEN b.items IS NULL THEN 'restored' ELSE 'kept' END AS status
FROM maxi b FULL JOIN result_after a ON a.items = b.items
