-- uses: feed
, pt AS (SELECT list_filter(regexp_split_to_array(regexp_replace(line, '^' || chr(65279), ''), '[ ,\t\r\n]+'), lambda x: x <> '') AS toks FROM prior_results),
pub AS (SELECT DISTINCT array_to_string(list_sort(list_distinct(list_transform(toks, lambda x: CAST(x AS BIGINT)))), ' ') AS itemset FROM pt
        WHERE len(toks) > 0 AND len(list_filter(toks, lambda x: NOT regexp_full_match(x, '[+-]?[0-9]+') OR TRY_CAST(x AS BIGINT) IS NULL)) = 0)
SELECT coalesce(l.itemset, r.itemset) AS itemset,
       CASE WHEN l.itemset IS NULL THEN 'right_only' WHEN r.itemset IS NULL THEN 'left_only' ELSE 'both' END AS status
FROM (SELECT itemset FROM maxi) l FULL JOIN pub r ON l.itemset = r.itemset
