-- uses: feed
, pt AS (SELECT run_id, list_filter(regexp_split_to_array(regexp_replace(line, '^' || chr(65279), ''), '[ ,\t\r\n]+'), lambda x: x <> '') AS toks FROM prior_results),
pub AS (SELECT run_id, list_sort(list_distinct(list_transform(toks, lambda x: CAST(x AS BIGINT)))) AS items FROM pt WHERE len(toks) > 0 AND len(list_filter(toks, lambda x: NOT regexp_full_match(x, '[+-]?[0-9]+') OR TRY_CAST(x AS BIGINT) IS NULL)) = 0), du AS (SELECT DISTINCT items FROM pub)
SELECT id, itemset, n FROM cbx r WHERE NOT EXISTS (SELECT 1 FROM du WHERE len(du.items) >= len(r.items) AND list_has_all(du.items, r.items))
