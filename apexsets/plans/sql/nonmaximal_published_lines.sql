WITH pt AS (SELECT run_id, list_filter(regexp_split_to_array(regexp_replace(line, '^' || chr(65279), ''), '[ ,\t\r\n]+'), lambda x: x <> '') AS toks FROM prior_results),
pub AS (SELECT run_id, list_sort(list_distinct(list_transform(toks, lambda x: CAST(x AS BIGINT)))) AS items FROM pt WHERE len(toks) > 0 AND len(list_filter(toks, lambda x: NOT regexp_full_match(x, '[+-]?[0-9]+') OR TRY_CAST(x AS BIGINT) IS NULL)) = 0), ds AS (SELECT DISTINCT run_id, items FROM pub)
SELECT a.run_id, array_to_string(a.items, ' ') AS itemset, count(*) AS n_supersets
FROM ds a JOIN ds b ON a.run_id = b.run_id AND len(b.items) > len(a.items) AND list_has_all(b.items, a.items)
GROUP BY a.run_id, a.items
