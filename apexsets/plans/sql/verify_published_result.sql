WITH c AS (SELECT file, line_no, regexp_replace(regexp_replace(text, '^' || chr(65279), ''), '\r$', '') AS t FROM landed_lines WHERE starts_with(file, 'landing/tab/')),
s0 AS (SELECT file, line_no, regexp_replace(substr(t, 1, strpos(t, chr(9)) - 1), '^ +| +$', '', 'g') AS head, replace(substr(t, strpos(t, chr(9)) + 1), ',', ' ') AS line FROM c WHERE strpos(t, chr(9)) > 0),
k AS (SELECT *, CASE WHEN regexp_full_match(head, '[+-]?[0-9]+') THEN TRY_CAST(head AS BIGINT) END AS id, list_filter(regexp_split_to_array(regexp_replace(line, '^' || chr(65279), ''), '[ ,\t\r\n]+'), lambda x: x <> '') AS toks FROM s0),
v AS (SELECT file, line_no, id, array_to_string(toks, ' ') AS line, list_sort(list_distinct(list_transform(toks, lambda x: CAST(x AS BIGINT)))) AS items FROM k WHERE id IS NOT NULL AND len(toks) > 0 AND len(list_filter(toks, lambda x: NOT regexp_full_match(x, '[+-]?[0-9]+') OR TRY_CAST(x AS BIGINT) IS NULL)) = 0), s AS (SELECT DISTINCT items FROM v),
sp AS (SELECT items, unnest(items) AS item FROM s),
ss AS (SELECT item, count(*) AS k FROM sp GROUP BY item),
pr AS (SELECT sp.items, arg_min(sp.item, (ss.k, sp.item)) AS item FROM sp JOIN ss USING (item) GROUP BY sp.items),
d AS (SELECT DISTINCT a.items FROM pr a JOIN sp b ON b.item = a.item WHERE len(b.items) > len(a.items) AND list_has_all(b.items, a.items)),
m AS (SELECT items FROM s WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.items = s.items))
, pt AS (SELECT list_filter(regexp_split_to_array(regexp_replace(line, '^' || chr(65279), ''), '[ ,\t\r\n]+'), lambda x: x <> '') AS toks FROM prior_results),
pub AS (SELECT DISTINCT list_sort(list_distinct(list_transform(toks, lambda x: CAST(x AS BIGINT)))) AS items FROM pt WHERE len(toks) > 0 AND len(list_filter(toks, lambda x: NOT regexp_full_match(x, '[+-]?[0-9]+') OR TRY_CAST(x AS BIGINT) IS NULL)) = 0),
nm AS (SELECT DISTINCT a.items FROM pub a JOIN pub b ON len(b.items) > len(a.items) AND list_has_all(b.items, a.items))
SELECT array_to_string(coalesce(l.items, r.items), ' ') AS itemset,
       CASE WHEN l.items IS NULL THEN 'right_only' WHEN r.items IS NULL THEN 'left_only' ELSE 'both' END AS status,
       (r.items IS NOT NULL AND r.items IN (SELECT items FROM nm)) AS right_nonmaximal
FROM m l FULL JOIN pub r ON l.items = r.items
