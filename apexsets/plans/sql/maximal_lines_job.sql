WITH p AS (SELECT file, line_no, replace(regexp_replace(regexp_replace(text, '^' || chr(65279), ''), '\r$', ''), ',', ' ') AS line FROM landed_lines WHERE starts_with(file, 'landing/plain/')),
t AS (SELECT *, list_filter(regexp_split_to_array(regexp_replace(line, '^' || chr(65279), ''), '[ ,\t\r\n]+'), lambda x: x <> '') AS toks FROM p),
v AS (SELECT file, line_no, line, list_sort(list_distinct(list_transform(toks, lambda x: CAST(x AS BIGINT)))) AS items FROM t WHERE len(toks) > 0 AND len(list_filter(toks, lambda x: NOT regexp_full_match(x, '[+-]?[0-9]+') OR TRY_CAST(x AS BIGINT) IS NULL)) = 0)
, s AS (SELECT DISTINCT items FROM v),
sp AS (SELECT items, unnest(items) AS item FROM s),
ss AS (SELECT item, count(*) AS k FROM sp GROUP BY item),
pr AS (SELECT sp.items, arg_min(sp.item, (ss.k, sp.item)) AS item FROM sp JOIN ss USING (item) GROUP BY sp.items),
d AS (SELECT DISTINCT a.items FROM pr a JOIN sp b ON b.item = a.item WHERE len(b.items) > len(a.items) AND list_has_all(b.items, a.items)),
m AS (SELECT items FROM s WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.items = s.items))
SELECT DISTINCT regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS line, array_to_string(items, ' ') AS itemset FROM v WHERE items IN (SELECT items FROM m)
