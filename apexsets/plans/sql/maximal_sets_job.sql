WITH p AS (SELECT file, line_no, replace(regexp_replace(regexp_replace(text, '^' || chr(65279), ''), '\r$', ''), ',', ' ') AS line FROM landed_lines WHERE starts_with(file, 'landing/plain/')),
t AS (SELECT *, list_filter(regexp_split_to_array(regexp_replace(line, '^' || chr(65279), ''), '[ ,\t\r\n]+'), lambda x: x <> '') AS toks FROM p),
v AS (SELECT file, line_no, line, list_sort(list_distinct(list_transform(toks, lambda x: CAST(x AS BIGINT)))) AS items FROM t WHERE len(toks) > 0 AND len(list_filter(toks, lambda x: NOT regexp_full_match(x, '[+-]?[0-9]+') OR TRY_CAST(x AS BIGINT) IS NULL)) = 0), g AS (SELECT DISTINCT 1 AS k, items FROM v),
gp AS (SELECT k, items, unnest(items) AS item FROM g),
gs AS (SELECT k, item, count(*) AS s FROM gp GROUP BY k, item),
gpr AS (SELECT gp.k, gp.items, arg_min(gp.item, (gs.s, gp.item)) AS item FROM gp JOIN gs ON gs.k IS NOT DISTINCT FROM gp.k AND gs.item = gp.item GROUP BY gp.k, gp.items),
gd AS (SELECT DISTINCT a.k, a.items FROM gpr a JOIN gp b ON b.k IS NOT DISTINCT FROM a.k AND b.item = a.item
       WHERE len(b.items) > len(a.items) AND list_has_all(b.items, a.items)),
gm AS (SELECT g.k, g.items FROM g WHERE NOT EXISTS (SELECT 1 FROM gd WHERE gd.k IS NOT DISTINCT FROM g.k AND gd.items = g.items))
SELECT array_to_string(items, ' ') AS itemset, CAST(len(items) AS BIGINT) AS n FROM gm
