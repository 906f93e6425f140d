WITH p AS (SELECT file, line_no, replace(regexp_replace(regexp_replace(text, '^' || chr(65279), ''), '\r$', ''), ',', ' ') AS line FROM landed_lines WHERE starts_with(file, 'landing/plain/')),
t AS (SELECT *, list_filter(regexp_split_to_array(regexp_replace(line, '^' || chr(65279), ''), '[ ,\t\r\n]+'), lambda x: x <> '') AS toks FROM p),
v AS (SELECT file, line_no, line, list_sort(list_distinct(list_transform(toks, lambda x: CAST(x AS BIGINT)))) AS items FROM t WHERE len(toks) > 0 AND len(list_filter(toks, lambda x: NOT regexp_full_match(x, '[+-]?[0-9]+') OR TRY_CAST(x AS BIGINT) IS NULL)) = 0)
SELECT DISTINCT line FROM v
