WITH c AS (SELECT file, line_no, regexp_replace(regexp_replace(text, '^' || chr(65279), ''), '\r$', '') AS t FROM landed_lines WHERE starts_with(file, 'landing/tab/')),
s0 AS (SELECT file, line_no, regexp_replace(substr(t, 1, strpos(t, chr(9)) - 1), '^ +| +$', '', 'g') AS head, replace(substr(t, strpos(t, chr(9)) + 1), ',', ' ') AS line FROM c WHERE strpos(t, chr(9)) > 0),
k AS (SELECT *, CASE WHEN regexp_full_match(head, '[+-]?[0-9]+') THEN TRY_CAST(head AS BIGINT) END AS id, list_filter(regexp_split_to_array(regexp_replace(line, '^' || chr(65279), ''), '[ ,\t\r\n]+'), lambda x: x <> '') AS toks FROM s0),
v AS (SELECT file, line_no, id, array_to_string(toks, ' ') AS line, list_sort(list_distinct(list_transform(toks, lambda x: CAST(x AS BIGINT)))) AS items FROM k WHERE id IS NOT NULL AND len(toks) > 0 AND len(list_filter(toks, lambda x: NOT regexp_full_match(x, '[+-]?[0-9]+') OR TRY_CAST(x AS BIGINT) IS NULL)) = 0)
SELECT file, line_no, id, line FROM v
