WITH p AS (SELECT file, line_no, replace(regexp_replace(regexp_replace(text, '^' || chr(65279), ''), '\r$', ''), ',', ' ') AS line FROM landed_lines WHERE starts_with(file, 'landing/plain/')),
t AS (SELECT *, list_filter(regexp_split_to_array(regexp_replace(line, '^' || chr(65279), ''), '[ ,\t\r\n]+'), lambda x: x <> '') AS toks FROM p)
SELECT file, line_no, line, CASE WHEN len(toks) = 0 THEN 'empty' WHEN len(list_filter(toks, lambda x: NOT regexp_full_match(x, '[+-]?[0-9]+') OR TRY_CAST(x AS BIGINT) IS NULL)) > 0 THEN 'invalid' ELSE 'valid' END AS status FROM t
