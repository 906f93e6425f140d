WITH c AS (SELECT file, line_no, regexp_replace(regexp_replace(text, '^' || chr(65279), ''), '\r$', '') AS t FROM landed_lines WHERE starts_with(file, 'landing/keyed/')),
s AS (SELECT file, line_no, t, strpos(t, ',') > 0 AS found,
             CASE WHEN strpos(t, ',') > 0 THEN regexp_replace(substr(t, 1, strpos(t, ',') - 1), '^ +| +$', '', 'g') END AS head,
             CASE WHEN strpos(t, ',') > 0 THEN substr(t, strpos(t, ',') + 1) END AS line FROM c),
k AS (SELECT *, CASE WHEN regexp_full_match(head, '[+-]?[0-9]+') THEN TRY_CAST(head AS BIGINT) END AS id,
             list_filter(regexp_split_to_array(regexp_replace(line, '^' || chr(65279), ''), '[ ,\t\r\n]+'), lambda x: x <> '') AS toks FROM s)
SELECT file, line_no, id, line,
       CASE WHEN t = '' THEN 'blank'
            WHEN NOT found OR id IS NULL OR (len(toks) > 0 AND len(list_filter(toks, lambda x: NOT regexp_full_match(x, '[+-]?[0-9]+') OR TRY_CAST(x AS BIGINT) IS NULL)) > 0) THEN 'malformed'
            WHEN len(toks) = 0 THEN 'empty' ELSE 'valid' END AS status
FROM k
