-- uses: feed
, q AS (SELECT DISTINCT id, ingest_ts, line FROM basket_feed),
qt AS (SELECT *, list_filter(regexp_split_to_array(regexp_replace(line, '^' || chr(65279), ''), '[ ,\t\r\n]+'), lambda x: x <> '') AS toks FROM q)
SELECT id, ingest_ts, line,
       CASE WHEN line IS NULL THEN 'null' WHEN len(toks) = 0 THEN 'empty' ELSE 'invalid' END AS reason
FROM qt
WHERE line IS NULL OR len(toks) = 0
   OR len(list_filter(toks, lambda x: NOT regexp_full_match(x, '[+-]?[0-9]+') OR TRY_CAST(x AS BIGINT) IS NULL)) > 0
