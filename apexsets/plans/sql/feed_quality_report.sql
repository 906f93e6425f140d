WITH f AS (SELECT *, CAST(timezone('UTC', event_ts) AS DATE) AS event_date FROM basket_feed),
d AS (SELECT DISTINCT * FROM f),
dt AS (SELECT *, list_filter(regexp_split_to_array(regexp_replace(line, '^' || chr(65279), ''), '[ ,\t\r\n]+'), lambda x: x <> '') AS toks FROM d),
tot AS (SELECT event_date, count(*) AS rows FROM f GROUP BY 1),
agg AS (SELECT event_date, count(*) AS distinct_rows, count(DISTINCT id) AS ids,
               count(*) FILTER (WHERE line IS NULL) AS null_lines,
               count(*) FILTER (WHERE line IS NOT NULL AND len(toks) = 0) AS empty_lines,
               count(*) FILTER (WHERE line IS NOT NULL AND len(toks) > 0 AND len(list_filter(toks, lambda x: NOT regexp_full_match(x, '[+-]?[0-9]+') OR TRY_CAST(x AS BIGINT) IS NULL)) > 0) AS invalid_lines,
               count(*) FILTER (WHERE epoch_us(ingest_ts) - epoch_us(event_ts) > 3600000000) AS late_rows FROM dt GROUP BY 1),
cor AS (SELECT event_date, count(*) FILTER (WHERE k >= 2) AS corrected_ids FROM
        (SELECT event_date, id, count(DISTINCT coalesce(line, chr(1) || 'null')) AS k FROM d GROUP BY 1, 2) GROUP BY 1)
SELECT tot.event_date, rows, distinct_rows, rows - distinct_rows AS redelivered, ids, corrected_ids, null_lines, empty_lines, invalid_lines, late_rows
FROM tot JOIN agg USING (event_date) JOIN cor USING (event_date)
