WITH
dfeed AS (SELECT DISTINCT id, line, user_id, channel, event_ts, ingest_ts FROM basket_feed),
ver AS (SELECT id, count(*) AS versions FROM (SELECT DISTINCT id, ingest_ts, line FROM basket_feed) GROUP BY id),
cur AS (
  SELECT f.id, f.line, f.user_id, f.channel, f.event_ts, f.ingest_ts, CAST(v.versions AS BIGINT) AS versions
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingest_ts DESC, line DESC NULLS LAST,
                                     user_id DESC NULLS LAST, channel DESC NULLS LAST, event_ts DESC) AS rn
        FROM dfeed) f
  JOIN ver v USING (id) WHERE rn = 1),
tok AS (SELECT *, list_filter(regexp_split_to_array(regexp_replace(line, '^' || chr(65279), ''), '[ ,\t\r\n]+'),
                              lambda x: x <> '') AS toks FROM cur),
cbx0 AS (
  SELECT id, line, user_id, channel, event_ts, CAST(timezone('UTC', event_ts) AS DATE) AS event_date,
         list_sort(list_distinct(list_transform(toks, lambda x: CAST(x AS BIGINT)))) AS items
  FROM tok
  WHERE line IS NOT NULL AND len(toks) > 0
    AND len(list_filter(toks, lambda x: NOT regexp_full_match(x, '[+-]?[0-9]+') OR TRY_CAST(x AS BIGINT) IS NULL)) = 0),
cbx AS (SELECT *, CAST(len(items) AS BIGINT) AS n, array_to_string(items, ' ') AS itemset FROM cbx0),
sets AS (SELECT DISTINCT items FROM cbx),
post AS (SELECT items, unnest(items) AS item FROM sets),
sup AS (SELECT item, count(*) AS s FROM post GROUP BY item),
probe AS (SELECT post.items, arg_min(post.item, (sup.s, post.item)) AS item FROM post JOIN sup USING (item) GROUP BY post.items),
pairs AS (SELECT a.items AS sub_items, b.items AS super_items FROM probe a JOIN post b ON b.item = a.item
          WHERE len(b.items) > len(a.items) AND list_has_all(b.items, a.items)),
maxi AS (SELECT items, array_to_string(items, ' ') AS itemset, CAST(len(items) AS BIGINT) AS n
         FROM sets WHERE items NOT IN (SELECT sub_items FROM pairs)),
mrows AS (SELECT * FROM cbx WHERE itemset IN (SELECT itemset FROM maxi)),
mlines AS (SELECT DISTINCT regexp_replace(replace(regexp_replace(line, '^' || chr(65279), ''), ',', ' '), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS line, itemset FROM mrows)
