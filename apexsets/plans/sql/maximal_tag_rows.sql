WITH e AS (SELECT id, unnest(tags) AS tag FROM tag_sets),
p AS (SELECT id, list_sort(list_distinct(list(tag) FILTER (WHERE tag IS NOT NULL))) AS items FROM e GROUP BY id),
c AS (SELECT * FROM p WHERE len(items) > 0)
, s AS (SELECT DISTINCT items FROM c),
sp AS (SELECT items, unnest(items) AS item FROM s),
ss AS (SELECT item, count(*) AS k FROM sp GROUP BY item),
pr AS (SELECT sp.items, arg_min(sp.item, (ss.k, sp.item)) AS item FROM sp JOIN ss USING (item) GROUP BY sp.items),
d AS (SELECT DISTINCT a.items FROM pr a JOIN sp b ON b.item = a.item WHERE len(b.items) > len(a.items) AND list_has_all(b.items, a.items)),
m AS (SELECT items FROM s WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.items = s.items))
SELECT id, CAST(len(items) AS BIGINT) AS n FROM c WHERE items IN (SELECT items FROM m)
