WITH e AS (SELECT id, unnest(tags) AS tag FROM tag_sets),
p AS (SELECT id, list_sort(list_distinct(list(tag) FILTER (WHERE tag IS NOT NULL))) AS tags FROM e GROUP BY id)
SELECT id, tags, CAST(len(tags) AS BIGINT) AS n FROM p WHERE len(tags) > 0
