WITH e AS (SELECT DISTINCT id, tag FROM (SELECT id, unnest(tags) AS tag FROM tag_sets) WHERE tag IS NOT NULL),
d AS (SELECT tag, row_number() OVER (ORDER BY tag) AS code FROM (SELECT DISTINCT tag FROM e))
SELECT id, string_agg(CAST(code AS VARCHAR), ' ' ORDER BY code) AS line FROM e JOIN d USING (tag) GROUP BY id
