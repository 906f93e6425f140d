WITH texts AS (SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text FROM documents),
split AS (SELECT *, list_filter(regexp_split_to_array(text, '[\x20\x09-\x0D]+'), lambda w: w <> '') AS words FROM texts),
firsts AS (SELECT text, min(doc_id) AS first_id FROM texts GROUP BY text),
failed AS (
  SELECT doc_id, part, [len(words) < 200, 100 * len(list_distinct(words)) < 50 * len(words),
    100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 3 * length(text), regexp_matches(text, '[#$%&*|]'), first_id < doc_id] AS fails
  FROM split JOIN firsts USING (text)),
marked AS (SELECT failed.*, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic FROM failed LEFT JOIN labels USING (doc_id)),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
orders AS (
  SELECT a.x || b.x || c.x || d.x || e.x AS filter_order FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5),
replayed AS (
  SELECT part, filter_order, good, toxic, fails,
    list_position(list_transform(string_split(filter_order, ''), lambda x: fails[ascii(x) - 64]), true) AS removed_at
  FROM (SELECT part, good, toxic, fails FROM marked), orders),
steps AS (
  SELECT part, filter_order, step, substr(filter_order, step, 1) AS letter,
    count(*) FILTER (removed_at IS NULL OR removed_at = 0 OR removed_at > step) AS kept,
    count(*) FILTER (removed_at = step) AS removed,
    count(*) FILTER (fails[ascii(substr(filter_order, step, 1)) - 64] AND removed_at < step) AS redundant,
    count(*) FILTER (fails[ascii(substr(filter_order, step, 1)) - 64] AND len(list_filter(fails, lambda f: f)) = 1) AS unique_fails,
    count(*) FILTER (removed_at = step AND good) AS good_lost,
    count(*) FILTER (removed_at = step AND toxic) AS toxic_lost
  FROM replayed, (SELECT unnest([1, 2, 3, 4, 5]) AS step) GROUP BY ALL)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
  (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM steps
