-- uses: feed
, b0 AS (SELECT bundle_id, name, line, list_filter(regexp_split_to_array(regexp_replace(line, '^' || chr(65279), ''), '[ ,\t\r\n]+'), lambda x: x <> '') AS toks FROM bundles),
bs AS (SELECT bundle_id, list_sort(list_distinct(list_transform(toks, lambda x: CAST(x AS BIGINT)))) AS items FROM b0 WHERE line IS NOT NULL AND len(toks) > 0 AND len(list_filter(toks, lambda x: NOT regexp_full_match(x, '[+-]?[0-9]+') OR TRY_CAST(x AS BIGINT) IS NULL)) = 0),
bb AS (SELECT bs.bundle_id, r.id FROM bs JOIN cbx r ON list_contains(r.items, bs.items[1]) AND list_has_all(r.items, bs.items))
SELECT bundle_id, id FROM bb
