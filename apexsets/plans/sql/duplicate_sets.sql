-- uses: feed
SELECT itemset, count(*) AS n_baskets,
       count(DISTINCT regexp_replace(replace(regexp_replace(line, '^' || chr(65279), ''), ',', ' '), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS n_spellings,
       min(id) AS min_id
FROM cbx GROUP BY itemset HAVING count(*) >= 2
