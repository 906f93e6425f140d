-- uses: feed
SELECT (SELECT count(*) FROM cbx) AS n_input, (SELECT count(DISTINCT itemset) FROM cbx) AS n_distinct,
       (SELECT count(*) FROM maxi) AS n_sets, (SELECT count(*) FROM mlines) AS n_lines, (SELECT count(*) FROM mrows) AS n_rows
