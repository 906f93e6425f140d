-- uses: feed
SELECT id, line, itemset FROM mrows
