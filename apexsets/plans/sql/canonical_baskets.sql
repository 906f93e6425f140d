-- uses: feed
SELECT id, items, n, itemset FROM cbx
