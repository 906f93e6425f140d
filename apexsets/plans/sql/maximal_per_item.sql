-- uses: feed
SELECT unnest(items) AS item, itemset, n FROM maxi
