-- uses: feed
SELECT items, itemset, n FROM maxi
