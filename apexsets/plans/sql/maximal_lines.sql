-- uses: feed
SELECT line, itemset FROM mlines
