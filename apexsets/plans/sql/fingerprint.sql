-- uses: feed
, d AS (SELECT DISTINCT itemset FROM cbx)
SELECT itemset, CAST(((list_reduce(list_transform(string_split(itemset, ''), lambda ch: CAST(ascii(ch) AS BIGINT)),
        lambda h, ch: (h * 31 + ch) % 4294967296, 0) + 2147483648) % 4294967296 - 2147483648) AS INTEGER) AS fingerprint FROM d
