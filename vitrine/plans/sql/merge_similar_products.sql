-- Catalog products merged into another whose name differs by one typing error or by word order.
WITH RECURSIVE names AS (
    SELECT product_id, list_sort(list_filter(string_split_regex(lower(name), '[\s\p{Z}\x1C-\x1F]+'), lambda w: w <> '')) AS words
    FROM product_catalog WHERE name IS NOT NULL
), split AS (
    SELECT product_id, words[i] AS word, words[:i - 1] || words[i + 1:] AS others
    FROM (SELECT *, unnest(range(1, len(words) + 1)) AS i FROM names)
), links AS (
    SELECT DISTINCT a.product_id AS a, b.product_id AS b
    FROM split a JOIN split b ON a.others = b.others AND a.product_id <> b.product_id
    WHERE a.word = b.word OR (damerau_levenshtein(a.word, b.word) = 1 AND least(length(a.word), length(b.word)) >= 5
                              AND NOT regexp_matches(a.word || b.word, '\p{Nd}'))
), reach AS (
    SELECT a, b FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a
), merged AS (
    SELECT a AS product_id, min(b) AS kept_id FROM reach GROUP BY a HAVING min(b) < a
)
SELECT product_id, kept_id,
       (SELECT count(*) FROM order_lines r WHERE r.product_id = merged.product_id) AS order_lines,
       (SELECT count(*) FROM price_updates r WHERE r.product_id = merged.product_id) AS price_updates,
       (SELECT count(*) FROM line_sellers r WHERE r.product_id = merged.product_id) AS line_sellers
FROM merged
