SELECT k.feed_key, coalesce(a.newspaper, k.feed_key) AS newspaper, a.newspaper IS NOT NULL AS aliased
FROM (SELECT DISTINCT feed_key FROM feed_payloads) k LEFT JOIN feed_aliases a USING (feed_key)
