SELECT feed_key, 'payloads_only' AS side, count(*)::BIGINT AS payloads FROM feed_payloads
WHERE feed_key NOT IN (SELECT feed_key FROM feed_aliases) GROUP BY feed_key
UNION ALL
SELECT DISTINCT feed_key, 'registry_only', 0::BIGINT FROM feed_aliases
WHERE feed_key NOT IN (SELECT feed_key FROM feed_payloads)
