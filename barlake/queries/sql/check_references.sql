-- Facts and events pointing at a dimension row that does not exist.
SELECT 'price_facts' AS source, ticker AS ref_key, count(*) AS n_rows
FROM price_facts
WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM stock_dim WHERE ticker IS NOT NULL)
GROUP BY ticker
UNION ALL
SELECT 'user_events', CAST(user_id AS VARCHAR), count(DISTINCT seq)
FROM user_events
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM user_dim WHERE user_id IS NOT NULL)
GROUP BY user_id
