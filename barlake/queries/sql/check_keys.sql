-- Key violations that would block a star load.
SELECT * FROM (
  SELECT 'stock_dim' AS target, 'null_key' AS violation, count(DISTINCT seq) AS n_rows
  FROM price_bars WHERE ticker IS NULL AND close IS NOT NULL AND NOT isnan(close) AND close > 0 AND close < 1e16 AND TRY_CAST(trunc(volume) AS BIGINT) IS NOT NULL
  UNION ALL
  SELECT 'user_dim', 'null_key', count(DISTINCT seq) FROM user_events WHERE user_id IS NULL
  UNION ALL
  SELECT 'stock_dim', 'duplicate_key', coalesce(sum(c), 0)
  FROM (SELECT count(*) AS c FROM stock_dim GROUP BY ticker HAVING count(*) > 1)
  UNION ALL
  SELECT 'price_facts', 'duplicate_key', coalesce(sum(c), 0)
  FROM (SELECT count(*) AS c FROM price_facts GROUP BY ticker, price_date HAVING count(*) > 1)
  UNION ALL
  SELECT 'user_dim', 'duplicate_key', coalesce(sum(c), 0)
  FROM (SELECT count(*) AS c FROM user_dim GROUP BY user_id HAVING count(*) > 1))
WHERE n_rows > 0
