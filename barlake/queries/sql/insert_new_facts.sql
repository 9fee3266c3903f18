-- price_facts plus each unseen (ticker, date) of the cleaned bars, first delivery by seq.
WITH c AS (
  SELECT seq, ticker, CAST(bar_ts AS DATE) AS price_date,
         CAST(printf('%.2f', close) AS DOUBLE) AS close_price,
         TRY_CAST(trunc(volume) AS BIGINT) AS volume
  FROM price_bars WHERE ticker IS NOT NULL AND close IS NOT NULL AND NOT isnan(close) AND close > 0 AND close < 1e16 AND TRY_CAST(trunc(volume) AS BIGINT) IS NOT NULL),
f AS (SELECT *, row_number() OVER (PARTITION BY ticker, price_date ORDER BY seq) AS rn FROM c),
n AS (SELECT f.* FROM f LEFT JOIN price_facts p ON f.ticker = p.ticker AND f.price_date = p.price_date
      WHERE rn = 1 AND p.ticker IS NULL)
SELECT fact_id, ticker, price_date, close_price, volume FROM price_facts
UNION ALL
SELECT (SELECT coalesce(max(fact_id), 0) FROM price_facts) + row_number() OVER (ORDER BY seq) AS fact_id,
       ticker, price_date, close_price, volume
FROM n
