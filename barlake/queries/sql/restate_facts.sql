-- Stored price facts that differ from the largest-seq valid delivery of their ticker and date.
WITH latest AS (
  SELECT ticker, CAST(bar_ts AS DATE) AS price_date,
         arg_max(CAST(printf('%.2f', close) AS DOUBLE), seq) AS close,
         arg_max(TRY_CAST(trunc(volume) AS BIGINT), seq) AS volume
  FROM price_bars
  WHERE ticker IS NOT NULL AND close > 0 AND close < 1e16 AND NOT isnan(close)
    AND TRY_CAST(trunc(volume) AS BIGINT) IS NOT NULL
  GROUP BY ALL)
SELECT f.fact_id, f.ticker, f.price_date, f.close_price, l.close, f.volume, l.volume
FROM price_facts f JOIN latest l USING (ticker, price_date)
WHERE f.close_price <> l.close OR f.volume <> l.volume
