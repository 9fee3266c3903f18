-- Bars the strict cleaner drops, with the first failing rule.
SELECT DISTINCT seq, ticker, bar_ts, reason AS reject_reason
FROM (
  SELECT *,
         CASE WHEN close IS NULL THEN 'null_close'
              WHEN isnan(close) THEN 'nan_close'
              WHEN close <= 0 THEN 'nonpositive_close'
              WHEN close >= 1e16 THEN 'close_too_large'
              WHEN volume IS NULL THEN 'null_volume'
              WHEN TRY_CAST(trunc(volume) AS BIGINT) IS NULL THEN 'bad_volume'
         END AS reason
  FROM price_bars)
WHERE reason IS NOT NULL
