-- Rejected bars per ticker and cause.
WITH r AS (
  SELECT DISTINCT seq, ticker, bar_ts,
         CASE WHEN close IS NULL THEN 'null_close'
              WHEN isnan(close) THEN 'nan_close'
              WHEN close <= 0 THEN 'nonpositive_close'
              WHEN close >= 1e16 THEN 'close_too_large'
              WHEN volume IS NULL THEN 'null_volume'
              WHEN TRY_CAST(trunc(volume) AS BIGINT) IS NULL THEN 'bad_volume'
         END AS reject_reason
  FROM price_bars)
SELECT ticker, reject_reason, count(*) AS n_rows, min(bar_ts) AS first_bar, max(bar_ts) AS last_bar
FROM r WHERE reject_reason IS NOT NULL
GROUP BY ticker, reject_reason
