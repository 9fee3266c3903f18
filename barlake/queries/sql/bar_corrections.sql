-- Bars re-delivered with a different cleaned close.
WITH clean AS (
  SELECT seq, ticker, bar_ts, CAST(printf('%.2f', close) AS DOUBLE) AS close FROM price_bars
  WHERE ticker IS NOT NULL AND close IS NOT NULL AND NOT isnan(close) AND close > 0 AND close < 1e16
    AND TRY_CAST(trunc(volume) AS BIGINT) IS NOT NULL)
SELECT ticker, bar_ts,
       arg_min(close, seq) AS kept_close, arg_max(close, seq) AS latest_close,
       count(DISTINCT seq) AS n_versions
FROM clean GROUP BY ticker, bar_ts
HAVING count(DISTINCT close) > 1
