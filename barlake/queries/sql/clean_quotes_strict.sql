-- Strict cleaner: valid close and whole-number volume required.
SELECT seq, ticker, bar_ts, open, high, low,
       CAST(printf('%.2f', close) AS DOUBLE) AS close,
       TRY_CAST(trunc(volume) AS BIGINT) AS volume,
       dividends, stock_splits, fetched_at
FROM price_bars
WHERE close IS NOT NULL AND NOT isnan(close) AND close > 0 AND close < 1e16
  AND TRY_CAST(trunc(volume) AS BIGINT) IS NOT NULL
