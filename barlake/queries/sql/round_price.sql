-- Valid closes rounded to cents from the exact binary value (printf rounds it exactly).
SELECT DISTINCT seq, close, CAST(printf('%.2f', close) AS DOUBLE) AS close_2dp
FROM price_bars
WHERE close IS NOT NULL AND NOT isnan(close) AND close > 0 AND close < 1e16
