-- Bars with a usable close: non-null, not NaN, positive, below 1e16.
SELECT *
FROM price_bars
WHERE close IS NOT NULL AND NOT isnan(close) AND close > 0 AND close < 1e16
