-- Bars first validly delivered after the last run whose five-bar lookback holds them.
WITH clean AS (
  SELECT * FROM price_bars
  WHERE ticker IS NOT NULL AND close IS NOT NULL AND NOT isnan(close) AND close > 0 AND close < 1e16
    AND TRY_CAST(trunc(volume) AS BIGINT) IS NOT NULL),
first AS (SELECT ticker, bar_ts, min(fetched_at) AS first_fetched_at FROM clean GROUP BY ticker, bar_ts),
days AS (SELECT DISTINCT CAST(bar_ts AS DATE) AS d FROM price_bars),
cal AS (SELECT d, lead(d, 4) OVER (ORDER BY d) AS window_end FROM days)
SELECT f.ticker, f.bar_ts, f.first_fetched_at,
       CAST(date_diff('day', c.d, CAST(f.first_fetched_at AS DATE)) AS INTEGER) AS days_late
FROM first f JOIN cal c ON CAST(f.bar_ts AS DATE) = c.d
WHERE c.window_end IS NOT NULL AND CAST(f.first_fetched_at AS DATE) > c.window_end
