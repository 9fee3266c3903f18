-- Latest delivery of each bar on the five latest trading days, as of the last trading day.
WITH days AS (SELECT DISTINCT CAST(bar_ts AS DATE) AS d FROM price_bars),
     p AS (SELECT max(d) AS rd FROM days),
     win AS (SELECT d FROM days ORDER BY d DESC LIMIT 5),
     r AS (SELECT b.*, row_number() OVER (PARTITION BY b.ticker, b.bar_ts ORDER BY b.seq DESC) AS rn
           FROM price_bars b, p
           WHERE b.ticker IS NOT NULL AND CAST(b.bar_ts AS DATE) IN (SELECT d FROM win)
             AND b.fetched_at < CAST(p.rd + 1 AS TIMESTAMP))
SELECT seq, ticker, bar_ts, open, high, low, close, volume, dividends, stock_splits, fetched_at
FROM r WHERE rn = 1
