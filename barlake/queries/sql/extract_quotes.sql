-- Raw quotes of the first watchlist's trailing bars as of the last trading day.
WITH days AS (SELECT DISTINCT CAST(bar_ts AS DATE) AS d FROM price_bars),
     p AS (SELECT max(d) AS rd FROM days),
     win AS (SELECT d FROM days ORDER BY d DESC LIMIT 5),
     listed AS (SELECT DISTINCT ticker FROM watchlists
                WHERE list_name = (SELECT min(list_name) FROM watchlists)),
     r AS (SELECT b.*, row_number() OVER (PARTITION BY b.ticker, b.bar_ts ORDER BY b.seq DESC) AS rn
           FROM price_bars b, p
           WHERE b.ticker IN (SELECT ticker FROM listed) AND CAST(b.bar_ts AS DATE) IN (SELECT d FROM win)
             AND b.fetched_at < CAST(p.rd + 1 AS TIMESTAMP))
SELECT r.seq, r.ticker,
       CASE WHEN i.ticker IS NULL THEN 'Unknown' ELSE i.company_name END AS company_name,
       CASE WHEN i.ticker IS NULL THEN 'Unknown' ELSE i.sector END AS sector,
       strftime(r.bar_ts, '%Y-%m-%d') AS date, r.close, r.volume
FROM r LEFT JOIN instruments i ON r.ticker = i.ticker
WHERE rn = 1
