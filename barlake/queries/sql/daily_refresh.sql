-- Gold over the zone after the last trading day's snapshot replaces that date's rows.
WITH days AS (SELECT DISTINCT CAST(bar_ts AS DATE) AS d FROM price_bars),
p AS (SELECT max(d) AS rd FROM days),
win AS (SELECT d FROM days ORDER BY d DESC LIMIT 5),
listed AS (SELECT DISTINCT ticker FROM watchlists
           WHERE list_name = (SELECT min(list_name) FROM watchlists)),
r AS (SELECT b.*, row_number() OVER (PARTITION BY b.ticker, b.bar_ts ORDER BY b.seq DESC) AS rn
      FROM price_bars b, p
      WHERE b.ticker IN (SELECT ticker FROM listed) AND CAST(b.bar_ts AS DATE) IN (SELECT d FROM win)
        AND b.fetched_at < CAST(p.rd + 1 AS TIMESTAMP)),
batch AS (
  SELECT p.rd AS run_date, r.ticker,
         CASE WHEN i.ticker IS NULL THEN 'Unknown' ELSE i.company_name END AS company_name,
         CASE WHEN i.ticker IS NULL THEN 'Unknown' ELSE i.sector END AS sector,
         strftime(r.bar_ts, '%Y-%m-%d') AS date,
         CAST(printf('%.2f', r.close) AS DOUBLE) AS close,
         TRY_CAST(trunc(r.volume) AS BIGINT) AS volume
  FROM r LEFT JOIN instruments i ON r.ticker = i.ticker, p
  WHERE rn = 1 AND r.close IS NOT NULL AND NOT isnan(r.close) AND r.close > 0 AND r.close < 1e16
    AND TRY_CAST(trunc(r.volume) AS BIGINT) IS NOT NULL),
zone AS (SELECT run_date, ticker, company_name, sector, date, close, volume
         FROM silver_quotes WHERE run_date <> (SELECT rd FROM p)
         UNION ALL SELECT * FROM batch),
s AS (SELECT ticker, sum(CAST(CAST(close AS DECIMAL(18, 2)) * 100 AS HUGEINT)) AS c,
             sum(CAST(volume AS HUGEINT)) AS v, count(*) AS n
      FROM zone GROUP BY ticker)
SELECT ticker,
       CAST(sign(c) * ((2 * abs(c) + n) // (2 * n)) AS DOUBLE) / 100 AS avg_close,
       CAST(sign(v) * ((2 * abs(v) + n) // (2 * n)) AS DOUBLE) AS avg_volume
FROM s
