-- Snapshots within two weeks either side of the middle of the zone's span.
WITH span AS (SELECT min(run_date) AS lo, max(run_date) AS hi FROM silver_quotes),
mid AS (SELECT lo + CAST((hi - lo) // 2 AS INTEGER) AS m FROM span)
SELECT run_date, ticker, company_name, sector, date, close, volume
FROM silver_quotes, mid
WHERE run_date BETWEEN m - 14 AND m + 14
