-- The latest snapshot with its date as a midnight timestamp.
SELECT ticker, company_name, sector, CAST(CAST(date AS DATE) AS TIMESTAMP) AS date, close, volume
FROM silver_quotes WHERE run_date = (SELECT max(run_date) FROM silver_quotes)
