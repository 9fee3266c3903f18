-- The latest snapshot, doubled rows kept.
SELECT run_date, ticker, company_name, sector, date, close, volume
FROM silver_quotes WHERE run_date = (SELECT max(run_date) FROM silver_quotes)
