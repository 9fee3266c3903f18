-- First five rows of the latest snapshot in a repeatable order.
SELECT ticker, company_name, sector, date, close, volume
FROM silver_quotes
WHERE run_date = (SELECT max(run_date) FROM silver_quotes)
ORDER BY ticker NULLS FIRST, date NULLS FIRST, close NULLS FIRST, volume NULLS FIRST,
         company_name NULLS FIRST, sector NULLS FIRST
LIMIT 5
