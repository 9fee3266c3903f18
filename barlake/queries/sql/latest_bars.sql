-- One bar per (ticker, date) from the latest run holding it.
SELECT ticker, date, company_name, sector, close, volume, run_date FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date
                                 ORDER BY run_date DESC, close ASC NULLS FIRST, volume ASC NULLS FIRST,
                                          company_name ASC NULLS FIRST, sector ASC NULLS FIRST) AS rn
    FROM silver_quotes WHERE ticker IS NOT NULL) WHERE rn = 1
