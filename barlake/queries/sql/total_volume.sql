-- Total shares per ticker over deduplicated bars.
WITH b AS (SELECT ticker, date, company_name, sector, close, volume, run_date FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date
                                 ORDER BY run_date DESC, close ASC NULLS FIRST, volume ASC NULLS FIRST,
                                          company_name ASC NULLS FIRST, sector ASC NULLS FIRST) AS rn
    FROM silver_quotes WHERE ticker IS NOT NULL) WHERE rn = 1)
SELECT ticker, CAST(sum(volume) AS BIGINT) AS total_volume, count(*) AS n_bars,
       min(date) AS first_date, max(date) AS last_date
FROM b GROUP BY ticker
