-- Exact per-ticker means over deduplicated bars, rounded half away from zero.
WITH b AS (SELECT ticker, date, company_name, sector, close, volume, run_date FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date
                                 ORDER BY run_date DESC, close ASC NULLS FIRST, volume ASC NULLS FIRST,
                                          company_name ASC NULLS FIRST, sector ASC NULLS FIRST) AS rn
    FROM silver_quotes WHERE ticker IS NOT NULL) WHERE rn = 1),
s AS (SELECT ticker, sum(CAST(CAST(close AS DECIMAL(18, 2)) * 100 AS HUGEINT)) AS c,
             sum(CAST(volume AS HUGEINT)) AS v, count(*) AS n
      FROM b GROUP BY ticker)
SELECT ticker,
       CAST(sign(c) * ((2 * abs(c) + n) // (2 * n)) AS DOUBLE) / 100 AS avg_close,
       CAST(sign(v) * ((2 * abs(v) + n) // (2 * n)) AS DOUBLE) AS avg_volume,
       n AS n_bars
FROM s
