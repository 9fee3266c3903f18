-- Five-bar moving average of the close over deduplicated bars.
WITH b AS (SELECT ticker, date, company_name, sector, close, volume, run_date FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date
                                 ORDER BY run_date DESC, close ASC NULLS FIRST, volume ASC NULLS FIRST,
                                          company_name ASC NULLS FIRST, sector ASC NULLS FIRST) AS rn
    FROM silver_quotes WHERE ticker IS NOT NULL) WHERE rn = 1),
w AS (SELECT ticker, date, close,
             sum(CAST(CAST(close AS DECIMAL(18, 2)) * 100 AS HUGEINT))
                 OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS c,
             count(*) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS n
      FROM b)
SELECT ticker, date, close,
       CAST(sign(c) * ((2 * abs(c) + n) // (2 * n)) AS DOUBLE) / 100 AS ma_close,
       CAST(n AS INTEGER) AS n_bars
FROM w
