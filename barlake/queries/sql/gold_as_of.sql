-- Gold over the snapshots up to the run date halfway through the zone.
WITH runs AS (SELECT run_date, row_number() OVER (ORDER BY run_date) - 1 AS i,
                     count(*) OVER () AS k
              FROM (SELECT DISTINCT run_date FROM silver_quotes)),
d AS (SELECT run_date AS d FROM runs WHERE i = k // 2),
s AS (SELECT ticker, sum(CAST(CAST(close AS DECIMAL(18, 2)) * 100 AS HUGEINT)) AS c,
             sum(CAST(volume AS HUGEINT)) AS v, count(*) AS n
      FROM silver_quotes, d WHERE run_date <= d.d GROUP BY ticker)
SELECT ticker,
       CAST(sign(c) * ((2 * abs(c) + n) // (2 * n)) AS DOUBLE) / 100 AS avg_close,
       CAST(sign(v) * ((2 * abs(v) + n) // (2 * n)) AS DOUBLE) AS avg_volume
FROM s
