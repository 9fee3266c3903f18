-- Exact per-ticker means over the stored price facts.
WITH s AS (SELECT ticker, sum(CAST(CAST(close_price AS DECIMAL(18, 2)) * 100 AS HUGEINT)) AS c,
                  sum(CAST(volume AS HUGEINT)) AS v, count(*) AS n
           FROM price_facts GROUP BY ticker)
SELECT ticker,
       CAST(sign(c) * ((2 * abs(c) + n) // (2 * n)) AS DOUBLE) / 100 AS avg_close,
       CAST(sign(v) * ((2 * abs(v) + n) // (2 * n)) AS DOUBLE) AS avg_volume,
       n AS n_facts
FROM s
