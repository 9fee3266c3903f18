-- Weekdays between the first and last run without a snapshot.
WITH span AS (SELECT min(run_date) AS lo, max(run_date) AS hi FROM silver_quotes),
cal AS (SELECT CAST(g.d AS DATE) AS run_date FROM span, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) AS g(d))
SELECT run_date FROM cal
WHERE isodow(run_date) <= 5 AND run_date NOT IN (SELECT run_date FROM silver_quotes)
