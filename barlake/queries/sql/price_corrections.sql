-- Bars whose close differs between snapshots.
SELECT ticker, date, count(DISTINCT run_date) AS n_runs, min(close) AS min_close, max(close) AS max_close,
       min(run_date) AS first_run, max(run_date) AS last_run
FROM silver_quotes WHERE ticker IS NOT NULL
GROUP BY ticker, date
HAVING count(DISTINCT close) > 1
