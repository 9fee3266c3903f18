-- Rows per snapshot.
SELECT run_date, count(*) AS n_rows FROM silver_quotes GROUP BY run_date
