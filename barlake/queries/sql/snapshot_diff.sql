-- Bars added, dropped or changed between the two latest snapshots.
WITH runs AS (SELECT DISTINCT run_date FROM silver_quotes ORDER BY run_date DESC LIMIT 2),
d AS (SELECT min(run_date) AS d1, max(run_date) AS d2 FROM runs),
o AS (SELECT ticker, date, arg_min(volume, (close, volume)) AS v, min(close) AS c
      FROM silver_quotes, d WHERE run_date = d1 AND ticker IS NOT NULL GROUP BY ticker, date),
n AS (SELECT ticker, date, arg_min(volume, (close, volume)) AS v, min(close) AS c
      FROM silver_quotes, d WHERE run_date = d2 AND ticker IS NOT NULL GROUP BY ticker, date)
SELECT coalesce(o.ticker, n.ticker) AS ticker, coalesce(o.date, n.date) AS date,
       CASE WHEN n.ticker IS NULL THEN 'dropped' WHEN o.ticker IS NULL THEN 'added' ELSE 'changed' END AS change,
       o.c AS old_close, n.c AS new_close, o.v AS old_volume, n.v AS new_volume
FROM o FULL OUTER JOIN n ON o.ticker = n.ticker AND o.date = n.date
WHERE o.ticker IS NULL OR n.ticker IS NULL OR o.c IS DISTINCT FROM n.c OR o.v IS DISTINCT FROM n.v
