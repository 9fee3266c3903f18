-- price_facts after daily runs of the first watchlist on the last five trading days, in order.
WITH days AS (SELECT DISTINCT CAST(bar_ts AS DATE) AS d FROM price_bars),
runs AS (SELECT d AS run FROM days ORDER BY d DESC LIMIT 5),
win AS (SELECT run, d FROM (
          SELECT r.run, t.d, row_number() OVER (PARTITION BY r.run ORDER BY t.d DESC) AS k
          FROM runs r JOIN days t ON t.d <= r.run) WHERE k <= 5),
listed AS (SELECT DISTINCT ticker FROM watchlists
           WHERE list_name = (SELECT min(list_name) FROM watchlists)),
cand AS (SELECT w.run, b.*,
                row_number() OVER (PARTITION BY w.run, b.ticker, b.bar_ts ORDER BY b.seq DESC) AS rn
         FROM win w JOIN price_bars b ON CAST(b.bar_ts AS DATE) = w.d
         WHERE b.ticker IN (SELECT ticker FROM listed) AND b.fetched_at < CAST(w.run + 1 AS TIMESTAMP)),
batch AS (SELECT run, seq, ticker, CAST(bar_ts AS DATE) AS price_date,
                 CAST(printf('%.2f', close) AS DOUBLE) AS close_price,
                 TRY_CAST(trunc(volume) AS BIGINT) AS volume
          FROM cand
          WHERE rn = 1 AND close IS NOT NULL AND NOT isnan(close) AND close > 0 AND close < 1e16
            AND TRY_CAST(trunc(volume) AS BIGINT) IS NOT NULL),
firsts AS (SELECT * FROM (
             SELECT *, row_number() OVER (PARTITION BY ticker, price_date ORDER BY run) AS k FROM batch)
           WHERE k = 1),
new AS (SELECT f.* FROM firsts f LEFT JOIN price_facts p
        ON f.ticker = p.ticker AND f.price_date = p.price_date WHERE p.ticker IS NULL)
SELECT fact_id, ticker, price_date, close_price, volume FROM price_facts
UNION ALL
SELECT (SELECT coalesce(max(fact_id), 0) FROM price_facts) + row_number() OVER (ORDER BY run, seq),
       ticker, price_date, close_price, volume
FROM new
