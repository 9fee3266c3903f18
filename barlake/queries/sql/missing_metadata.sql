-- Bar tickers with no instrument row of exactly that text.
SELECT ticker, count(DISTINCT seq) AS n_bars,
       min(CAST(bar_ts AS DATE)) AS first_bar, max(CAST(bar_ts AS DATE)) AS last_bar
FROM price_bars
WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM instruments WHERE ticker IS NOT NULL)
GROUP BY ticker
