-- Watchlist entries naming a ticker without any bar.
SELECT DISTINCT list_name, ticker FROM watchlists
WHERE ticker NOT IN (SELECT ticker FROM price_bars WHERE ticker IS NOT NULL)
