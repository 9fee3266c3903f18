-- Bars of the tickers of the first watchlist by name.
SELECT * FROM price_bars
WHERE ticker IN (SELECT ticker FROM watchlists
                 WHERE list_name = (SELECT min(list_name) FROM watchlists))
