-- Every bar with the metadata of exactly its ticker, 'Unknown' without any.
SELECT b.seq, b.ticker, b.bar_ts, b.close, b.volume,
       CASE WHEN i.ticker IS NULL THEN 'Unknown' ELSE i.company_name END AS company_name,
       CASE WHEN i.ticker IS NULL THEN 'Unknown' ELSE i.sector END AS sector
FROM price_bars b LEFT JOIN instruments i ON b.ticker = i.ticker
