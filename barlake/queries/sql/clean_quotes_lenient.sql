-- Lenient cleaner over enriched bars: the six quote fields plus seq.
SELECT b.seq, b.ticker,
       CASE WHEN i.ticker IS NULL THEN 'Unknown' ELSE i.company_name END AS company_name,
       CASE WHEN i.ticker IS NULL THEN 'Unknown' ELSE i.sector END AS sector,
       strftime(b.bar_ts, '%Y-%m-%d') AS date,
       CAST(printf('%.2f', b.close) AS DOUBLE) AS close,
       TRY_CAST(trunc(b.volume) AS BIGINT) AS volume
FROM price_bars b LEFT JOIN instruments i ON b.ticker = i.ticker
WHERE b.close IS NOT NULL AND NOT isnan(b.close) AND b.close > 0 AND b.close < 1e16
  AND TRY_CAST(trunc(b.volume) AS BIGINT) IS NOT NULL
