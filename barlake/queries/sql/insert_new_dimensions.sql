-- stock_dim plus each unseen ticker of the cleaned bars, first row by seq.
WITH q AS (
  SELECT b.seq, b.ticker,
         CASE WHEN i.ticker IS NULL THEN 'Unknown' ELSE i.company_name END AS company_name,
         CASE WHEN i.ticker IS NULL THEN 'Unknown' ELSE i.sector END AS sector
  FROM price_bars b LEFT JOIN instruments i ON b.ticker = i.ticker
  WHERE b.ticker IS NOT NULL AND b.close IS NOT NULL AND NOT isnan(b.close) AND b.close > 0 AND b.close < 1e16 AND TRY_CAST(trunc(b.volume) AS BIGINT) IS NOT NULL),
f AS (SELECT ticker, company_name, sector,
             row_number() OVER (PARTITION BY ticker ORDER BY seq) AS rn FROM q)
SELECT ticker, company_name, sector FROM stock_dim
UNION ALL
SELECT ticker, company_name, sector FROM f
WHERE rn = 1 AND ticker NOT IN (SELECT ticker FROM stock_dim)
