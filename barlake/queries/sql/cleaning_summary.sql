-- Rows read, kept and rejected by the strict cleaner.
SELECT count(*) AS rows_read,
       count(*) FILTER (WHERE k) AS rows_kept,
       count(*) FILTER (WHERE NOT k) AS rows_rejected
FROM (SELECT coalesce(close IS NOT NULL AND NOT isnan(close) AND close > 0 AND close < 1e16
                      AND TRY_CAST(trunc(volume) AS BIGINT) IS NOT NULL, false) AS k
      FROM price_bars)
