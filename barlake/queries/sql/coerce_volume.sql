-- Volumes truncated toward zero to BIGINT; NULL when impossible.
SELECT DISTINCT seq, volume, TRY_CAST(trunc(volume) AS BIGINT) AS volume_int
FROM price_bars
