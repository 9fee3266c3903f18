WITH last_days AS (
    SELECT ticker, max(price_date) AS last_day FROM price_facts GROUP BY ticker
),
bar_days AS (
    SELECT ticker, CAST(bar_ts AS DATE) AS day, arg_max(stock_splits, seq) AS ratio, arg_max(dividends, seq) AS dividend
    FROM price_bars GROUP BY ALL
),
splits AS (
    SELECT ticker, day, ratio FROM bar_days JOIN last_days USING (ticker)
    WHERE day <= last_day AND isfinite(ratio) AND ratio > 0
),
prices AS (
    SELECT ticker, price_date, arg_min(close_price, fact_id) AS price FROM price_facts
    WHERE isfinite(close_price) AND close_price > 0 GROUP BY ALL
),
paid AS (
    SELECT d.ticker, d.day, d.dividend, p.price_date, p.price
    FROM bar_days d JOIN last_days USING (ticker)
    ASOF JOIN prices p ON d.ticker = p.ticker AND d.day > p.price_date
    WHERE d.day <= last_day AND isfinite(dividend) AND dividend > 0
),
worth AS (
    SELECT d.ticker, d.day, any_value(d.dividend) AS dividend,
           any_value(d.price) / coalesce(product(s.ratio), 1) AS price
    FROM paid d LEFT JOIN splits s ON s.ticker = d.ticker AND s.day > d.price_date AND s.day <= d.day
    GROUP BY d.ticker, d.day
),
split_since AS (
    SELECT fact_id, product(ratio) AS ratio
    FROM price_facts f JOIN splits s ON s.ticker = f.ticker AND s.day > f.price_date GROUP BY fact_id
),
paid_since AS (
    SELECT fact_id, product(1 - w.dividend / w.price) AS left_over
    FROM price_facts f JOIN worth w ON w.ticker = f.ticker AND w.day > f.price_date
    WHERE w.dividend < w.price GROUP BY fact_id
)
SELECT fact_id, ticker, price_date,
       close_price / coalesce(ratio, 1) * coalesce(left_over, 1) AS adj_close,
       volume * coalesce(ratio, 1.0::DOUBLE) AS adj_volume
FROM price_facts LEFT JOIN split_since USING (fact_id) LEFT JOIN paid_since USING (fact_id)
