WITH adjusted AS (
    {adjusted_prices}
),
prices AS (
    SELECT ticker, price_date, arg_min(adj_close, fact_id) AS price FROM adjusted
    WHERE isfinite(adj_close) AND adj_close > 0 GROUP BY ALL
),
growths AS (
    SELECT ticker, price_date, price / lag(price) OVER (PARTITION BY ticker ORDER BY price_date) AS growth FROM prices
),
listed AS (
    SELECT list_name, ticker, CAST(min(added_at) AS DATE) AS since FROM watchlists GROUP BY ALL
),
days AS (
    SELECT list_name, price_date, count(*) AS n_tickers, avg(growth) AS growth
    FROM growths JOIN listed USING (ticker)
    WHERE growth IS NOT NULL AND price_date > since GROUP BY ALL
),
valued AS (
    SELECT d.list_name, d.price_date, any_value(d.n_tickers) AS n_tickers, 100 * product(e.growth) AS index_value
    FROM days d JOIN days e ON e.list_name = d.list_name AND e.price_date <= d.price_date
    GROUP BY d.list_name, d.price_date
)
SELECT list_name, price_date, n_tickers, index_value,
       index_value / greatest(100, max(index_value) OVER (PARTITION BY list_name ORDER BY price_date)) AS share_of_peak
FROM valued
