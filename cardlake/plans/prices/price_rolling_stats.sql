-- needs: variant_prices
SELECT *, CASE WHEN peak_price > 0 THEN (peak_price - market_price) / peak_price END AS drawdown
FROM (
    SELECT *, count(*) OVER recent AS window_count, avg(market_price) OVER recent AS mean_price,
        stddev_samp(market_price) OVER recent AS stddev_price,
        max(market_price) OVER (PARTITION BY card_id, price_type ORDER BY price_date) AS peak_price
    FROM variant_prices
    WINDOW recent AS (PARTITION BY card_id, price_type ORDER BY price_date RANGE INTERVAL 27 DAYS PRECEDING)
)
