-- needs: variant_prices
SELECT *, lag(price_date) OVER in_order AS previous_date, lag(market_price) OVER in_order AS previous_price,
    max(market_price) OVER in_order AS peak_price
FROM variant_prices
WINDOW in_order AS (PARTITION BY card_id, price_type ORDER BY price_date)
QUALIFY lead(price_date) OVER in_order IS NULL
