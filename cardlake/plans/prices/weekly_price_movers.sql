-- needs: variant_prices
WITH moves AS (
    SELECT p.*, q.market_price AS previous_price, p.market_price / q.market_price AS price_ratio,
        if(price_ratio > 1, 'up', 'down') AS direction
    FROM variant_prices p
    JOIN variant_prices q ON p.card_id = q.card_id AND p.price_type = q.price_type AND p.price_date = q.price_date + 7
    WHERE p.market_price > 0 AND q.market_price >= 1 AND price_ratio <> 1
)
SELECT price_date, direction,
    (row_number() OVER (
        PARTITION BY price_date, direction
        ORDER BY if(direction = 'up', price_ratio, NULL) DESC, price_ratio, card_id, price_type
    ))::INT AS rank,
    card_id, price_type, previous_price, market_price, price_ratio
FROM moves
QUALIFY rank <= 50
