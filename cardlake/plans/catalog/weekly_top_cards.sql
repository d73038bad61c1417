-- needs: known_card_prices
SELECT *, (row_number() OVER (PARTITION BY price_date ORDER BY max_market_price DESC, card_id))::INT AS rank,
    price_date AS ingestion_date
FROM known_card_prices
QUALIFY rank <= 200
