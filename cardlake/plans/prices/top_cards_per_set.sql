-- needs: known_card_prices, card_master
SELECT price_date, set_id,
    (row_number() OVER (PARTITION BY price_date, set_id ORDER BY max_market_price DESC, card_id))::INT AS rank,
    card_id, max_market_price,
    max_market_price / nullif(sum(max_market_price) OVER (PARTITION BY price_date, set_id), 0) AS value_share
FROM known_card_prices JOIN card_master USING (card_id)
QUALIFY rank <= 10
