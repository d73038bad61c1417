-- needs: known_card_prices, card_master
SELECT card_id, price_date, (row_number() OVER (ORDER BY max_market_price DESC, card_id))::INT AS rank,
    max_market_price, card_name, set_name, card_number, rarity
FROM known_card_prices JOIN card_master USING (card_id)
WHERE price_date = (SELECT max(price_date) FROM known_card_prices)
QUALIFY rank <= 3000
