-- needs: known_card_prices, card_master
SELECT price_date, ['set_rarity', 'set', 'rarity', 'all'][grouping(set_id, rarity) + 1] AS group_level,
    set_id, rarity, count(*) AS card_count, sum(max_market_price) AS total_value,
    median(max_market_price) AS median_value
FROM known_card_prices
JOIN (SELECT card_id, set_id, coalesce(rarity, 'unknown') AS rarity FROM card_master) USING (card_id)
GROUP BY price_date, CUBE (set_id, rarity)
