-- Each known card's highest price per pull.
SELECT ingestion_date AS price_date, card_id, max(market) AS max_market_price
FROM staged_prices
WHERE card_id IN (SELECT card_id FROM staged_cards)
GROUP BY ingestion_date, card_id
