-- Each variant's highest price per pull.
SELECT card_id, price_type, ingestion_date AS price_date, max(market) AS market_price
FROM staged_prices
GROUP BY card_id, price_type, ingestion_date
