SELECT table_name, card_id, count(*) AS row_count, min(ingestion_date) AS first_date, max(ingestion_date) AS last_date
FROM (
    SELECT 'staged_prices' AS table_name, card_id, ingestion_date FROM staged_prices
    UNION ALL SELECT 'raw_listings', card_id, ingestion_date FROM raw_listings
    UNION ALL SELECT 'search_pages', card_id, ingestion_date FROM search_pages
)
WHERE card_id NOT IN (SELECT card_id FROM staged_cards)
GROUP BY table_name, card_id
