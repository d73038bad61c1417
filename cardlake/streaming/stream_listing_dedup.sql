SELECT DISTINCT card_id, listing_id, ingestion_date, price.value AS price_text, price.currency AS currency
FROM raw_listings
WHERE listing_id IS NOT NULL AND landed_at::DATE <= ingestion_date + 7
