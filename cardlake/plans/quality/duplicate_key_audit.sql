SELECT table_name, card_id, sub_key, ingestion_date, count(*) AS row_count, count(DISTINCT version) AS version_count
FROM (
    SELECT 'staged_cards' AS table_name, card_id, '' AS sub_key, ingestion_date, to_json(c) AS version
    FROM staged_cards c
    UNION ALL
    SELECT 'staged_prices', card_id, price_type, ingestion_date, to_json(p) FROM staged_prices p
    UNION ALL
    SELECT 'raw_listings', card_id, listing_id, ingestion_date, to_json([title, price.value, price.currency])
    FROM raw_listings
    WHERE listing_id IS NOT NULL
)
GROUP BY ALL
HAVING count(*) > 1
