-- needs: priced_listings
WITH sightings AS (
    SELECT *, max(ingestion_date) OVER (PARTITION BY card_id) AS last_crawled FROM priced_listings
)
SELECT card_id, listing_id, min(ingestion_date) OVER listing AS first_seen, ingestion_date AS last_seen,
    count(DISTINCT ingestion_date) OVER listing AS days_seen, price_value AS last_price,
    currency AS last_currency, title AS last_title, ingestion_date = last_crawled AS is_active
FROM sightings
WHERE listing_id IS NOT NULL
WINDOW listing AS (PARTITION BY card_id, listing_id)
QUALIFY row_number() OVER (
    PARTITION BY card_id, listing_id ORDER BY ingestion_date DESC, landed_at DESC, price_value, currency, title
) = 1
