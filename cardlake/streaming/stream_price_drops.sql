-- needs: priced_listings
SELECT listing_id, ingestion_date, lag(ingestion_date) OVER in_order AS previous_date,
    lag(price) OVER in_order AS previous_price, price, price / previous_price AS price_ratio
FROM (
    SELECT listing_id, ingestion_date, min(price_value) AS price
    FROM priced_listings
    WHERE listing_id IS NOT NULL AND currency = 'USD' AND price_value > 0
    GROUP BY listing_id, ingestion_date
)
WINDOW in_order AS (PARTITION BY listing_id ORDER BY ingestion_date)
QUALIFY price_ratio <= 0.9
