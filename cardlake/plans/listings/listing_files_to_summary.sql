-- needs: listing_restage, listing_staging, weekly_top_cards
WITH published AS (
    SELECT *
    FROM (SELECT *, false AS is_new FROM listing_restage UNION ALL SELECT *, true FROM listing_staging)
    QUALIFY price_date = max(price_date) OVER (ORDER BY ingestion_date)
)
SELECT card_id, (SELECT max(price_date) FROM weekly_top_cards) AS price_date, count(*) AS listing_count,
    min(price_value) AS min_price, median(price_value) AS median_price, max(price_value) AS max_price,
    count(*) FILTER (is_graded) AS graded_listing_count, count(*) FILTER (NOT is_graded) AS ungraded_listing_count,
    count(*) FILTER (is_new) AS new_listing_count
FROM published
WHERE title_match_confidence IN ('high', 'medium') AND listing_id IS NOT NULL AND currency = 'USD'
GROUP BY card_id
