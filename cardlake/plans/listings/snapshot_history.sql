-- needs: listing_restage
SELECT listing_id, card_id, price_value, currency, item_condition, is_graded, title_match_confidence, title,
    listing_url, ingestion_date
FROM (SELECT * FROM listing_restage QUALIFY price_date = max(price_date) OVER (ORDER BY ingestion_date))
WHERE title_match_confidence IN ('high', 'medium') AND listing_id IS NOT NULL
