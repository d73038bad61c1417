-- needs: listing_restage
SELECT listing_id, card_id, price_value, currency, item_condition, is_graded, title_match_confidence, title,
    listing_url, ingestion_date
FROM (SELECT * FROM listing_restage QUALIFY rank() OVER (ORDER BY price_date DESC, ingestion_date DESC) = 1)
WHERE title_match_confidence IN ('high', 'medium') AND listing_id IS NOT NULL
