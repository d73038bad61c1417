-- needs: listing_restage
SELECT card_id, listing_id, ingestion_date, min(price_value) AS ask, max(grade_value) AS grade_value,
    coalesce(min(nullif(lower(trim(item_condition, ' ')), '')), 'unknown') AS condition_label,
    row_number() OVER (PARTITION BY card_id, listing_id ORDER BY ingestion_date DESC) = 1 AS is_latest
FROM listing_restage
WHERE title_match_confidence IN ('high', 'medium') AND listing_id IS NOT NULL AND currency = 'USD' AND price_value > 0
GROUP BY card_id, listing_id, ingestion_date
