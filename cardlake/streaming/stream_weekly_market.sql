-- needs: priced_listings, title_parse, title_match, non_card_screen
SELECT card_id, date_trunc('week', ingestion_date)::DATE AS week_start, count(*) AS listing_count,
    count(*) FILTER (is_graded) AS graded_listing_count,
    min(price_value) FILTER (price_value > 0) AS min_price,
    avg(price_value) FILTER (price_value > 0) AS mean_price,
    max(price_value) FILTER (price_value > 0) AS max_price
FROM (SELECT * REPLACE (coalesce(title, '') AS title) FROM priced_listings)
JOIN title_parse USING (title)
JOIN title_match USING (card_id, title)
ANTI JOIN non_card_screen USING (title)
WHERE title_match_confidence IN ('high', 'medium') AND listing_id IS NOT NULL AND currency = 'USD'
    AND landed_at::DATE <= ingestion_date + 7
GROUP BY 1, 2
