-- needs: priced_listings, title_parse, title_match, non_card_screen
SELECT listing_id, card_id, price_date, ingestion_date, title, title_normalized,
    image.image_url AS image_url, thumbnails[1].image_url AS thumbnail_url, price_value, currency, item_condition,
    try_cast(regexp_extract(condition_id, '^\d{1,9}$') AS INT) AS condition_id,
    is_graded, grade_value, parsed_grade, listing_url,
    number_match IS TRUE AS card_number_match, set_match, title_match_confidence
FROM (SELECT * REPLACE (coalesce(title, '') AS title) FROM priced_listings)
JOIN title_parse USING (title)
JOIN title_match USING (card_id, title)
ANTI JOIN non_card_screen USING (title)
