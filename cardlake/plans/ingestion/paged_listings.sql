-- The merged result pages, in the shape of raw_listings.
-- needs: listing_page_merge
SELECT listing_id, card_id, price_date, ingestion_date, title, {'value': price_text, 'currency': currency} AS price,
    NULL::VARCHAR AS item_condition, NULL::VARCHAR AS condition_id, {'image_url': NULL::VARCHAR} AS image,
    [image] AS thumbnails, NULL::VARCHAR AS listing_url
FROM listing_page_merge
