-- needs: listing_restage
SELECT listing_id, card_id, price_date, ingestion_date, price_value, currency,
    list_filter([
        if(listing_id IS NULL, 'listing_id_null', NULL),
        if(price_value IS NULL, 'price_value_null', NULL),
        if(abs(price_value) >= 99999999.995, 'price_value_overflow', NULL),
        if(currency IS NULL, 'currency_null', NULL),
        if(listing_url IS NULL, 'listing_url_null', NULL)
    ], lambda broken: broken IS NOT NULL) AS violations
FROM listing_restage
WHERE len(violations) > 0
