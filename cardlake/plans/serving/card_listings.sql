-- needs: snapshot_history
SELECT request_id,
    (row_number() OVER (
        PARTITION BY request_id
        ORDER BY if(sort_order = 'price_desc', price_value, NULL) DESC NULLS LAST, price_value,
            listing_id, title, currency, listing_url
    ))::INT AS result_no,
    card_id, listing_id, title, price_value AS price, currency, listing_url, ingestion_date
FROM lookup_requests JOIN snapshot_history USING (card_id)
WHERE endpoint = 'listings' AND coalesce(row_limit, 20) BETWEEN 1 AND 50
    AND coalesce(sort_order, 'price_asc') IN ('price_asc', 'price_desc')
    AND ingestion_date = (SELECT max(ingestion_date) FROM snapshot_history)
QUALIFY result_no <= coalesce(row_limit, 20)
