-- needs: snapshot_history
SELECT card_id,
    (row_number() OVER (
        PARTITION BY card_id ORDER BY price_value, listing_id, title, currency, listing_url
    ))::INT AS result_no,
    listing_id, title, price_value AS price, currency, listing_url, ingestion_date,
    count(*) OVER (PARTITION BY card_id) AS available_count
FROM snapshot_history
WHERE ingestion_date = (SELECT max(ingestion_date) FROM snapshot_history)
QUALIFY result_no <= 20
