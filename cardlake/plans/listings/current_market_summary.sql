-- needs: snapshot_history, weekly_top_cards
SELECT card_id, (SELECT max(price_date) FROM weekly_top_cards) AS price_date, count(*) AS listing_count,
    min(price_value) AS min_price, median(price_value) AS median_price, max(price_value) AS max_price,
    count(*) FILTER (is_graded) AS graded_listing_count, count(*) FILTER (NOT is_graded) AS ungraded_listing_count
FROM snapshot_history
WHERE currency = 'USD' AND ingestion_date = (SELECT max(ingestion_date) FROM snapshot_history)
GROUP BY card_id
