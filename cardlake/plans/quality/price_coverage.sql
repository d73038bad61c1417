SELECT ingestion_date, set_id, count(DISTINCT card_id) AS card_count,
    count(DISTINCT card_id) FILTER (price_type IS NOT NULL) AS priced_card_count,
    count(DISTINCT (card_id, price_type)) FILTER (price_type IS NOT NULL) AS variant_count,
    priced_card_count / card_count AS priced_share
FROM staged_cards LEFT JOIN staged_prices USING (card_id, ingestion_date)
GROUP BY ingestion_date, set_id
