SELECT 'staged_cards' AS table_name, ingestion_date, count(*) AS rows_before,
    count(DISTINCT to_json(c)) AS rows_after, count(DISTINCT card_id) AS card_count
FROM staged_cards c
GROUP BY ingestion_date
UNION ALL
SELECT 'staged_prices', ingestion_date, count(*), count(DISTINCT to_json(p)), count(DISTINCT card_id)
FROM staged_prices p
GROUP BY ingestion_date
