-- needs: flattened_cards, flattened_prices
WITH cells AS (
    SELECT 'cards' AS table_name, * FROM (
        UNPIVOT (SELECT ingestion_date, COLUMNS(* EXCLUDE (ingestion_date, file_path)) IS NULL FROM flattened_cards)
        ON COLUMNS(* EXCLUDE ingestion_date) INTO NAME column_name VALUE is_null
    )
    UNION ALL
    SELECT 'card_prices', * FROM (
        UNPIVOT (SELECT ingestion_date, COLUMNS(* EXCLUDE (ingestion_date, file_path)) IS NULL FROM flattened_prices)
        ON COLUMNS(* EXCLUDE ingestion_date) INTO NAME column_name VALUE is_null
    )
)
SELECT table_name, ingestion_date, column_name, count(*) AS row_count, count(*) FILTER (is_null) AS null_count,
    column_name NOT IN ('rarity', 'set_release_date', 'image_small_url', 'image_large_url') AS is_required,
    NOT (is_required AND null_count > 0) AS passed
FROM cells
GROUP BY table_name, ingestion_date, column_name
