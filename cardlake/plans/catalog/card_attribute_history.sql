WITH pulls AS (
    SELECT *, [card_name, rarity, set_name, image_small_url] AS tracked
    FROM staged_cards
    QUALIFY row_number() OVER (
        PARTITION BY card_id, ingestion_date
        ORDER BY card_name, supertype, set_printed_total, number_in_set, rarity, set_id, set_name,
            set_release_date, image_small_url, image_large_url
    ) = 1
), starts AS (
    SELECT * FROM pulls
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY card_id ORDER BY ingestion_date)
)
SELECT card_id, (row_number() OVER in_order)::INT AS version_no, card_name, rarity, set_name, image_small_url,
    ingestion_date AS valid_from, lead(ingestion_date) OVER in_order AS valid_to
FROM starts
WINDOW in_order AS (PARTITION BY card_id ORDER BY ingestion_date)
