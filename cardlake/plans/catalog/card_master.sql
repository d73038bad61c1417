SELECT card_id, card_name, supertype, rarity, set_id, set_name, number_in_set, set_printed_total,
    image_small_url, image_large_url, set_release_date AS release_date,
    concat_ws('/', number_in_set, set_printed_total) AS card_number
FROM staged_cards
QUALIFY row_number() OVER (
    PARTITION BY card_id
    ORDER BY ingestion_date, card_name, supertype, set_printed_total, number_in_set, rarity, set_id, set_name,
        set_release_date, image_small_url, image_large_url
) = 1
