-- needs: card_master, card_staging
WITH incoming AS (
    SELECT card_id, card_name, supertype, rarity, set_id, set_name, number_in_set, set_printed_total,
        image_small_url, image_large_url, set_release_date AS release_date,
        concat_ws('/', number_in_set, set_printed_total) AS card_number
    FROM card_staging
    QUALIFY row_number() OVER (
        PARTITION BY card_id
        ORDER BY ingestion_date DESC, card_name, supertype, set_printed_total, number_in_set, rarity, set_id,
            set_name, set_release_date, image_small_url, image_large_url
    ) = 1
), changed AS (
    SELECT * FROM incoming EXCEPT SELECT * FROM card_master
)
SELECT *, if(card_id IN (SELECT card_id FROM card_master), 'updated', 'inserted') AS change_type FROM changed
UNION ALL
SELECT *, 'unchanged' FROM card_master WHERE card_id NOT IN (SELECT card_id FROM changed)
