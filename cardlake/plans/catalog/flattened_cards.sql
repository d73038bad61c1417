-- needs: landed_cards
SELECT card ->> '$.id' AS card_id, card ->> '$.name' AS card_name, card ->> '$.supertype' AS supertype,
    (card ->> '$.set.printedTotal')::INT AS set_printed_total, card ->> '$.number' AS number_in_set,
    card ->> '$.rarity' AS rarity, card ->> '$.set.id' AS set_id, card ->> '$.set.name' AS set_name,
    card ->> '$.set.releaseDate' AS set_release_date, card ->> '$.images.small' AS image_small_url,
    card ->> '$.images.large' AS image_large_url, ingestion_date, file_path
FROM landed_cards
