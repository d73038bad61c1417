-- The exported cards without their JSON text, whose spelling is open.
-- needs: landed_cards
SELECT ingestion_date, if(ends_with(file_path, '_backfill.json'), 'backfill', 'full') AS pull_kind,
    row_number() OVER (PARTITION BY ingestion_date, pull_kind ORDER BY file_path, place) AS seq_no,
    file_path, card ->> '$.id' AS card_id, list_sort(json_keys(card)) AS field_names
FROM landed_cards
