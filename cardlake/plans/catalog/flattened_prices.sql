-- needs: landed_cards
SELECT card ->> '$.id' AS card_id, entry.key AS price_type, (entry.value ->> '$.market')::DOUBLE AS market,
    card ->> '$.tcgplayer.updatedAt' AS tcg_update_date, ingestion_date, file_path
FROM (
    SELECT *, unnest(map_entries(json_extract(card, '$.tcgplayer.prices')::MAP(VARCHAR, JSON))) AS entry
    FROM landed_cards
)
WHERE market IS NOT NULL
