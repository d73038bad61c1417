-- needs: landed_cards
WITH cards AS (
    SELECT ingestion_date, card::MAP(VARCHAR, JSON) AS fields,
        ['id', 'name', 'supertype', 'number', 'rarity', 'set', 'images', 'tcgplayer'] AS expected
    FROM landed_cards
), names AS (
    SELECT DISTINCT ingestion_date, unnest(expected || map_keys(fields)) AS field_name FROM cards
)
SELECT ingestion_date, field_name, bool_or(list_contains(expected, field_name)) AS is_expected,
    count(fields[field_name]) AS filled_count,
    count(*) FILTER (map_contains(fields, field_name) AND fields[field_name] IS NULL) AS null_count,
    count(*) FILTER (NOT map_contains(fields, field_name)) AS missing_count
FROM names JOIN cards USING (ingestion_date)
GROUP BY ingestion_date, field_name
