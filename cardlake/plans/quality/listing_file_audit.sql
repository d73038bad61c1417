WITH split AS (
    SELECT file_path, if(json_valid(payload), payload, NULL) AS document, regexp_extract(
        file_path, '(?:^|/)price_date=(\d{4}-\d{2}-\d{2})/ingestion_date=(\d{4}-\d{2}-\d{2})/([^/]*)\.json$',
        ['priced', 'crawled', 'name']
    ) AS place
    FROM listing_files
), read AS (
    SELECT *, try_cast(place.priced AS DATE) AS priced, try_cast(place.crawled AS DATE) AS crawled,
        priced IS NOT NULL AND crawled IS NOT NULL AS is_good,
        coalesce(json_array_length(document, '$.itemSummaries'), 0)::BIGINT AS items
    FROM split
), classed AS (
    SELECT *, CASE WHEN NOT ends_with(file_path, '.json') THEN 'ignored'
        WHEN NOT is_good THEN 'bad_path'
        WHEN place.name NOT IN (SELECT card_id FROM staged_cards) THEN 'unknown_card'
        WHEN document IS NULL THEN 'bad_json'
        WHEN json_type(document) <> 'OBJECT' THEN 'not_object'
        WHEN items = 0 THEN 'no_items'
        ELSE 'ok' END AS status
    FROM read
)
SELECT file_path, if(is_good, place.name, NULL) AS card_id, if(is_good, priced, NULL) AS price_date,
    if(is_good, crawled, NULL) AS ingestion_date, status, if(status IN ('ok', 'no_items'), items, NULL) AS item_count
FROM classed
