WITH dated AS (
    SELECT *, list_filter(
        string_split(file_path, '/'),
        lambda part: regexp_full_match(part, '\d{4}-\d{2}-\d{2}') AND try_cast(part AS DATE) IS NOT NULL
    )[1]::DATE AS ingestion_date, if(json_valid(payload), payload, NULL) AS document
    FROM catalog_files
)
SELECT file_path, ingestion_date,
    CASE WHEN NOT ends_with(file_path, '.json') THEN 'ignored'
        WHEN ingestion_date IS NULL THEN 'no_date'
        WHEN document IS NULL THEN 'bad_json'
        WHEN json_type(document) <> 'ARRAY' THEN 'not_array'
        ELSE 'ok' END AS status,
    if(status = 'ok', json_array_length(document), NULL)::BIGINT AS card_count
FROM dated
