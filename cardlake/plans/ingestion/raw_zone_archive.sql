WITH placed AS (
    SELECT *, regexp_extract(file_path, '(?:^|/)(\d{4}-\d{2}-\d{2})/([^/]*\.json)$', ['folder', 'name']) AS place
    FROM catalog_files
)
SELECT file_path, try_cast(place.folder AS DATE) AS ingestion_date,
    'raw/cards/ingestion_date=' || place.folder || '/' || place.name AS target_path,
    strlen(payload) AS size_bytes, sha256(payload) AS sha256_hex
FROM placed
WHERE ingestion_date IS NOT NULL
