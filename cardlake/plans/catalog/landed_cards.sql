-- Every card object in the loadable catalogue files.
-- needs: catalog_file_audit
SELECT ingestion_date, file_path, unnest(cards) AS card, generate_subscripts(cards, 1) AS place
FROM (
    SELECT *, json_extract(if(status = 'ok', payload, '[]'), '$[*]') AS cards
    FROM catalog_file_audit JOIN catalog_files USING (file_path)
)
