SELECT run_id, 'catalog_api' AS source_name, list(page_no ORDER BY page_no) AS failed_pages
FROM (
    SELECT run_id, page_no FROM catalog_fetches WHERE phase = 'full'
    EXCEPT
    SELECT run_id, page_no FROM catalog_fetches WHERE phase = 'full' AND http_status = 200
)
GROUP BY run_id
