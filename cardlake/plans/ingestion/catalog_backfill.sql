-- needs: catalog_pull_manifest
WITH pages AS (
    SELECT m.run_id, m.page_no, (
        SELECT max(coalesce(f.card_count, 0)) FROM catalog_fetches f
        WHERE f.run_id = m.run_id AND f.page_no = m.page_no AND f.phase = 'backfill' AND f.http_status = 200
    ) AS cards
    FROM (SELECT run_id, unnest(failed_pages) AS page_no FROM catalog_pull_manifest) m
)
SELECT run_id,
    coalesce(list(page_no ORDER BY page_no) FILTER (cards IS NOT NULL), []) AS recovered_pages,
    coalesce(list(page_no ORDER BY page_no) FILTER (cards IS NULL), []) AS remaining_pages,
    coalesce(sum(cards), 0)::BIGINT AS recovered_cards,
    count(cards) = count(*) AS is_complete
FROM pages
GROUP BY run_id
