-- The pages that each passed search collects.
WITH RECURSIVE pages AS (
    SELECT card_id, price_date, ingestion_date, page_no, http_status, summaries, coalesce(len(summaries), 0) AS size
    FROM search_pages
    QUALIFY response_id = max(response_id) OVER (PARTITION BY card_id, price_date, ingestion_date, page_no)
), walk AS (
    SELECT *, 0::BIGINT AS collected_before FROM pages WHERE page_no = 0 AND http_status = 200
    UNION ALL
    SELECT p.*, w.collected_before + w.size
    FROM walk w JOIN pages p USING (card_id, price_date, ingestion_date)
    WHERE p.page_no = w.page_no + 1 AND p.http_status = 200
        AND w.size >= least(50, 200 - w.collected_before) AND w.collected_before + w.size < 200
)
SELECT *
FROM walk
QUALIFY bool_or(size < least(50, 200 - collected_before) OR collected_before + size >= 200)
    OVER (PARTITION BY card_id, price_date, ingestion_date)
