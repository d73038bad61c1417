WITH expected AS (
    SELECT run_id, unnest(generate_series(1, coalesce(ceil(max(total_count) / 50), max(page_no))::BIGINT)) AS page_no
    FROM catalog_fetches
    GROUP BY run_id
), absent AS (
    SELECT run_id, page_no, count(fetch_id) AS tries
    FROM expected LEFT JOIN catalog_fetches USING (run_id, page_no)
    GROUP BY run_id, page_no
    HAVING count(*) FILTER (http_status = 200) = 0
)
SELECT run_id, min(page_no)::INT AS first_page, max(page_no)::INT AS last_page,
    count(*) FILTER (tries = 0) AS untried_count
FROM (SELECT *, page_no - row_number() OVER (PARTITION BY run_id ORDER BY page_no) AS gap FROM absent)
GROUP BY run_id, gap
