SELECT f.fetch_id, f.run_id, f.page_no, f.http_status, s.fetch_id AS recovery_fetch_id,
    (epoch_us(s.requested_at) - epoch_us(f.requested_at)) / 1e6 AS wait_seconds
FROM (SELECT * FROM catalog_fetches WHERE http_status IS DISTINCT FROM 200) f
LEFT JOIN (SELECT * FROM catalog_fetches WHERE http_status = 200) s
    ON s.run_id = f.run_id AND s.page_no = f.page_no
    AND s.requested_at > f.requested_at AND s.requested_at <= f.requested_at + INTERVAL 3600 SECONDS
QUALIFY row_number() OVER (PARTITION BY f.fetch_id ORDER BY s.requested_at, s.fetch_id) = 1
