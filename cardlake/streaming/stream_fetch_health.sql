SELECT requested_at::DATE AS request_date, hour(requested_at)::INT AS request_hour, count(*) AS request_count,
    count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed_count,
    count(*) FILTER (http_status = 429) AS throttled_count
FROM (SELECT DISTINCT * FROM catalog_fetches)
GROUP BY request_date, request_hour
