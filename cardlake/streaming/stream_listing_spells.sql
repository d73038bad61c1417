WITH days AS (
    SELECT *, ingestion_date - lag(ingestion_date) OVER (PARTITION BY listing_id ORDER BY ingestion_date) AS gap
    FROM (SELECT DISTINCT listing_id, ingestion_date FROM raw_listings WHERE listing_id IS NOT NULL)
)
SELECT listing_id, min(ingestion_date) AS first_seen, max(ingestion_date) AS last_seen, count(*) AS days_seen,
    (last_seen - first_seen)::INT AS span_days
FROM (SELECT *, count(*) FILTER (gap > 7) OVER (PARTITION BY listing_id ORDER BY ingestion_date) AS spell FROM days)
GROUP BY listing_id, spell
