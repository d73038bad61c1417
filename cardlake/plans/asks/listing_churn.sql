WITH crawls AS (
    SELECT card_id, ingestion_date, list(DISTINCT listing_id) AS listed
    FROM raw_listings
    WHERE listing_id IS NOT NULL
    GROUP BY card_id, ingestion_date
), debuts AS (
    SELECT card_id, ingestion_date, count(*) AS debut_count
    FROM (
        SELECT card_id, min(ingestion_date) AS ingestion_date FROM raw_listings
        WHERE listing_id IS NOT NULL GROUP BY card_id, listing_id
    )
    GROUP BY card_id, ingestion_date
), paired AS (
    SELECT *, lag(ingestion_date) OVER in_order AS previous_date, coalesce(lag(listed) OVER in_order, []) AS earlier
    FROM crawls LEFT JOIN debuts USING (card_id, ingestion_date)
    WINDOW in_order AS (PARTITION BY card_id ORDER BY ingestion_date)
)
SELECT card_id, ingestion_date, previous_date, len(listed) AS listing_count,
    len(listed) + len(earlier) - len(list_distinct(listed || earlier)) AS kept_count,
    coalesce(debut_count, 0) AS new_count, listing_count - kept_count - new_count AS returned_count,
    len(earlier) - kept_count AS gone_count
FROM paired
