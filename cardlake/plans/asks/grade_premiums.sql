-- needs: daily_asks
WITH grades AS (
    SELECT card_id, coalesce('PSA_' || grade_value, 'UNGRADED') AS grading_bucket, count(*) AS listing_count,
        min(ask) AS min_ask, median(ask) AS median_ask, max(ask) AS max_ask
    FROM daily_asks
    WHERE is_latest
    GROUP BY ALL
)
SELECT g.*, g.median_ask / u.median_ask AS premium
FROM grades g LEFT JOIN grades u ON g.card_id = u.card_id AND u.grading_bucket = 'UNGRADED'
