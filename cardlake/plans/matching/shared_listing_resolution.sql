-- needs: listing_restage
WITH scored AS (
    SELECT listing_id, ingestion_date, card_id, title_match_confidence, rank() OVER (
        PARTITION BY listing_id, ingestion_date
        ORDER BY list_position(['high', 'medium', 'low', 'reject'], title_match_confidence)
    ) = 1 AS is_best
    FROM listing_restage
    WHERE listing_id IS NOT NULL
)
SELECT listing_id, ingestion_date, count(DISTINCT card_id) AS card_count,
    min(title_match_confidence) FILTER (is_best) AS best_confidence,
    count(DISTINCT card_id) FILTER (is_best) AS best_count,
    CASE WHEN best_confidence IN ('low', 'reject') THEN 'unmatched'
        WHEN best_count = 1 THEN 'resolved' ELSE 'ambiguous' END AS outcome,
    CASE WHEN outcome = 'resolved' THEN min(card_id) FILTER (is_best) END AS card_id
FROM scored
GROUP BY listing_id, ingestion_date
HAVING card_count > 1
