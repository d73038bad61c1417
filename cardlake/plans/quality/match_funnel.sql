-- needs: title_match, non_card_screen
WITH classed AS (
    SELECT price_date, ingestion_date,
        CASE WHEN title_match_confidence IS NULL THEN 'unknown_card' WHEN keywords IS NOT NULL THEN 'non_card'
            ELSE title_match_confidence END AS class
    FROM (SELECT * REPLACE (coalesce(title, '') AS title) FROM raw_listings)
    LEFT JOIN title_match USING (card_id, title)
    LEFT JOIN non_card_screen USING (title)
)
SELECT price_date, ingestion_date, count(*) AS total_count,
    count(*) FILTER (class = 'unknown_card') AS unknown_card_count,
    count(*) FILTER (class = 'non_card') AS non_card_count,
    count(*) FILTER (class = 'reject') AS reject_count, count(*) FILTER (class = 'low') AS low_count,
    count(*) FILTER (class = 'medium') AS medium_count, count(*) FILTER (class = 'high') AS high_count,
    (medium_count + high_count) / total_count AS usable_share
FROM classed
GROUP BY price_date, ingestion_date
