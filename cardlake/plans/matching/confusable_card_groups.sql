-- needs: listing_restage
WITH RECURSIVE accepted AS (
    SELECT DISTINCT card_id, listing_id FROM listing_restage
    WHERE listing_id IS NOT NULL AND title_match_confidence <> 'reject'
), links AS (
    SELECT DISTINCT a.card_id, b.card_id AS other FROM accepted a JOIN accepted b USING (listing_id)
), reached AS (
    SELECT card_id, card_id AS origin FROM accepted
    UNION
    SELECT other, origin FROM reached JOIN links USING (card_id) WHERE origin < other
)
SELECT card_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY card_id
