-- needs: daily_asks
WITH offers AS (
    SELECT *, coalesce(grade_value, -1) AS level FROM daily_asks
)
SELECT card_id, ingestion_date, a.listing_id, a.ask, a.grade_value,
    count(*) FILTER (a.ask <= b.ask AND a.level >= b.level AND (a.ask < b.ask OR a.level > b.level)) AS beaten_count
FROM offers a JOIN offers b USING (card_id, ingestion_date)
GROUP BY card_id, ingestion_date, a.listing_id, a.ask, a.grade_value
HAVING NOT bool_or(b.ask <= a.ask AND b.level >= a.level AND (b.ask < a.ask OR b.level > a.level))
