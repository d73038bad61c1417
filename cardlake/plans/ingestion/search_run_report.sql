-- needs: collected_pages, listing_page_merge
WITH entries AS (
    SELECT *, CASE
        WHEN regexp_full_match(price_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(price_text AS DOUBLE))
        THEN try_cast(price_text AS DOUBLE) END AS price
    FROM listing_page_merge
)
SELECT card_id, price_date, ingestion_date, count(first_page) > 0 AS passed,
    count(seq_no) AS item_count, count(price) AS priced_count, min(price) AS min_price, max(price) AS max_price
FROM (SELECT DISTINCT card_id, price_date, ingestion_date FROM search_pages)
LEFT JOIN (SELECT card_id, price_date, ingestion_date, page_no AS first_page FROM collected_pages WHERE page_no = 0)
    USING (card_id, price_date, ingestion_date)
LEFT JOIN entries USING (card_id, price_date, ingestion_date)
GROUP BY card_id, price_date, ingestion_date
