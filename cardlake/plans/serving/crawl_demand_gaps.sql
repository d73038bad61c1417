SELECT card_id, count(*) AS request_count, max(last_crawled) AS last_crawled
FROM lookup_requests
LEFT JOIN (SELECT card_id, max(ingestion_date) AS last_crawled FROM raw_listings GROUP BY card_id) USING (card_id)
WHERE endpoint IN ('detail', 'listings') AND card_id IN (SELECT card_id FROM staged_cards)
    AND (last_crawled > (SELECT max(ingestion_date) - 7 FROM raw_listings)) IS NOT TRUE
GROUP BY card_id
