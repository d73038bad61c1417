-- needs: card_search
SELECT lower(term) AS term, count(*) AS request_count
FROM lookup_requests ANTI JOIN card_search USING (request_id)
WHERE endpoint = 'search' AND length(term) >= 2 AND coalesce(row_limit, 20) BETWEEN 1 AND 50
GROUP BY 1
