-- needs: search_run_report
SELECT price_date, ingestion_date,
    count(*) FILTER (passed) AS passed_count, count(*) FILTER (NOT passed) AS failed_count
FROM search_run_report
GROUP BY price_date, ingestion_date
