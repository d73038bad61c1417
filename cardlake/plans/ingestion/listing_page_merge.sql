-- needs: collected_pages
SELECT card_id, price_date, ingestion_date, (collected_before + place)::INT AS seq_no, page_no,
    entry.listing_id AS listing_id, entry.title AS title,
    entry.price.value AS price_text, entry.price.currency AS currency
FROM (SELECT *, unnest(summaries) AS entry, generate_subscripts(summaries, 1) AS place FROM collected_pages)
