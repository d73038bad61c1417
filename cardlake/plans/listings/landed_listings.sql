-- The listings in the loadable marketplace files, in the shape of raw_listings.
-- needs: listing_file_audit
SELECT item ->> '$.itemId' AS listing_id, card_id, price_date, ingestion_date, item ->> '$.title' AS title,
    {'value': item ->> '$.price.value', 'currency': item ->> '$.price.currency'} AS price,
    item ->> '$.condition' AS item_condition, item ->> '$.conditionId' AS condition_id,
    {'image_url': item ->> '$.image.imageUrl'} AS image,
    [{'image_url': item ->> '$.thumbnailImages[0].imageUrl'}] AS thumbnails,
    item ->> '$.itemWebUrl' AS listing_url
FROM (
    SELECT card_id, price_date, ingestion_date,
        unnest(json_extract(if(status = 'ok', payload, '{}'), '$.itemSummaries[*]')) AS item
    FROM listing_file_audit JOIN listing_files USING (file_path)
)
