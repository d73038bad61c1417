WITH RECURSIVE photos AS (
    SELECT *
    FROM (
        SELECT listing_id, image.image_url AS photo FROM raw_listings
        UNION
        SELECT listing_id, unnest(thumbnails).image_url FROM raw_listings
    )
    WHERE listing_id IS NOT NULL AND photo <> ''
    QUALIFY count(*) OVER (PARTITION BY photo) <= 20
), links AS (
    SELECT DISTINCT a.listing_id, b.listing_id AS other FROM photos a JOIN photos b USING (photo)
), reached AS (
    SELECT listing_id, listing_id AS origin FROM raw_listings WHERE listing_id IS NOT NULL
    UNION
    SELECT other, origin FROM reached JOIN links USING (listing_id) WHERE origin < other
), members AS (
    SELECT listing_id, min(origin) AS group_id FROM reached GROUP BY listing_id
)
SELECT *
FROM members
JOIN (
    SELECT group_id, count(DISTINCT listing_id) AS group_size,
        min(ingestion_date) AS group_first_seen, max(ingestion_date) AS group_last_seen
    FROM members JOIN raw_listings USING (listing_id)
    GROUP BY group_id
) USING (group_id)
