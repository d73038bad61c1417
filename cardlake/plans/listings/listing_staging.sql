-- needs: landed_listings, card_match_keys
WITH read AS (
    SELECT *, coalesce(title, '') AS text,
        trim(regexp_replace(lower(text), '[^\pL\pN_]+', ' ', 'g')) AS title_normalized,
        regexp_extract(title_normalized, '(^| )psa ?(\p{Nd}{1,2})( |$)', 2) AS digits,
        try_cast(translate(digits, '０１２３４５６７８９٠١٢٣٤٥٦٧٨٩', '01234567890123456789') AS INT) AS grade_value,
        nullif(regexp_extract(text, '(^|[^\pL\pN_])(\p{Nd}{1,3}/\p{Nd}{1,3})([^\pL\pN_]|$)', 2), '') AS number
    FROM landed_listings
)
SELECT listing_id, card_id, price_date, ingestion_date, text AS title, title_normalized,
    image.image_url AS image_url, thumbnails[1].image_url AS thumbnail_url,
    CASE WHEN regexp_full_match(price.value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(price.value AS DOUBLE)) THEN try_cast(price.value AS DOUBLE) END AS price_value,
    price.currency AS currency, item_condition,
    try_cast(regexp_extract(condition_id, '^\d{1,9}$') AS INT) AS condition_id,
    grade_value IS NOT NULL AS is_graded, grade_value, 'PSA ' || grade_value AS parsed_grade, listing_url,
    (number = card_number) IS TRUE AS card_number_match,
    set_key <> '' AND contains(title_normalized, set_key) AS set_match,
    CASE WHEN NOT contains(title_normalized, base_name) OR number <> card_number THEN 'reject'
        WHEN card_number_match THEN 'high' WHEN set_match THEN 'medium' ELSE 'low' END AS title_match_confidence
FROM read JOIN card_match_keys USING (card_id)
WHERE NOT regexp_matches(
    title_normalized,
    'art case|artwork case|custom|custom foil|display|fake|fan art|fan made|fanart|fanmade|gold foil|goldfoil|'
        || 'orange foil|poster|print|proxy|rainbow foil|replica|reprint|sticker|unofficial|'
        || '(^| )(gold|silver|orange|blue|red|green|pink|purple|rainbow) ?foil( |$)'
)
