-- needs: card_master, title_parse, title_match, non_card_screen
WITH proposed AS (
    SELECT card_id, regexp_replace(
        regexp_replace(lower(card_name), '[^\pL\pN_\pZ\t-\r\x85]', ' ', 'g'), '[^\pL\pN_ ]', '  ', 'g'
    ) AS name,
    regexp_replace(
        ' ' || replace(name, ' ', '  ') || ' ', ' (ex|gx|v|promo|alt|art|lvx|gold  foil|jr|lv  x) ', ' ', 'g'
    ) AS bare_name,
    trim(regexp_replace(replace(bare_name, 'δ', ''), ' +', ' ', 'g')) AS proposed_name
    FROM card_master
), seen AS (
    SELECT card_id, listing_id, coalesce(title, '') AS title, count(*) AS row_count,
        min(ingestion_date) AS first_seen, max(ingestion_date) AS last_seen
    FROM raw_listings
    GROUP BY ALL
)
SELECT card_id, listing_id, title, has_foil_pattern IS NOT NULL AS old_non_card,
    has_foil_pattern IS TRUE OR regexp_matches(
        title_normalized,
        'art case|art print|artwork case|custom|fake|fan art|fan made|fanart|fanmade|gold foil|goldfoil|handmade|'
            || 'keychain|magnet|orange foil|playmat|poster|proxy|rainbow foil|replica|reprint|sticker|unofficial'
    ) AS new_non_card,
    title_match_confidence AS old_confidence,
    CASE WHEN NOT contains(title_normalized, proposed_name) OR NOT number_match THEN 'reject' WHEN number_match THEN 'high'
        WHEN set_match THEN 'medium' ELSE 'low' END AS new_confidence,
    seen.row_count, first_seen, last_seen
FROM seen
JOIN title_parse USING (title)
JOIN title_match USING (card_id, title)
JOIN proposed USING (card_id)
LEFT JOIN non_card_screen USING (title)
WHERE old_non_card <> new_non_card OR old_confidence <> new_confidence
