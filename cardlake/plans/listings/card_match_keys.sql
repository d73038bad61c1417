-- needs: card_master
WITH spaced AS (
    SELECT *, regexp_replace(
        regexp_replace(lower(card_name), '[^\pL\pN_\pZ\t-\r\x85]', ' ', 'g'), '[^\pL\pN_ ]', '  ', 'g'
    ) AS name
    FROM card_master
), bare AS (
    -- Doubling the spaces gives every word a space of its own on either side.
    SELECT *, regexp_replace(
        ' ' || replace(name, ' ', '  ') || ' ', ' (ex|gx|v|vmax|vstar|promo|alt|art|lvx|gold  foil) ', ' ', 'g'
    ) AS bare_name
    FROM spaced
)
SELECT card_id, trim(regexp_replace(replace(bare_name, 'δ', ''), ' +', ' ', 'g')) AS base_name,
    trim(regexp_replace(lower(set_name), '[^\pL\pN_]+', ' ', 'g')) AS set_key, card_number
FROM bare
