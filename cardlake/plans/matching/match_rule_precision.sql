-- needs: card_match_keys
WITH read AS (
    SELECT *, trim(regexp_replace(lower(coalesce(title, '')), '[^\pL\pN_]+', ' ', 'g')) AS text,
        nullif(regexp_extract(title, '(^|[^\pL\pN_])(\p{Nd}{1,3}/\p{Nd}{1,3})([^\pL\pN_]|$)', 2), '') AS number
    FROM match_reviews LEFT JOIN card_match_keys USING (card_id)
    WHERE is_match IS NOT NULL
)
SELECT CASE WHEN base_name IS NULL THEN 'unknown_card'
        WHEN regexp_matches(
            text,
            'art case|artwork case|custom|custom foil|display|fake|fan art|fan made|fanart|fanmade|gold foil|goldfoil|'
                || 'orange foil|poster|print|proxy|rainbow foil|replica|reprint|sticker|unofficial|'
                || '(^| )(gold|silver|orange|blue|red|green|pink|purple|rainbow) ?foil( |$)'
        ) THEN 'non_card'
        WHEN NOT contains(text, base_name) OR number <> card_number THEN 'reject'
        WHEN number = card_number THEN 'high'
        WHEN set_key <> '' AND contains(text, set_key) THEN 'medium'
        ELSE 'low' END AS outcome,
    count(*) AS review_count, count(*) FILTER (is_match) AS match_count, match_count / review_count AS match_share
FROM read
GROUP BY outcome
