-- needs: title_parse, title_match, non_card_screen, card_match_keys
WITH near_misses AS (
    SELECT *, string_split(title_normalized, ' ') AS words, len(string_split(base_name, ' ')) AS k
    FROM title_match JOIN title_parse USING (title) JOIN card_match_keys USING (card_id)
    WHERE NOT name_match AND number_match IS NOT FALSE AND length(base_name) >= 6
        AND title NOT IN (SELECT title FROM non_card_screen)
), phrases AS (
    SELECT *, array_to_string(words[place:place + k - 1], ' ') AS phrase
    FROM (SELECT *, unnest(generate_series(1, len(words) - k + 1)) AS place FROM near_misses)
), measured AS (
    -- DuckDB counts edits in bytes, so each character becomes one byte: its place in the name.
    SELECT *, levenshtein(
        array_to_string(list_transform(string_split(phrase, ''), lambda c: chr(1 + instr(base_name, c)::INT)), ''),
        array_to_string(list_transform(string_split(base_name, ''), lambda c: chr(1 + instr(base_name, c)::INT)), '')
    )::INT AS edit_distance
    FROM phrases
)
SELECT card_id, title, phrase AS matched_phrase, edit_distance,
    CASE WHEN number_match THEN 'high' WHEN set_match THEN 'medium' ELSE 'low' END AS rescued_confidence
FROM measured
QUALIFY row_number() OVER (PARTITION BY card_id, title ORDER BY edit_distance, place) = 1 AND edit_distance IN (1, 2)
