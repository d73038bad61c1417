-- needs: title_parse, title_match, non_card_screen
WITH refused AS (
    SELECT title_normalized, count(*) OVER () AS title_count
    FROM title_match JOIN title_parse USING (title)
    WHERE title_match_confidence = 'reject' OR title IN (SELECT title FROM non_card_screen)
)
SELECT word, count(*) AS estimated_count, title_count
FROM (SELECT unnest(list_distinct(string_split(title_normalized, ' '))) AS word, title_count FROM refused)
WHERE word <> ''
GROUP BY word, title_count
HAVING 100 * count(*) >= title_count
