WITH titles AS (
    SELECT coalesce(title, '') AS title, count(*) AS row_count FROM raw_listings GROUP BY 1
), read AS (
    SELECT *, trim(regexp_replace(lower(title), '[^\pL\pN_]+', ' ', 'g')) AS title_normalized,
        regexp_extract(title_normalized, '(^| )psa ?(\p{Nd}{1,2})( |$)', 2) AS digits,
        try_cast(translate(digits, '０１２３４５６７８９٠١٢٣٤٥٦٧٨٩', '01234567890123456789') AS INT) AS grade_value
    FROM titles
)
SELECT title, title_normalized,
    nullif(regexp_extract(title, '(^|[^\pL\pN_])(\p{Nd}{1,3}/\p{Nd}{1,3})([^\pL\pN_]|$)', 2), '') AS title_number,
    grade_value, grade_value IS NOT NULL AS is_graded, 'PSA ' || grade_value AS parsed_grade,
    coalesce('PSA_' || grade_value, 'UNGRADED') AS grading_bucket, row_count
FROM read
