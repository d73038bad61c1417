-- needs: card_master
SELECT card_id, page_no,
    card_name || if(set_name = '', '', ' ' || set_name) || if(card_number = '', '', ' ' || card_number) AS search_text,
    50 AS page_limit, page_no * 50 AS page_offset, '183454' AS category_id
FROM (SELECT *, unnest([0, 1, 2, 3]) AS page_no FROM card_master)
