-- needs: title_parse
SELECT title,
    list_filter(
        ['art case', 'artwork case', 'custom', 'custom foil', 'display', 'fake', 'fan art', 'fan made', 'fanart',
            'fanmade', 'gold foil', 'goldfoil', 'orange foil', 'poster', 'print', 'proxy', 'rainbow foil',
            'replica', 'reprint', 'sticker', 'unofficial'],
        lambda keyword: contains(title_normalized, keyword)
    ) AS keywords,
    regexp_matches(
        title_normalized, '(^| )(gold|silver|orange|blue|red|green|pink|purple|rainbow) ?foil( |$)'
    ) AS has_foil_pattern,
    row_count
FROM title_parse
WHERE len(keywords) > 0 OR has_foil_pattern
