-- Landing folders per feed, numbered in date order.
WITH files AS (
    SELECT path, line_no, line,
           regexp_extract(path, '(^|/)landing/(users|promotions|transactions)/([^/]+)/([^/]+)$', 2) AS feed,
           regexp_extract(path, '(^|/)landing/(users|promotions|transactions)/([^/]+)/([^/]+)$', 3) AS folder
    FROM landing_lines
    WHERE regexp_matches(path, '(^|/)landing/(users|promotions|transactions)/([^/]+)/([^/]+)$') AND path LIKE '%.csv'
),
feed_lines AS (
    SELECT path, line_no, line, feed, TRY_CAST(folder AS DATE) AS batch_date
    FROM files
    WHERE regexp_full_match(folder, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(folder AS DATE) IS NOT NULL
)
SELECT feed, batch_date, CAST(row_number() OVER (PARTITION BY feed ORDER BY batch_date) AS INTEGER) AS position
FROM (SELECT DISTINCT feed, batch_date FROM feed_lines)
