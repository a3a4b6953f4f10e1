-- The .csv files of the users feed's next unrecorded landing folder, with their line counts.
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
SELECT path, count(*) AS lines FROM feed_lines
WHERE feed = 'users' AND batch_date = (SELECT min(batch_date) FROM feed_lines WHERE feed = 'users' AND (feed, batch_date) NOT IN (SELECT (feed, batch_date) FROM load_ledger))
GROUP BY path
