-- Unrecorded available days older than the feed's newest recorded day.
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
),
available AS (
    SELECT 'users' AS feed, batch_date FROM profile_updates
    UNION SELECT 'promotions', batch_date FROM voucher_uses
    UNION SELECT 'transactions', batch_date FROM payments
    UNION SELECT feed, batch_date FROM feed_lines
),
unrecorded AS (
    SELECT * FROM available a
    WHERE NOT EXISTS (SELECT 1 FROM load_ledger l WHERE l.feed = a.feed AND l.batch_date = a.batch_date)
),
newest AS (SELECT feed, max(batch_date) AS last_loaded_day FROM load_ledger GROUP BY feed)
SELECT u.feed, u.batch_date, n.last_loaded_day
FROM unrecorded u JOIN newest n ON u.feed = n.feed
WHERE u.batch_date < n.last_loaded_day
