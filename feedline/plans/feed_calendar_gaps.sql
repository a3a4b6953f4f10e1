-- Each feed's calendar from its first to its last day, with presence flags.
WITH days AS (
    SELECT DISTINCT 'users' AS feed, batch_date FROM profile_updates
    UNION ALL SELECT DISTINCT 'promotions', batch_date FROM voucher_uses
    UNION ALL SELECT DISTINCT 'transactions', batch_date FROM payments
),
ranges AS (
    SELECT feed, min(batch_date) AS lo, max(batch_date) AS hi FROM days GROUP BY feed
),
calendar AS (
    SELECT feed, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM ranges
),
shared AS (
    SELECT batch_date AS day, count(DISTINCT feed) = 3 AS in_all FROM days GROUP BY batch_date
)
SELECT c.feed, c.day,
       EXISTS (SELECT 1 FROM days d WHERE d.feed = c.feed AND d.batch_date = c.day) AS has_batch,
       coalesce(s.in_all, false) AS in_all
FROM calendar c LEFT JOIN shared s ON c.day = s.day
