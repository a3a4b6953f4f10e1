-- Rows per feed and staged day.
SELECT 'users' AS feed, batch_date, count(*) AS rows FROM profile_updates GROUP BY batch_date
UNION ALL
SELECT 'promotions', batch_date, count(*) FROM voucher_uses GROUP BY batch_date
UNION ALL
SELECT 'transactions', batch_date, count(*) FROM payments GROUP BY batch_date
