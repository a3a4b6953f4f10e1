-- Keys with two or more rows in a day, or also present on an earlier day.
WITH k AS (
    SELECT 'transactions' AS feed, batch_date, transId AS key_value FROM payments WHERE transId IS NOT NULL
    UNION ALL
    SELECT 'promotions', batch_date, voucherCode FROM voucher_uses WHERE voucherCode IS NOT NULL
),
d AS (
    SELECT feed, batch_date, key_value, count(*) AS rows_in_day FROM k GROUP BY ALL
),
e AS (
    SELECT d.*, (SELECT max(x.batch_date) FROM d x
                  WHERE x.feed = d.feed AND x.key_value = d.key_value AND x.batch_date < d.batch_date) AS earlier_day
    FROM d
)
SELECT feed, batch_date, key_value, rows_in_day, earlier_day
FROM e WHERE rows_in_day >= 2 OR earlier_day IS NOT NULL
