-- Per feed and day: rows whose event time is on an earlier day than the batch, and the largest lag.
WITH r AS (
    SELECT 'users' AS feed, batch_date, batch_date - CAST(updatedTime AS DATE) AS lag FROM profile_updates
    UNION ALL SELECT 'promotions', batch_date, batch_date - CAST(time AS DATE) FROM voucher_uses
    UNION ALL SELECT 'transactions', batch_date, batch_date - CAST(transactionTime AS DATE) FROM payments
)
SELECT feed, batch_date, count(*) AS late_rows, CAST(max(lag) AS INTEGER) AS max_lag_days
FROM r WHERE lag > 0
GROUP BY feed, batch_date
