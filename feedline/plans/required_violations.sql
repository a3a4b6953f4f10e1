-- NULLs in the NOT NULL columns of each feed's target table, per day and column.
WITH cells AS (
    SELECT 'users' AS feed, batch_date, unnest(['userid', 'updatedTime']) AS column_name,
           unnest([userid IS NULL, updatedTime IS NULL]) AS missing
    FROM profile_updates
    UNION ALL
    SELECT 'promotions', batch_date, unnest(['voucherCode', 'userid', 'status', 'campaignID', 'time']),
           unnest([voucherCode IS NULL, userid IS NULL, status IS NULL, campaignID IS NULL, time IS NULL])
    FROM voucher_uses
    UNION ALL
    SELECT 'transactions', batch_date,
           unnest(['transId', 'transStatus', 'userid', 'transactionTime', 'appId', 'transType', 'amount']),
           unnest([transId IS NULL, transStatus IS NULL, userid IS NULL, transactionTime IS NULL,
                   appId IS NULL, transType IS NULL, amount IS NULL])
    FROM payments
)
SELECT feed, batch_date, column_name, count(*) AS rows
FROM cells WHERE missing
GROUP BY feed, batch_date, column_name
