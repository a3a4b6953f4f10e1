-- Voucher uses of the newest day shaped to the promotions table, values as given.
SELECT voucherCode, userid, status, campaignID, time,
       CAST((SELECT max(d) + INTERVAL 1 DAY FROM (
            SELECT max(batch_date) AS d FROM profile_updates
            UNION ALL SELECT max(batch_date) FROM voucher_uses
            UNION ALL SELECT max(batch_date) FROM payments)) AS TIMESTAMP) AS modifiedDate
FROM voucher_uses WHERE batch_date = (SELECT max(batch_date) FROM voucher_uses)
