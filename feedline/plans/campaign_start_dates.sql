-- Each campaign with its start (expiry minus length in seconds) and the run's load time.
SELECT campaignID, type, expireDate, expireTime, expireDate - to_seconds(expireTime) AS startDate,
       CAST((SELECT max(d) + INTERVAL 1 DAY FROM (
            SELECT max(batch_date) AS d FROM profile_updates
            UNION ALL SELECT max(batch_date) FROM voucher_uses
            UNION ALL SELECT max(batch_date) FROM payments)) AS TIMESTAMP) AS modifiedDate
FROM campaigns
