-- Promotions rows written for the newest staged day.
WITH promotions_days AS (
    SELECT * FROM voucher_uses WHERE batch_date IN ((SELECT max(batch_date) FROM voucher_uses))
),
promotions_numbered AS (
    SELECT *, row_number() OVER (PARTITION BY voucherCode, userid, status, campaignID, time, batch_date, source_file) AS copy
    FROM promotions_days
),
promotions_versions AS (
    SELECT batch_date, voucherCode FROM (SELECT DISTINCT * FROM promotions_days WHERE voucherCode IS NOT NULL)
    GROUP BY batch_date, voucherCode HAVING count(*) >= 2
),
promotions_first AS (
    SELECT voucherCode, min(batch_date) AS first_day FROM voucher_uses WHERE voucherCode IS NOT NULL GROUP BY voucherCode
),
promotions_verdicts AS (
    SELECT n.*, (n.voucherCode IS NOT NULL AND n.userid IS NOT NULL AND n.status IS NOT NULL AND n.campaignID IS NOT NULL
            AND n.time IS NOT NULL AND length(n.voucherCode) <= 64 AND length(n.status) <= 32
            AND n.campaignID IN (SELECT campaignID FROM campaigns)
            AND NOT EXISTS (SELECT 1 FROM promotions_versions v WHERE v.batch_date = n.batch_date AND v.voucherCode = n.voucherCode)
            AND NOT EXISTS (SELECT 1 FROM promotions_first f WHERE f.voucherCode = n.voucherCode AND f.first_day < n.batch_date)
            AND n.copy = 1) AS accepted
    FROM promotions_numbered n
),
promotions_written AS (
    SELECT voucherCode, userid, status, campaignID, time, CAST((SELECT max(d) + INTERVAL 1 DAY FROM (
            SELECT max(batch_date) AS d FROM profile_updates
            UNION ALL SELECT max(batch_date) FROM voucher_uses
            UNION ALL SELECT max(batch_date) FROM payments)) AS TIMESTAMP) AS modifiedDate, batch_date
    FROM promotions_verdicts WHERE accepted
)
SELECT voucherCode, userid, status, campaignID, time, modifiedDate FROM promotions_written
