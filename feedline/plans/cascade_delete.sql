-- Retiring the campaigns that expired before the newest promotions day, with their dependants.
WITH doomed AS (
    SELECT campaignID FROM campaigns
    WHERE expireDate < (SELECT max(batch_date) FROM voucher_uses)
)
SELECT 'campaigns' AS table_name, (SELECT count(*) FROM campaigns) AS rows_before,
       (SELECT count(*) FROM campaigns WHERE campaignID IN (SELECT campaignID FROM doomed)) AS deleted
UNION ALL
SELECT 'voucher_uses', (SELECT count(*) FROM voucher_uses),
       (SELECT count(*) FROM voucher_uses WHERE campaignID IN (SELECT campaignID FROM doomed))
UNION ALL
SELECT 'profile_updates', (SELECT count(*) FROM profile_updates), 0
UNION ALL
SELECT 'payments', (SELECT count(*) FROM payments), 0
UNION ALL
SELECT 'code_labels', (SELECT count(*) FROM code_labels), 0
