-- Distinct vouchers per campaign, and those whose user never occurs in the users feed.
WITH pairs AS (
    SELECT DISTINCT campaignID, voucherCode, userid FROM voucher_uses
    WHERE voucherCode IS NOT NULL AND campaignID IS NOT NULL
),
known AS (
    SELECT DISTINCT userid FROM profile_updates WHERE userid IS NOT NULL
)
SELECT campaignID, count(DISTINCT voucherCode) AS vouchers,
       count(DISTINCT CASE WHEN k.userid IS NULL THEN voucherCode END) AS unknown_user
FROM pairs p LEFT JOIN known k ON p.userid = k.userid
GROUP BY campaignID
