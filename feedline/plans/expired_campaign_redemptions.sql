-- Distinct voucher uses per campaign outside the start-to-expiry window.
WITH u AS (
    SELECT DISTINCT voucherCode, campaignID, time FROM voucher_uses
    WHERE voucherCode IS NOT NULL AND campaignID IS NOT NULL AND time IS NOT NULL
),
c AS (
    SELECT campaignID, expireDate, expireDate - to_seconds(expireTime) AS startDate FROM campaigns
)
SELECT u.campaignID, count(DISTINCT u.voucherCode) AS uses,
       count(DISTINCT CASE WHEN u.time > c.expireDate THEN u.voucherCode END) AS after_expiry,
       count(DISTINCT CASE WHEN u.time < c.startDate THEN u.voucherCode END) AS before_start
FROM u JOIN c ON u.campaignID = c.campaignID
GROUP BY u.campaignID
