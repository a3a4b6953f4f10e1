-- Payments of the newest day shaped to the transactions table, amounts parsed and rounded.
WITH day AS (SELECT * FROM payments WHERE batch_date = (SELECT max(batch_date) FROM payments)),
m AS (
    SELECT *, CASE WHEN regexp_full_match(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                   THEN round(TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DECIMAL(38, 18)), 2) END AS money
    FROM day
)
SELECT transId, transStatus, userid, transactionTime, appId, transType,
       CASE WHEN abs(money) < 10000000000 THEN CAST(money AS DECIMAL(12, 2)) END AS amount, pmcId,
       CAST((SELECT max(d) + INTERVAL 1 DAY FROM (
            SELECT max(batch_date) AS d FROM profile_updates
            UNION ALL SELECT max(batch_date) FROM voucher_uses
            UNION ALL SELECT max(batch_date) FROM payments)) AS TIMESTAMP) AS modifiedDate
FROM m
