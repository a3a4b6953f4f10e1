-- Payments of voucher users in the seven days before and after their first use, per campaign.
WITH distinct_rows AS (SELECT DISTINCT * FROM payments),
clashes AS (
    SELECT batch_date, transId FROM distinct_rows WHERE transId IS NOT NULL GROUP BY batch_date, transId HAVING count(*) > 1
),
accepted AS (
    SELECT d.* REPLACE (CAST(round(TRY_CAST(trim(amount, E' \t\n\x0b\x0c\r') AS DECIMAL(38, 18)), 2) AS DECIMAL(36, 2)) AS amount)
    FROM distinct_rows d
    WHERE transId IS NOT NULL AND transStatus IS NOT NULL AND userid IS NOT NULL AND transactionTime IS NOT NULL
      AND appId IS NOT NULL AND length(transId) <= 64
      AND transType IN (SELECT code FROM code_labels WHERE lookup = 'trans_type')
      AND regexp_full_match(trim(amount, E' \t\n\x0b\x0c\r'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
      AND NOT EXISTS (SELECT 1 FROM clashes c WHERE c.batch_date = d.batch_date AND c.transId = d.transId)
),
settled AS (
    SELECT transId, transStatus, userid, transactionTime, appId, transType, CAST(amount AS DECIMAL(12, 2)) AS amount, pmcId,
           min(batch_date) OVER (PARTITION BY transId) AS first_day, batch_date AS last_day
    FROM accepted WHERE abs(amount) < 10000000000
    QUALIFY row_number() OVER (PARTITION BY transId ORDER BY batch_date DESC) = 1
),
uses AS (
    SELECT campaignID, userid, min(time) AS t FROM voucher_uses
    WHERE campaignID IS NOT NULL AND userid IS NOT NULL AND time IS NOT NULL GROUP BY campaignID, userid
),
pairs AS (
    SELECT u.campaignID, u.userid, count(s.transId) FILTER (s.transactionTime < u.t) AS n_before,
           count(s.transId) FILTER (s.transactionTime >= u.t) AS n_after, sum(s.amount) FILTER (s.transactionTime < u.t) AS before,
           sum(s.amount) FILTER (s.transactionTime >= u.t) AS after
    FROM uses u LEFT JOIN settled s
      ON s.userid = u.userid AND s.transactionTime >= u.t - INTERVAL 7 DAY AND s.transactionTime < u.t + INTERVAL 7 DAY
    GROUP BY u.campaignID, u.userid
)
SELECT campaignID, count(*) AS users, count(*) FILTER (n_before > 0) AS payers_before, count(*) FILTER (n_after > 0) AS payers_after,
       coalesce(sum(before), 0) AS amount_before, coalesce(sum(after), 0) AS amount_after
FROM pairs GROUP BY campaignID
