-- Every customer's spending tier in each month and the month before, counted by move.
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
paid AS (
    SELECT userid, CAST(date_trunc('month', transactionTime) AS DATE) AS month, sum(amount) AS amount FROM settled GROUP BY ALL
),
tiers AS (
    SELECT *, CAST(1 + 5 * (rank() OVER (PARTITION BY month ORDER BY amount) - 1) // count(*) OVER (PARTITION BY month) AS INTEGER) AS tier FROM paid
),
known AS (
    SELECT m.month, f.userid, f.first FROM (SELECT DISTINCT month FROM paid) m
    JOIN (SELECT userid, min(month) AS first FROM paid GROUP BY userid) f ON f.first <= m.month
)
SELECT k.month, CASE WHEN k.first < k.month THEN coalesce(b.tier, 0) END AS from_tier, coalesce(n.tier, 0) AS to_tier, count(*) AS users,
       coalesce(sum(b.amount), 0) AS amount_before, coalesce(sum(n.amount), 0) AS amount
FROM known k LEFT JOIN tiers n ON n.userid = k.userid AND n.month = k.month
LEFT JOIN tiers b ON b.userid = k.userid AND b.month = k.month - INTERVAL 1 MONTH
GROUP BY ALL
