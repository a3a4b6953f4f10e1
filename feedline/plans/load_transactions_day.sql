-- Transactions rows written for the newest staged day.
WITH transactions_days AS (
    SELECT * FROM payments WHERE batch_date IN ((SELECT max(batch_date) FROM payments))
),
transactions_numbered AS (
    SELECT *, row_number() OVER (PARTITION BY transId, transStatus, userid, transactionTime, appId, transType, amount,
                                              pmcId, batch_date, source_file) AS copy
    FROM transactions_days
),
transactions_versions AS (
    SELECT batch_date, transId FROM (SELECT DISTINCT * FROM transactions_days WHERE transId IS NOT NULL)
    GROUP BY batch_date, transId HAVING count(*) >= 2
),
transactions_first AS (
    SELECT transId, min(batch_date) AS first_day FROM payments WHERE transId IS NOT NULL GROUP BY transId
),
transactions_money AS (
    SELECT n.*, CASE WHEN regexp_full_match(regexp_replace(n.amount, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN round(TRY_CAST(regexp_replace(n.amount, '^\s+|\s+$', '', 'g') AS DECIMAL(38, 18)), 2) END AS money FROM transactions_numbered n
),
transactions_verdicts AS (
    SELECT n.*, (n.transId IS NOT NULL AND n.transStatus IS NOT NULL AND n.userid IS NOT NULL AND n.transactionTime IS NOT NULL
            AND n.appId IS NOT NULL AND n.transType IS NOT NULL AND n.amount IS NOT NULL AND length(n.transId) <= 64
            AND n.money IS NOT NULL AND abs(n.money) < 10000000000
            AND n.transType IN (SELECT code FROM code_labels WHERE lookup = 'trans_type')
            AND NOT EXISTS (SELECT 1 FROM transactions_versions v WHERE v.batch_date = n.batch_date AND v.transId = n.transId)
            AND NOT EXISTS (SELECT 1 FROM transactions_first f WHERE f.transId = n.transId AND f.first_day < n.batch_date)
            AND n.copy = 1) AS accepted
    FROM transactions_money n
),
transactions_written AS (
    SELECT transId, transStatus, userid, transactionTime, appId, transType, CAST(money AS DECIMAL(12, 2)) AS amount, pmcId,
           CAST((SELECT max(d) + INTERVAL 1 DAY FROM (
            SELECT max(batch_date) AS d FROM profile_updates
            UNION ALL SELECT max(batch_date) FROM voucher_uses
            UNION ALL SELECT max(batch_date) FROM payments)) AS TIMESTAMP) AS modifiedDate, batch_date
    FROM transactions_verdicts WHERE accepted
)
SELECT transId, transStatus, userid, transactionTime, appId, transType, amount, pmcId, modifiedDate FROM transactions_written
