-- One outcome per feed for its newest staged day: rows written and rows quarantined.
WITH users_days AS (
    SELECT * FROM profile_updates WHERE batch_date IN ((SELECT max(batch_date) FROM profile_updates))
),
users_max AS (
    SELECT batch_date, userid, max(updatedTime) AS mt FROM users_days GROUP BY batch_date, userid
),
users_newest AS (
    SELECT p.* FROM users_days p
    JOIN users_max m ON p.batch_date = m.batch_date AND p.userid IS NOT DISTINCT FROM m.userid
    WHERE p.updatedTime = m.mt OR m.mt IS NULL
),
users_ties AS (
    SELECT batch_date, userid FROM users_newest WHERE userid IS NOT NULL
    GROUP BY batch_date, userid HAVING count(*) >= 2
),
users_verdicts AS (
    SELECT n.*, (n.userid IS NOT NULL AND n.updatedTime IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM users_ties t WHERE t.batch_date = n.batch_date AND t.userid = n.userid)
            AND (n.profileLevel IS NULL OR n.profileLevel IN (SELECT code FROM code_labels WHERE lookup = 'profile_level'))
           ) AS accepted
    FROM users_newest n
),
users_written AS (
    SELECT j.userid, j.birthdate, j.profileLevel, g.label AS gender, j.updatedTime, CAST(NULL AS VARCHAR) AS voucherCode,
           CAST((SELECT max(d) + INTERVAL 1 DAY FROM (
            SELECT max(batch_date) AS d FROM profile_updates
            UNION ALL SELECT max(batch_date) FROM voucher_uses
            UNION ALL SELECT max(batch_date) FROM payments)) AS TIMESTAMP) AS modifiedDate, j.batch_date
    FROM users_verdicts j
    LEFT JOIN (SELECT DISTINCT code, label FROM code_labels WHERE lookup = 'gender') g ON j.gender = g.code
    WHERE j.accepted
),
promotions_days AS (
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
),
transactions_days AS (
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
SELECT 'promotions' AS feed, (SELECT max(batch_date) FROM voucher_uses) AS batch_date,
       count(*) FILTER (WHERE accepted) AS written, count(*) FILTER (WHERE NOT accepted) AS quarantined
FROM promotions_verdicts
UNION ALL
SELECT 'users', (SELECT max(batch_date) FROM profile_updates), count(*) FILTER (WHERE accepted), count(*) FILTER (WHERE NOT accepted)
FROM users_verdicts
UNION ALL
SELECT 'transactions', (SELECT max(batch_date) FROM payments), count(*) FILTER (WHERE accepted), count(*) FILTER (WHERE NOT accepted)
FROM transactions_verdicts
