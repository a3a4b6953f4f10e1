-- Users rows written for the newest staged day.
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
)
SELECT userid, birthdate, profileLevel, gender, updatedTime, voucherCode, modifiedDate FROM users_written
